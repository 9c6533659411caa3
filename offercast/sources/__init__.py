"""Schema definitions and I/O for raw lines, files and incrementally updated tables."""
