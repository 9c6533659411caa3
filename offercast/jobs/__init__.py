"""Jobs that read from and write to storage. Each is safe to rerun and returns a report or result."""
