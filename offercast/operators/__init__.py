"""Generic distributed operators with no offer or customer business logic."""
