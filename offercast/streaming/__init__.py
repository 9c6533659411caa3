"""Structured Streaming jobs that keep the tables of a ``Store`` up to date."""
