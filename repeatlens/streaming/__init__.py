"""Structured Streaming jobs over export rows."""
