"""Structured Streaming jobs over trip records as they land."""
