"""Structured Streaming jobs over arriving work-item files."""
