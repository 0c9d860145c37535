"""Batch jobs: read the named tables, transform, write or return the result."""
