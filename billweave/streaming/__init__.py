"""Structured Streaming jobs that incrementally update stored results as billing records arrive."""
