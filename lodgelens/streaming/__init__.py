"""Structured Streaming jobs that incrementally update stored tables from reviews and requests."""
