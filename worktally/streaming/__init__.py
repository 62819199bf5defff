"""Structured Streaming jobs that incrementally update stored tables from issue changes and comments."""
