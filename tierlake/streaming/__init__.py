"""Structured Streaming jobs that incrementally update silver, gold and their summary tables."""
