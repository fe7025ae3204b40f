"""Structured Streaming queries over raw volumes, the change feed and user-entered addresses."""
