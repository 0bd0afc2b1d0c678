"""Streaming jobs that update stored tables incrementally. Late data is always accepted."""
