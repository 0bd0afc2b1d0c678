"""Persisted results that are updated incrementally instead of being rebuilt.

Updates are idempotent, and an interrupted update leaves the previous state readable.
Streaming jobs pass their micro-batch's ``version``; other callers omit it.
"""
