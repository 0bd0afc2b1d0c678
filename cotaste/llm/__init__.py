"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take documents with ``doc_id`` and ``text`` columns. Each module's docstring describes
how its operator handles edge cases; the shared input rules are documented in ``corpus``.
"""
