"""Operators that turn a raw text corpus into training data for language models.

They take a table of documents with ``doc_id`` and ``text`` columns. Null text is treated as empty,
and texts are never truncated. The rest of the library doesn't depend on this subpackage.
"""
