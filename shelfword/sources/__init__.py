"""Readers and writers for feed shards, product tables, the index and the model."""
