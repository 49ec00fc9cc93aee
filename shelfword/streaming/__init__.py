"""Structured Streaming jobs that incrementally update tables, indexes and models."""
