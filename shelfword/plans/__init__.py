"""Batch jobs that compose operators into pipelines from input paths to output paths."""
