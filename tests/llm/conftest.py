"""Fixture for a corpus with enough labelled documents to measure accuracy."""

import os

import pytest


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
