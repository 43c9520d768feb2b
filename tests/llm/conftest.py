"""Shared fixtures for the corpus tables."""

import os
from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Directory of tables for a realistic 1,000-document corpus."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    """Directory in which every corpus table exists but is empty."""
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"))
