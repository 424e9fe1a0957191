"""Shared sample corpus fixture for the LLM tests."""

import pytest


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the directory containing 1,000 sample documents and their labels, embeddings and pages."""
    return str(data_root / "sf0.01")
