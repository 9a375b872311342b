"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from wardpulse.llm.pieces import read_tokenizer


@pytest.fixture(autouse=True)
def small_shuffles(few_partitions):
    """Use two shuffle partitions, which is enough for the small test corpora."""


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Simulate a large corpus by treating every table as too large to broadcast."""
    for module in ("operators.skew", "storage.scratch", "llm.pii"):
        monkeypatch.setattr(f"wardpulse.{module}.is_small", lambda _: False)


@pytest.fixture(scope="session")
def tokenizer():
    """Load the default tokenizer with the ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_str(read_tokenizer())
