"""Shared fixtures for the corpus operator tests."""

import pytest
import tiktoken

from skytally.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from skytally.operators.joins import BROADCAST_LIMIT_KEY
from tests.support.conditions import settings


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Return a reference tiktoken encoder that encodes text without chunking."""
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to simulate a corpus whose tables are all too large to broadcast."""
    with settings(
        spark, {BROADCAST_LIMIT_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
