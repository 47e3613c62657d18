"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame

from dosegrid.llm.blocks import BLOCK_BYTES_CONF
from dosegrid.plans.settings import default_settings
from tests.llm.corpora import Document


@pytest.fixture
def corpus(table) -> Callable[[Sequence[Document]], DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) pairs."""
    return lambda docs: table("doc_id bigint, text string", docs)


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    """Lower the block size so that even a small corpus is split into dozens of blocks and shards."""
    with default_settings(spark, {BLOCK_BYTES_CONF: "4000"}):
        yield


@pytest.fixture(params=["few blocks", "many blocks and tight limits"])
def either_size(request) -> None:
    if request.param != "few blocks":
        request.getfixturevalue("tiny_blocks")
        request.getfixturevalue("tight_limits")
