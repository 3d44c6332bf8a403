"""Spark settings and tokenizer path fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from spendmart.llm.queries import BYTE_PAIR_VOCABULARY, PIECE_VOCABULARY
from spendmart.llm.token_ids import get_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def byte_pair_path() -> str:
    return get_tokenizer_path(BYTE_PAIR_VOCABULARY)


@pytest.fixture(scope="session")
def piece_path() -> str:
    return get_tokenizer_path(PIECE_VOCABULARY)
