"""Fixtures for the LLM training-data tests."""

import os

import pytest

from tests.helpers import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
