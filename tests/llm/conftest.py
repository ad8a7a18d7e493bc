"""Fixtures for the text operator tests."""

import pytest
from tokenizers import Tokenizer

from clickstrata.llm.bpe import BpeEncoder, default_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def encoder(spark):
    return BpeEncoder(spark, default_tokenizer_path())


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls `tokenizers` directly on the full text."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
