"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import SCHEMA, make_dirty_rows
from weirhouse.llm.tokenization import read_tokenizer_definition


@pytest.fixture
def corpus(table):
    """Build a DataFrame from an id-to-text mapping, adding nulls, duplicates and extra columns."""
    return lambda texts: table(make_dirty_rows(texts), SCHEMA)


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the large-table code path."""
    monkeypatch.setattr("weirhouse.llm.corpus.BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())
