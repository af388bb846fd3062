"""Odd documents that every corpus operator must take, and the tokenizer file."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, key double"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, ties, repeated rows, and extra columns with names the operators use."""
    prose = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion of plain old words "
    rows = [
        (1, prose * 3, "en", "a", 1, "r", 1, 0.5),
        (2, prose * 3, "en", "b", 1, "r", 1, 0.5),
        (2, prose * 3, "en", "b", 1, "r", 1, 0.5),
        (3, (prose * 3).replace(" ", "\t\n "), None, "b", None, None, None, None),
        (4, None, None, None, None, None, None, None),
        (5, "", "en", "c", 0, "r", 0, 0.0),
        (6, " \n\t ", "en", "c", 3, "r", 0, 0.0),
        (7, "word", "en", "c", 4, "r", 0, 0.0),
        (8, "é😀 " + "long tale of many days " * 20_000, "en", "a", 9, "r", 0, 0.0),
        (9, "x" * 200_000, "en", None, 9, "r", 0, 0.0),
        (None, "a text without an id", "en", "a", 9, "r", 0, 0.0),
        (None, prose, "en", "a", 9, "r", 0, 0.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tables_at(spark, data_dir):
    """Read a table of the small data set."""
    return lambda name, size="sf0.001": spark.read.parquet(f"{data_dir}/{size}/{name}.parquet")
