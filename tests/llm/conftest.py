from __future__ import annotations

import pytest

#: Odd texts that every operator must take, made up for the tests.
ODD_TEXTS = [
    None, "", " \t\n ", "a", "É", "...", "x" * 70_000, "word " * 30_000, "İstanbul KK token", "\U0001f600 \U0001f600", "1234 5678",
]


@pytest.fixture
def odd(spark):
    """Odd texts in a table with null and repeated values and columns that operators use as names."""
    rows = [(i, text, None, "s" if i % 2 else None, i) for i, text in enumerate(ODD_TEXTS * 2)]
    schema = "doc_id long, text string, lang string, source string, score long"
    return spark.createDataFrame(rows, schema).selectExpr("*", "1 as id", "2 as key", "3 as length", "array(1) as words")


@pytest.fixture
def empty(odd):
    return odd.limit(0)
