"""Emptiness guards of the jobs.

The load must fail before any write when its source has no rows, while a roll-up refresh on an
empty fact table ends successfully without writing. Both use ``isEmpty``, which stops at the
first row instead of counting the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptySourceError(RuntimeError):
    """The load's source holds no rows."""


def require_non_empty(df: DataFrame, what: str = "source") -> DataFrame:
    """``df`` itself, or ``EmptySourceError`` when it has no rows (checked eagerly)."""
    if df.isEmpty():
        raise EmptySourceError(f"no records in {what}")
    return df


def has_rows(df: DataFrame) -> bool:
    """Whether a refresh should run: false for an empty input, which is a success, not an error."""
    return not df.isEmpty()


def records_read(df: DataFrame) -> DataFrame:
    """One row with ``records_read``; evaluating it fails the job when ``df`` is empty."""
    n = F.count(F.lit(1))
    return df.agg(
        F.when(n == 0, F.raise_error(F.lit("no records in source"))).otherwise(n).alias("records_read")
    )


def skip_if_empty(df: DataFrame) -> DataFrame:
    """``df`` when it has rows; otherwise an empty frame with its schema, so nothing downstream writes."""
    return df if has_rows(df) else df.limit(0)
