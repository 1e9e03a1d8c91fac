"""Raw rows to the typed sales schema: pick and rename the fourteen columns, then cast them.

Raw rows carry the CSV header names (``uuid``, ``Country``, ... ``TotalProfit``) plus anything
else the sender put in the file. Header names match regardless of case, other columns are dropped
unless asked for, empty text is NULL, and text is otherwise passed through untouched: no trimming,
case folding, Unicode normalization or date parsing. All steps are one projection, so they fuse
with the scan into a single codegen stage and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.casts import empty_as_null, lenient_cast, strict_cast, unreadable
from ordertide.schema import NUMERIC_COLUMNS, SALES_COLUMNS


def _header_lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def raw_field(df: DataFrame, header: str) -> Column:
    """The raw column under ``header``, matched case-insensitively; a missing one fails analysis."""
    return F.col("`" + _header_lookup(df).get(header.lower(), header) + "`")


def project_rename(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fourteen sales columns by header name, renamed to table names, still text.

    ``keep`` names raw columns (such as ``source_file``) to carry in front, unchanged.
    """
    return raw.select(
        *[F.col(k) for k in keep],
        *[empty_as_null(raw_field(raw, c.header)).alias(c.name) for c in SALES_COLUMNS],
    )


def conformed_columns(raw: DataFrame, strict: bool = False) -> list[Column]:
    """The fourteen typed sales columns as expressions over the raw rows."""
    if strict:
        return [strict_cast(raw_field(raw, s.header), s.dtype, s.name).alias(s.name) for s in SALES_COLUMNS]
    return [lenient_cast(raw_field(raw, s.header), s.dtype).alias(s.name) for s in SALES_COLUMNS]


def conform(raw: DataFrame, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rows cast to the typed sales schema, one output row per input row.

    With ``strict`` a non-empty field the strict rule cannot read fails the whole job.
    """
    return raw.select(*[F.col(k) for k in keep], *conformed_columns(raw, strict))


def bad_columns(raw: DataFrame) -> Column:
    """Header names, in header order, of numeric fields that are non-empty yet read as NULL."""
    return F.array_compact(
        F.array(*[F.when(unreadable(raw_field(raw, s.header), s.dtype), F.lit(s.header)) for s in NUMERIC_COLUMNS])
    )
