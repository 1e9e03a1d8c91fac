"""Write-time limits: declared text widths and stored decimal precision.

A plain cast to ``VARCHAR(n)`` checks nothing, and a cast to a narrower decimal overflows to NULL
when ANSI mode is off, while a catalog insert fails. These expressions fail the job explicitly
instead, so the outcome is the same on every write route and under every session setting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def within_width(c: Column, name: str, width: int) -> Column:
    """``c`` unchanged, or a job failure when it is longer than ``width`` code points."""
    message = F.concat(
        F.lit(f"value of {name} exceeds VARCHAR({width}) with "), F.length(c).cast("string"),
        F.lit(" characters"),
    )
    return F.when(F.length(c) > F.lit(width), F.raise_error(message)).otherwise(c)


def check_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Apply ``within_width`` to every width-limited column of ``df``, keeping column order."""
    if not widths:
        return df
    return df.select(
        *[within_width(F.col(n), n, widths[n]).alias(n) if n in widths else F.col(n) for n in df.columns]
    )


def declared_widths_of(schema: T.StructType) -> dict[str, int]:
    """VARCHAR widths a catalog table declares, read from its schema metadata."""
    widths = {}
    for f in schema.fields:
        declared = (f.metadata or {}).get(VARCHAR_METADATA_KEY, "")
        if declared.lower().startswith("varchar(") or declared.lower().startswith("char("):
            widths[f.name] = int(declared[declared.index("(") + 1 : declared.index(")")])
    return widths


def fit_decimal(c: Column, precision: int, scale: int, name: str) -> Column:
    """Narrow an exact decimal to ``decimal(precision, scale)``, failing instead of overflowing."""
    limit = Decimal(10) ** (precision - scale) - Decimal(1).scaleb(-scale)
    message = F.concat(F.lit(f"{name} exceeds decimal({precision},{scale}): "), c.cast("string"))
    return F.when(F.abs(c) > F.lit(limit), F.raise_error(message)).otherwise(
        c.cast(T.DecimalType(precision, scale))
    )
