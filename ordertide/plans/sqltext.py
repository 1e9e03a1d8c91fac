"""SQL text (DuckDB dialect) that restates what the jobs compute, used as reference queries.

The reference queries run over the landing tables registered as views under their names. These
helpers spell out the lenient casts and the roll-up measures once, so each reference query reads
like the job it checks.
"""

from __future__ import annotations

from ordertide.schema import NUMERIC_COLUMNS, SALES_COLUMNS, ColumnSpec

INTEGER_PATTERN = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*"
DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def q(name: str) -> str:
    return '"' + name + '"'


def text(expr: str) -> str:
    return f"NULLIF({expr}, '')"


def lenient(expr: str, column: ColumnSpec) -> str:
    """The lenient cast of a raw text expression to ``column``'s type."""
    t = column.dtype.simpleString().upper()
    if column.is_text:
        return text(expr)
    if t in ("BIGINT", "INT"):
        target = "BIGINT" if t == "BIGINT" else "INTEGER"
        sign = f"regexp_extract({expr}, '^\\s*([+-]?)', 1)"
        whole = f"regexp_extract({expr}, '^\\s*[+-]?(\\d*)', 1)"
        return (
            f"CASE WHEN regexp_full_match({expr}, '{INTEGER_PATTERN}') "
            f"THEN TRY_CAST({sign} || '0' || {whole} AS {target}) END"
        )
    stripped = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST({stripped} AS {t}) END"


def unreadable(expr: str, column: ColumnSpec) -> str:
    """True where non-empty text reads as NULL under the lenient cast (false for text columns)."""
    if column.is_text:
        return "FALSE"
    return f"COALESCE({text(expr)} IS NOT NULL AND ({lenient(expr, column)}) IS NULL, FALSE)"


def conformed_columns(prefix: str = "") -> str:
    """The fourteen conformed sales columns over raw columns named by their headers."""
    return ",\n       ".join(f"{lenient(prefix + q(c.header), c)} AS {q(c.name)}" for c in SALES_COLUMNS)


CONFORMED_RAW = f"(SELECT source_file, {conformed_columns()} FROM raw_sales)"

SALES_COLUMN_LIST = ", ".join(q(c.name) for c in SALES_COLUMNS)

BAD_COLUMNS = (
    "list_filter([" + ", ".join(f"CASE WHEN {unreadable(q(c.header), c)} THEN '{c.header}' END" for c in NUMERIC_COLUMNS)
    + "], lambda x: x IS NOT NULL)"
)


def measures(alias: str = "") -> str:
    """The five roll-up measures as stored: decimal(18,2) sums, bigint units and row count."""
    p = alias + "." if alias else ""
    money = [f"CAST(sum({p}{m}) AS DECIMAL(18,2)) AS {m}" for m in ("total_revenue", "total_cost", "total_profit")]
    return ", ".join(money + [f"CAST(sum({p}units_sold) AS BIGINT) AS total_units_sold", "count(*) AS order_count"])


def summary(source: str, keys: list[str]) -> str:
    cols = ", ".join(q(k) for k in keys)
    return f"SELECT {cols}, {measures()} FROM {source} GROUP BY {cols}"


def upsert_text(target: str, stage: str, keys: list[str], columns: str) -> str:
    """Target rows whose keys equal no stage key (NULL never matches), then all stage rows."""
    match = " AND ".join(f"s.{q(k)} = t.{q(k)}" for k in keys)
    return (
        f"SELECT {columns} FROM {target} AS t WHERE NOT EXISTS (SELECT 1 FROM {stage} AS s WHERE {match})\n"
        f"UNION ALL\nSELECT {columns} FROM {stage}"
    )
