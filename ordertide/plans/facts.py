"""Jobs over the landing tables that conform, check, and upsert sales rows.

Each function takes the session and the directory of landing tables (``raw_sales``,
``sales_facts``, ...) and returns a lazy DataFrame; nothing is collected to the driver.
``raw_sales`` rows stand for an incoming batch: the CSV fields as text, under their headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.casts import empty_as_null, lenient_cast
from ordertide.operators import guards, reports
from ordertide.operators.conform import bad_columns, conform, project_rename, raw_field
from ordertide.operators.guards import records_read
from ordertide.operators.upsert import append_rows, delete_matching, upsert
from ordertide.plans.sqltext import (
    BAD_COLUMNS,
    CONFORMED_RAW,
    SALES_COLUMN_LIST,
    conformed_columns,
    lenient,
    q,
    text,
    unreadable,
    upsert_text,
)
from ordertide.schema import RAW_SOURCE_COLUMN, SALES_COLUMNS, TEXT_COLUMNS, spec
from ordertide.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_sales")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_facts")


def conform_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines renamed and leniently cast to the typed sales schema."""
    return conform(_raw(spark, tables_dir))


def strict_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``conform_sales``, but the job fails on the first unreadable numeric field."""
    return conform(_raw(spark, tables_dir), strict=True)


def project_rename_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen sales columns picked by header name and renamed, still text."""
    return project_rename(_raw(spark, tables_dir))


def conform_column(raw: DataFrame, name: str) -> Column:
    """One conformed sales column as an expression over the raw rows."""
    s = spec(name)
    return lenient_cast(raw_field(raw, s.header), s.dtype).alias(s.name)


def cast_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw uuid and units text next to their lenient bigint and int casts."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        empty_as_null(raw_field(raw, "uuid")).alias("uuid_text"),
        conform_column(raw, "uuid"),
        empty_as_null(raw_field(raw, "UnitsSold")).alias("units_text"),
        conform_column(raw, "units_sold"),
    )


def cast_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price, cost and total texts next to their lenient two-place decimal casts."""
    raw = _raw(spark, tables_dir)
    columns = []
    for name in ("unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"):
        columns.append(empty_as_null(raw_field(raw, spec(name).header)).alias(f"{name}_text"))
        columns.append(conform_column(raw, name))
    return raw.select(*columns)


def require_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load's guard: one row with the number of raw records, failing when there are none."""
    return records_read(_raw(spark, tables_dir))


def skip_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh's guard: the fact rows, or no rows (and no error) when there are none."""
    return guards.skip_if_empty(_facts(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with non-empty numeric fields that cannot be read, and which fields those are."""
    raw = _raw(spark, tables_dir)
    flagged = raw.select(F.col(RAW_SOURCE_COLUMN), raw_field(raw, "uuid").alias("uuid"), bad_columns(raw).alias("bad_columns"))
    return flagged.where(F.size("bad_columns") > 0)


def declared_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text values longer than the width declared for their table column."""
    return reports.width_violations(_raw(spark, tables_dir))


def totals_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming lines whose totals disagree with units times price or cost."""
    return reports.totals_mismatches(_raw(spark, tables_dir))


def delete_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows left after deleting every uuid of the incoming batch (NULL uuids stay)."""
    return delete_matching(_facts(spark, tables_dir), conform(_raw(spark, tables_dir)), ["uuid"])


def append_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows followed by every conformed batch row, by position, duplicates included."""
    return append_rows(_facts(spark, tables_dir), conform(_raw(spark, tables_dir)))


def upsert_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after deleting the batch's uuids and inserting the whole batch."""
    return upsert(_facts(spark, tables_dir), conform(_raw(spark, tables_dir)), ["uuid"])


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of what one load does to the fact table."""
    return reports.upsert_change_summary(_facts(spark, tables_dir), conform(_raw(spark, tables_dir)), ["uuid"])


def duplicate_uuid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers that occur more than once in the facts, and whether the copies agree."""
    return reports.duplicate_uuids(_facts(spark, tables_dir))


def null_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table whose upsert or grouping key is NULL."""
    return reports.null_keys(
        _facts(spark, tables_dir),
        _raw(spark, tables_dir),
        read_table(spark, tables_dir, "region_rollup"),
        read_table(spark, tables_dir, "country_item_rollup"),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unreadable and distinct values and the longest text of each raw sales column."""
    return reports.column_profile(_raw(spark, tables_dir))


def country_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings that differ only in case, surrounding spaces or Unicode form."""
    return reports.text_variants(_facts(spark, tables_dir), _raw(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines and files, fact rows, and region and country-item groups."""
    return reports.group_counts(_raw(spark, tables_dir), read_table(spark, tables_dir, "raw_files"), _facts(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over the landing tables as views.

CONFORM_SALES_SQL = f"SELECT {conformed_columns()} FROM raw_sales"
PROJECT_RENAME_SQL = "SELECT " + ", ".join(f"{text(q(c.header))} AS {q(c.name)}" for c in SALES_COLUMNS) + " FROM raw_sales"
CAST_INTEGERS_SQL = (
    f"SELECT {text(q('uuid'))} AS uuid_text, {lenient(q('uuid'), spec('uuid'))} AS uuid, "
    f"{text(q('UnitsSold'))} AS units_text, {lenient(q('UnitsSold'), spec('units_sold'))} AS units_sold FROM raw_sales"
)
CAST_DECIMALS_SQL = "SELECT " + ", ".join(
    f"{text(q(spec(n).header))} AS {n}_text, {lenient(q(spec(n).header), spec(n))} AS {n}"
    for n in ("unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit")
) + " FROM raw_sales"
REQUIRE_NON_EMPTY_SQL = "SELECT count(*) AS records_read FROM raw_sales"
SKIP_IF_EMPTY_SQL = f"SELECT {SALES_COLUMN_LIST} FROM sales_facts"
QUARANTINE_BAD_ROWS_SQL = (
    f"SELECT source_file, {q('uuid')} AS uuid, bad_columns FROM "
    f"(SELECT source_file, {q('uuid')}, {BAD_COLUMNS} AS bad_columns FROM raw_sales) WHERE len(bad_columns) > 0"
)
DECLARED_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, {q('uuid')} AS uuid, '{c.header}' AS {q('column')}, CAST(length({q(c.header)}) AS INTEGER) AS length "
    f"FROM raw_sales WHERE length({q(c.header)}) > {c.width}"
    for c in TEXT_COLUMNS
)
TOTALS_MISMATCH_REPORT_SQL = f"""
SELECT source_file, uuid, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit, checks FROM (
  SELECT *, list_filter([
      CASE WHEN total_revenue <> units_sold * unit_price THEN 'revenue' END,
      CASE WHEN total_cost <> units_sold * unit_cost THEN 'cost' END,
      CASE WHEN total_profit <> total_revenue - total_cost THEN 'profit' END], lambda x: x IS NOT NULL) AS checks
  FROM {CONFORMED_RAW}
) WHERE len(checks) > 0
"""
_BATCH = f"(SELECT {conformed_columns()} FROM raw_sales)"
DELETE_BY_KEY_SQL = (
    f"SELECT {SALES_COLUMN_LIST} FROM sales_facts AS t "
    f"WHERE NOT EXISTS (SELECT 1 FROM {_BATCH} AS s WHERE s.uuid = t.uuid)"
)
APPEND_STAGE_SQL = f"SELECT {SALES_COLUMN_LIST} FROM sales_facts UNION ALL SELECT {SALES_COLUMN_LIST} FROM {_BATCH}"
UPSERT_SALES_SQL = upsert_text("sales_facts", _BATCH, ["uuid"], SALES_COLUMN_LIST)
UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH b AS {_BATCH},
kept AS (SELECT count(*) AS n FROM sales_facts AS t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.uuid = t.uuid))
SELECT 'target' AS measure, (SELECT count(*) FROM sales_facts) AS n
UNION ALL SELECT 'stage', (SELECT count(*) FROM b)
UNION ALL SELECT 'kept', (SELECT n FROM kept)
UNION ALL SELECT 'removed', (SELECT count(*) FROM sales_facts) - (SELECT n FROM kept)
UNION ALL SELECT 'result', (SELECT n FROM kept) + (SELECT count(*) FROM b)
UNION ALL SELECT 'distinct_stage_keys', (SELECT count(DISTINCT uuid) FROM b)
UNION ALL SELECT 'null_stage_keys', (SELECT count(*) FROM b WHERE uuid IS NULL)
"""
DUPLICATE_UUID_REPORT_SQL = f"""
SELECT uuid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(*) = 1 AS identical
FROM (SELECT {SALES_COLUMN_LIST}, count(*) AS n FROM sales_facts WHERE uuid IS NOT NULL GROUP BY ALL)
GROUP BY uuid HAVING sum(n) >= 2
"""
NULL_KEY_REPORT_SQL = f"""
SELECT 'sales_facts' AS table_name, 'uuid' AS key_name, count(*) FILTER (WHERE uuid IS NULL) AS null_rows FROM sales_facts
UNION ALL SELECT 'sales_facts', 'region', count(*) FILTER (WHERE region IS NULL) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'country', count(*) FILTER (WHERE country IS NULL) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'item_type', count(*) FILTER (WHERE item_type IS NULL) FROM sales_facts
UNION ALL SELECT 'raw_sales', 'uuid', count(*) FILTER (WHERE uuid IS NULL) FROM {_BATCH}
UNION ALL SELECT 'region_rollup', 'region', count(*) FILTER (WHERE region IS NULL) FROM region_rollup
UNION ALL SELECT 'country_item_rollup', 'country_item', count(*) FILTER (WHERE country IS NULL OR item_type IS NULL)
  FROM country_item_rollup
"""
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.header}' AS column_name, count(*) FILTER (WHERE {text(q(c.header))} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE {unreadable(q(c.header), c)}) AS unreadable, "
    f"count(DISTINCT {text(q(c.header))}) AS distinct_texts, CAST(max(length({text(q(c.header))})) AS INTEGER) AS max_length "
    f"FROM raw_sales"
    for c in SALES_COLUMNS
)
COUNTRY_TEXT_VARIANTS_SQL = """
WITH f AS (SELECT country AS variant, count(*) AS fact_rows FROM sales_facts WHERE country <> '' GROUP BY 1),
r AS (SELECT "Country" AS variant, count(*) AS raw_rows FROM raw_sales WHERE "Country" <> '' GROUP BY 1),
t AS (SELECT COALESCE(f.variant, r.variant) AS variant, COALESCE(fact_rows, 0) AS fact_rows, COALESCE(raw_rows, 0) AS raw_rows
      FROM f FULL OUTER JOIN r ON f.variant = r.variant),
c AS (SELECT lower(nfc_normalize(trim(variant))) AS canonical, * FROM t)
SELECT canonical, variant, fact_rows, raw_rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""
ROW_COUNTS_SQL = """
SELECT 'raw_lines' AS measure, count(*) AS n FROM raw_sales
UNION ALL SELECT 'raw_files', count(*) FROM raw_files
UNION ALL SELECT 'fact_rows', count(*) FROM sales_facts
UNION ALL SELECT 'region_groups', count(*) FROM (SELECT DISTINCT region FROM sales_facts)
UNION ALL SELECT 'country_item_groups', count(*) FROM (SELECT DISTINCT country, item_type FROM sales_facts)
"""
