"""Reports that explain what the load and the refreshes do with dirty data.

Each report is a DataFrame -> DataFrame function built from aggregates and joins on keys. Where a
report needs a count over a group, it aggregates before it joins, so the shuffles carry one row
per key rather than per line, and hot keys are collapsed map-side by the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.casts import empty_as_null, unreadable
from ordertide.functions.dates import date_text
from ordertide.functions.text import canonical_text
from ordertide.operators.aggregate import MONEY_MEASURES, sales_by_country_item, sales_by_region
from ordertide.operators.conform import conform, raw_field
from ordertide.operators.upsert import delete_matching
from ordertide.schema import RAW_SOURCE_COLUMN, SALES_COLUMNS, SALES_NAMES, TEXT_COLUMNS


def whole_row(df: DataFrame, names: Sequence[str] = SALES_NAMES) -> Column:
    """The listed columns as one struct; equal structs are equal rows, NULL equal to NULL."""
    return F.struct(*[F.col(n) for n in names])


def measure_rows(pairs: Sequence[tuple[str, Column]], source: DataFrame) -> DataFrame:
    """One aggregate pass over ``source`` unpivoted to ``(measure, n)`` rows."""
    wide = source.agg(*[c.alias(name) for name, c in pairs])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stacked}) AS (measure, n)")


# -- duplicates and keys -------------------------------------------------------------------------


def duplicate_uuids(facts: DataFrame) -> DataFrame:
    """Non-NULL uuids with two or more rows, their row count and number of distinct versions.

    Rows are first counted by uuid alone, so only those of repeated uuids move whole.
    """
    repeated = facts.where(F.col("uuid").isNotNull()).groupBy("uuid").count().where("count >= 2").select("uuid")
    return (
        facts.join(repeated, "uuid", "left_semi")
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row(facts)).alias("versions"))
        .select("uuid", "rows", "versions", (F.col("versions") == 1).alias("identical"))
    )


def null_keys(facts: DataFrame, raw: DataFrame, region_rollup: DataFrame, country_item_rollup: DataFrame) -> DataFrame:
    """Rows whose upsert or grouping key is NULL, per table and key; such rows pile up on reruns."""

    def nulls(df: DataFrame, table: str, key: str, is_null: Column) -> DataFrame:
        return df.agg(F.count_if(is_null).alias("null_rows")).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), "null_rows"
        )

    raw_uuid = conform(raw).select("uuid")
    counted = measure_rows([(k, F.count_if(F.col(k).isNull())) for k in ("uuid", "region", "country", "item_type")], facts)
    parts = [counted.select(F.lit("sales_facts").alias("table_name"), F.col("measure").alias("key_name"), F.col("n").alias("null_rows"))]
    parts.append(nulls(raw_uuid, "raw_sales", "uuid", F.col("uuid").isNull()))
    parts.append(nulls(region_rollup, "region_rollup", "region", F.col("region").isNull()))
    parts.append(
        nulls(
            country_item_rollup, "country_item_rollup", "country_item",
            F.col("country").isNull() | F.col("item_type").isNull(),
        )
    )
    return reduce(DataFrame.unionByName, parts)


# -- incoming lines -------------------------------------------------------------------------------


def totals_mismatches(raw: DataFrame) -> DataFrame:
    """Conformed lines whose totals disagree with units x price, units x cost or revenue - cost."""
    rows = conform(raw, keep=[RAW_SOURCE_COLUMN])
    units, price, cost = F.col("units_sold"), F.col("unit_price"), F.col("unit_cost")
    revenue, total_cost, profit = F.col("total_revenue"), F.col("total_cost"), F.col("total_profit")
    checks = F.array_compact(
        F.array(
            F.when(revenue != units * price, F.lit("revenue")),
            F.when(total_cost != units * cost, F.lit("cost")),
            F.when(profit != revenue - total_cost, F.lit("profit")),
        )
    )
    return (
        rows.select(
            RAW_SOURCE_COLUMN, "uuid", "units_sold", "unit_price", "unit_cost",
            "total_revenue", "total_cost", "total_profit", checks.alias("checks"),
        )
        .where(F.size("checks") > 0)
    )


def width_violations(raw: DataFrame) -> DataFrame:
    """One row per raw line and text field longer than its declared width (in code points)."""
    cells = F.array(
        *[
            F.struct(F.lit(c.header).alias("column"), F.length(empty_as_null(raw_field(raw, c.header))).alias("length"),
                     F.lit(c.width).alias("width"))
            for c in TEXT_COLUMNS
        ]
    )
    return (
        raw.select(F.col(RAW_SOURCE_COLUMN), raw_field(raw, "uuid").alias("uuid"), F.explode(cells).alias("cell"))
        .where(F.col("cell.length") > F.col("cell.width"))
        .select(RAW_SOURCE_COLUMN, "uuid", F.col("cell.column").alias("column"), F.col("cell.length").cast("int").alias("length"))
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Per raw sales column: missing, unreadable, distinct non-empty texts, longest value.

    The columns are unpivoted and then aggregated twice: first per (column, text), which collapses
    repeated texts map-side, then per column. This replaces fourteen distinct counts in one
    aggregate, which Spark would plan as a fourteen-fold expansion of every row.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(c.header).alias("column_name"),
                raw_field(raw, c.header).alias("text"), unreadable(raw_field(raw, c.header), c.dtype).alias("bad"),
            )
            for c in SALES_COLUMNS
        ]
    )
    per_text = (
        raw.select(F.explode(cells).alias("cell"))
        .select("cell.*")
        .groupBy("column_name", "text")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bad")).alias("bad_rows"))
    )
    present = F.col("text").isNotNull() & (F.col("text") != "")
    columns = raw.sparkSession.createDataFrame([(c.header,) for c in SALES_COLUMNS], "column_name string")
    profile = (
        per_text.groupBy("column_name")
        .agg(
            F.sum(F.when(~present, F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("missing"),
            F.sum("bad_rows").cast("bigint").alias("unreadable"),
            F.count_if(present).cast("bigint").alias("distinct_texts"),
            F.max(F.when(present, F.length("text"))).cast("int").alias("max_length"),
        )
    )
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("missing", "unreadable", "distinct_texts")]
    return columns.join(profile, "column_name", "left").select("column_name", *counts, "max_length")


def text_variants(facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Country texts that differ only in case, surrounding spaces or Unicode form.

    Rows are first counted per exact text in each table; only those distinct texts pass through
    the Python normalizer, and a window over the canonical form (a handful of variants each)
    keeps the canonical forms that have two or more exact spellings.
    """
    fact_texts = facts.where(F.col("country") != "").groupBy(F.col("country").alias("variant")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    raw_texts = raw.select(raw_field(raw, "Country").alias("variant")).where(F.col("variant") != "").groupBy("variant").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    texts = (
        fact_texts.join(raw_texts, "variant", "full_outer")
        .select("variant", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"))
        .withColumn("canonical", canonical_text(F.col("variant")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        texts.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("canonical", "variant", F.col("fact_rows").cast("bigint"), F.col("raw_rows").cast("bigint"))
    )


# -- files and orders across files ----------------------------------------------------------------


def cross_file_conflicts(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Orders whose uuid occurs in lines of two or more files, with versions and first/last file."""
    lines = conform(raw, keep=[RAW_SOURCE_COLUMN]).where(F.col("uuid").isNotNull())
    listing = files.select(F.col("file_path").alias(RAW_SOURCE_COLUMN), F.unix_micros("modified_at").alias("arrived_us"))
    # Unlisted files sort after listed ones, then by path.
    order_key = F.struct(
        F.col("arrived_us").isNull().alias("unlisted"), F.col("arrived_us"), F.col(RAW_SOURCE_COLUMN)
    )
    per_file = (
        lines.groupBy("uuid", RAW_SOURCE_COLUMN)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(listing, RAW_SOURCE_COLUMN, "left")
        .groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
        )
        .where(F.col("files") >= 2)
    )
    versions = lines.join(per_file.select("uuid"), "uuid", "left_semi").groupBy("uuid").agg(
        F.count_distinct(whole_row(lines)).alias("versions")
    )
    return per_file.join(versions, "uuid").select(
        "uuid", "files", "rows", "versions",
        F.col(f"first.{RAW_SOURCE_COLUMN}").alias("first_file"), F.col(f"last.{RAW_SOURCE_COLUMN}").alias("last_file"),
    )


def file_row_counts(raw: DataFrame, files: DataFrame, accepted: Column) -> DataFrame:
    """Per listed file: arrival time, whether the stream takes it, its lines, orders and revenue."""
    per_file = (
        conform(raw, keep=[RAW_SOURCE_COLUMN])
        .groupBy(RAW_SOURCE_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_distinct("uuid").alias("orders"),
            F.sum("total_revenue").alias("revenue"),
        )
    )
    return files.join(per_file, files["file_path"] == per_file[RAW_SOURCE_COLUMN], "left").select(
        "file_path",
        "modified_at",
        accepted.alias("accepted"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


# -- upserts and roll-ups ------------------------------------------------------------------------


def upsert_change_summary(target: DataFrame, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What an upsert does: target, stage, kept, removed and result rows, and stage key counts.

    The three inputs are tagged and unioned so that one aggregate pass counts them all.
    """
    kept = delete_matching(target, stage, keys)
    key_type = T.StructType([stage.schema[k] for k in keys])
    no_key = F.lit(None).cast(key_type)
    all_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    tagged = (
        target.select(F.lit("target").alias("side"), no_key.alias("k"))
        .unionByName(kept.select(F.lit("kept").alias("side"), no_key.alias("k")))
        .unionByName(stage.select(F.lit("stage").alias("side"), F.when(all_present, F.struct(*keys)).alias("k")))
    )
    on_side = {side: F.col("side") == side for side in ("target", "kept", "stage")}
    wide = tagged.agg(
        F.count_if(on_side["target"]).alias("target"),
        F.count_if(on_side["stage"]).alias("stage"),
        F.count_if(on_side["kept"]).alias("kept"),
        F.count_distinct(F.when(on_side["stage"], F.col("k"))).alias("distinct_stage_keys"),
        F.count_if(on_side["stage"] & F.col("k").isNull()).alias("null_stage_keys"),
    )
    full = wide.select(
        "target", "stage", "kept", (F.col("target") - F.col("kept")).alias("removed"),
        (F.col("kept") + F.col("stage")).alias("result"), "distinct_stage_keys", "null_stage_keys",
    )
    stacked = ", ".join(f"'{m}', CAST(`{m}` AS BIGINT)" for m in full.columns)
    return full.selectExpr(f"stack({len(full.columns)}, {stacked}) AS (measure, n)")


def rollup_drift(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Stored roll-up rows against a fresh roll-up, per key value with NULL matching NULL.

    Status is 'new' without stored rows, 'stale' without a fresh row, 'match' when exactly one
    stored row equals the fresh row in all five measures, and 'differs' otherwise. Both roll-ups
    hold one row per key (or a few), so the two null-safe joins stay small.
    """
    measures = [*MONEY_MEASURES, "total_units_sold", "order_count"]
    f = fresh.select(F.col(key).alias("__fresh_key"), *[F.col(m).alias(f"fresh_{m}") for m in measures])
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"fresh_{m}")) for m in measures])
    per_key = (
        stored.join(f, stored[key].eqNullSafe(f["__fresh_key"]), "left")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.sum("total_revenue").cast("decimal(38,2)").alias("stored_revenue"),
            F.sum("order_count").cast("bigint").alias("stored_order_count"),
            F.count_if(F.col("fresh_order_count").isNotNull() & same).alias("matching"),
        )
    )
    joined = per_key.join(f, per_key[key].eqNullSafe(f["__fresh_key"]), "full_outer")
    status = (
        F.when(F.col("stored_rows").isNull(), F.lit("new"))
        .when(F.col("fresh_order_count").isNull(), F.lit("stale"))
        .when(F.col("matching") == 1, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        F.when(F.col("stored_rows").isNotNull(), F.col(key)).otherwise(F.col("__fresh_key")).alias(key),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        "stored_revenue",
        "stored_order_count",
        F.col("fresh_total_revenue").alias("fresh_revenue"),
        F.col("fresh_order_count").alias("fresh_order_count"),
        status.alias("status"),
    )


def rollup_totals(facts: DataFrame) -> DataFrame:
    """One row: fact totals next to the totals of both fresh roll-ups, which must agree."""
    region = sales_by_region(facts)
    country_item = sales_by_country_item(facts)
    rows = (
        facts.select(F.lit("fact").alias("src"), "total_revenue", F.col("units_sold").cast("bigint").alias("units"),
                     F.lit(1).cast("bigint").alias("orders"))
        .unionByName(region.select(F.lit("region").alias("src"), "total_revenue", F.col("total_units_sold").alias("units"),
                                   F.col("order_count").alias("orders")))
        .unionByName(country_item.select(F.lit("country_item").alias("src"), "total_revenue",
                                         F.col("total_units_sold").alias("units"), F.col("order_count").alias("orders")))
    )

    def part(src: str, c: str) -> Column:
        return F.sum(F.when(F.col("src") == src, F.col(c)))

    return rows.agg(
        part("fact", "total_revenue").cast("decimal(38,2)").alias("fact_revenue"),
        part("region", "total_revenue").cast("decimal(38,2)").alias("region_revenue"),
        part("country_item", "total_revenue").cast("decimal(38,2)").alias("country_item_revenue"),
        part("fact", "units").cast("bigint").alias("fact_units"),
        part("region", "units").cast("bigint").alias("region_units"),
        part("country_item", "units").cast("bigint").alias("country_item_units"),
        F.count_if(F.col("src") == "fact").alias("fact_rows"),
        part("region", "orders").cast("bigint").alias("region_orders"),
        part("country_item", "orders").cast("bigint").alias("country_item_orders"),
    )


def group_counts(raw: DataFrame, files: DataFrame, facts: DataFrame) -> DataFrame:
    """Counts the jobs log: raw lines and files, fact rows, region and country-item groups."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw_lines").alias("measure"), "n")
    files_n = files.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw_files").alias("measure"), "n")
    fact_n = measure_rows(
        [
            ("fact_rows", F.count(F.lit(1))),
            ("region_groups", F.count_distinct(F.struct("region"))),
            ("country_item_groups", F.count_distinct(F.struct("country", "item_type"))),
        ],
        facts,
    )
    return raw_n.unionByName(files_n).unionByName(fact_n)


def bag_differences(left: DataFrame, right: DataFrame, key: str, names: Sequence[str] = SALES_NAMES) -> DataFrame:
    """Per non-NULL ``key`` whose rows differ between two tables as bags of whole rows.

    Both sides are tagged and grouped by the whole row (grouping treats NULL as equal to NULL),
    then by key; no join is needed, and each step is a partial-then-final hash aggregate.
    """
    tagged = left.select(*names, F.lit(1).alias("__side")).unionByName(right.select(*names, F.lit(2).alias("__side")))
    per_row = tagged.where(F.col(key).isNotNull()).groupBy(*names).agg(
        F.count_if(F.col("__side") == 1).alias("left_rows"), F.count_if(F.col("__side") == 2).alias("right_rows")
    )
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("left_rows").cast("bigint").alias("left_rows"),
            F.sum("right_rows").cast("bigint").alias("right_rows"),
            F.max((F.col("left_rows") != F.col("right_rows")).cast("int")).alias("differs"),
        )
        .where(F.col("differs") == 1)
        .drop("differs")
    )


def shipping_days(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Median and 90th percentile of the days from order to shipment per distinct value of ``keys``.

    Both are day counts that occur; rows without two readable dates only count as orders. An order that is
    shipped before it is placed has negative days.
    """
    days = F.datediff(date_text(F.col("ship_date")), date_text(F.col("order_date")))
    return facts.select(*keys, days.alias("days")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("days").alias("dated"),
        *[F.expr(f"cast(percentile_disc({q}) within group (order by days) as int)").alias(f"p{int(100 * q)}_days") for q in (0.5, 0.9)],
    )
