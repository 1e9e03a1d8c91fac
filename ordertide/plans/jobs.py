"""The sales jobs: load the raw zone into the fact table, refresh the two roll-ups, run all three.

Load (``load_sales``)::

    raw zone CSV -> guard -> conform + width checks -> stage table  (the one parse of the CSV)
    stage -> curated snapshot (unpartitioned Parquet, overwritten)
    target_sales -> delete rows whose uuid is staged -> insert all stage rows -> target_sales

Refresh (``refresh_rollup``)::

    target_sales -> guard (empty is a success) -> summarize by keys -> stage roll-up table
    stored roll-up -> delete rows whose keys are staged -> insert all stage rows -> stored roll-up

Every table write goes to a new version directory and is then swapped in (see
``ordertide.sources.warehouse``), so a failing run leaves each table as it was. The CSV is parsed
once: the conformed batch is written to the stage table, and the snapshot and the upsert read that
Parquet copy back instead of re-reading the text, where the original jobs scanned their source
three times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.aggregate import set_id, summarize, summarize_sets
from ordertide.operators.conform import bad_columns, conform, conformed_columns, raw_field
from ordertide.operators.guards import has_rows, require_non_empty
from ordertide.operators.upsert import upsert
from ordertide.schema import (
    COUNTRY_ITEM_KEYS,
    RAW_SOURCE_COLUMN,
    REGION_KEYS,
    ROLLUP_MEASURES,
    SALES_DDL,
    SALES_NAMES,
    declared_widths,
    rollup_schema,
    table_ddl,
)
from ordertide.sources.parquet import overwrite_parquet, swap_in, write_beside
from ordertide.sources.raw_zone import read_raw_zone
from ordertide.sources.warehouse import Warehouse, new_version


@dataclass(frozen=True)
class SalesTables:
    """Names of the warehouse tables the jobs read and write."""

    stage_sales: str = "stage_sales"
    target_sales: str = "target_sales"
    stage_region: str = "stage_sales_by_region"
    target_region: str = "target_sales_by_region"
    stage_country_item: str = "stage_sales_by_country_item"
    target_country_item: str = "target_sales_by_country_item"
    quarantine: str = "quarantine_sales"


@dataclass
class RunReport:
    """What a job logs: records read, rows written per table, and tables left untouched."""

    records_read: int | None = None
    written: dict[str, str] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


def rollup_ddl(keys: Sequence[str]) -> str:
    return table_ddl(rollup_schema(tuple(keys)), declared_widths(tuple(keys)))


def create_sales_tables(wh: Warehouse, tables: SalesTables = SalesTables()) -> None:
    """Create the six tables with their declared types where absent (existing ones are kept)."""
    wh.create(tables.stage_sales, SALES_DDL)
    wh.create(tables.target_sales, SALES_DDL)
    wh.create(tables.stage_region, rollup_ddl(REGION_KEYS))
    wh.create(tables.target_region, rollup_ddl(REGION_KEYS))
    wh.create(tables.stage_country_item, rollup_ddl(COUNTRY_ITEM_KEYS))
    wh.create(tables.target_country_item, rollup_ddl(COUNTRY_ITEM_KEYS))


def stage_batch(wh: Warehouse, stage_table: str, batch: DataFrame, version: str) -> Observation:
    """Replace the stage table with ``batch``, counting its rows while they are written."""
    seen = Observation(f"records-{version}")
    wh.replace(stage_table, batch.observe(seen, F.count(F.lit(1)).alias("records")), version)
    return seen


def upsert_stored(wh: Warehouse, target_table: str, stage_table: str, keys: Sequence[str], version: str) -> str:
    """Delete stored rows whose keys are staged, insert all stage rows, swap the result in."""
    return wh.replace(target_table, upsert(wh.table(target_table), wh.table(stage_table), keys), version)


def load_batch(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    snapshot_path: str | None,
    version: str,
    tables: SalesTables = SalesTables(),
) -> RunReport:
    """Write new contents of stage, snapshot and facts, and only then put all three in place."""
    create_sales_tables(wh, tables)
    seen = Observation(f"records-{version}")
    stage = wh.write_version(tables.stage_sales, batch.observe(seen, F.count(F.lit(1)).alias("records")), version)
    staged = wh.read_version(tables.stage_sales, stage)
    snapshot = write_beside(staged, snapshot_path) if snapshot_path is not None else None
    facts = wh.write_version(tables.target_sales, upsert(wh.table(tables.target_sales), staged, ["uuid"]), version)
    report = RunReport(records_read=seen.get["records"])
    wh.show(tables.stage_sales, stage)
    report.written[tables.stage_sales] = version
    if snapshot is not None:
        swap_in(spark, snapshot, snapshot_path)
        report.written["snapshot"] = snapshot_path
    wh.show(tables.target_sales, facts)
    report.written[tables.target_sales] = version
    return report


def load_sales(
    spark: SparkSession,
    raw_path: str,
    wh: Warehouse,
    snapshot_path: str | None,
    strict: bool = False,
    version: str | None = None,
    tables: SalesTables = SalesTables(),
) -> RunReport:
    """Load the whole raw zone (every file under ``raw_path``) into the fact table.

    Fails before any write when the zone has no rows, and fails without changing any table when a
    value exceeds its declared width (or, with ``strict``, when a numeric field is unreadable).
    """
    raw = require_non_empty(read_raw_zone(spark, raw_path), f"raw zone {raw_path}")
    return load_batch(spark, wh, conform(raw, strict=strict), snapshot_path, version or new_version("load"), tables)


def load_sales_quarantined(
    spark: SparkSession,
    raw_path: str,
    wh: Warehouse,
    snapshot_path: str | None,
    version: str | None = None,
    tables: SalesTables = SalesTables(),
) -> RunReport:
    """Like ``load_sales``, but lines with unreadable numeric fields go to a quarantine table.

    The raw zone is parsed once into a flagged Parquet table: each line conformed, with its raw
    uuid and the names of its unreadable numeric fields. The quarantine table receives the flagged
    lines; the others are loaded exactly as ``load_sales`` loads a batch.
    """
    version = version or new_version("load")
    raw = require_non_empty(read_raw_zone(spark, raw_path), f"raw zone {raw_path}")
    flagged_table = f"{tables.quarantine}_flagged"
    flagged = raw.select(
        F.col(RAW_SOURCE_COLUMN), raw_field(raw, "uuid").alias("raw_uuid"), bad_columns(raw).alias("bad_columns"),
        *conformed_columns(raw),
    )
    wh.create(flagged_table, table_ddl(flagged.schema))
    wh.replace(flagged_table, flagged, version)
    lines = wh.table(flagged_table)
    wh.create(tables.quarantine, "source_file STRING, uuid STRING, bad_columns ARRAY<STRING>")
    wh.replace(
        tables.quarantine,
        lines.where(F.size("bad_columns") > 0).select(RAW_SOURCE_COLUMN, F.col("raw_uuid").alias("uuid"), "bad_columns"),
        version,
    )
    good = lines.where(F.size("bad_columns") == 0).select(*SALES_NAMES)
    return load_batch(spark, wh, good, snapshot_path, version, tables)


def refresh_rollup(
    wh: Warehouse,
    facts_table: str,
    stage_table: str,
    target_table: str,
    keys: Sequence[str],
    version: str | None = None,
) -> bool:
    """Recompute a roll-up from all facts and upsert it into the stored roll-up by ``keys``.

    Returns False, writing nothing, when the fact table is empty.
    """
    version = version or new_version("refresh")
    wh.create(stage_table, rollup_ddl(keys))
    wh.create(target_table, rollup_ddl(keys))
    facts = wh.table(facts_table)
    if not has_rows(facts):
        return False
    wh.replace(stage_table, summarize(facts, keys), version)
    upsert_stored(wh, target_table, stage_table, keys, version)
    return True


def refresh_rollups(
    wh: Warehouse,
    facts_table: str,
    rollups: Sequence[tuple[str, str, Sequence[str]]],
    version: str | None = None,
    known_non_empty: bool = False,
) -> bool:
    """Refresh several roll-ups, given as ``(stage, target, keys)``, from one scan of the facts.

    The roll-ups are computed together with grouping sets and written once as a small summary;
    each stage is then cut from that summary, so the fact table is read once however many
    roll-ups are refreshed. Returns False, writing nothing, when the fact table is empty; a
    caller that has just upserted rows into it passes ``known_non_empty`` to skip that check.
    """
    version = version or new_version("refresh")
    for stage, target, keys in rollups:
        wh.create(stage, rollup_ddl(keys))
        wh.create(target, rollup_ddl(keys))
    facts = wh.table(facts_table)
    if not known_non_empty and not has_rows(facts):
        return False
    key_sets = [list(keys) for _, _, keys in rollups]
    columns = list(dict.fromkeys(k for keys in key_sets for k in keys))
    summary_table = f"{facts_table}_rollup_summary"
    wh.create(summary_table, table_ddl(summarize_sets(facts.limit(0), key_sets).schema))
    wh.replace(summary_table, summarize_sets(facts, key_sets), version)
    summary = wh.table(summary_table)
    for (stage, target, keys), key_set in zip(rollups, key_sets):
        fresh = summary.where(F.col("set_id") == set_id(columns, key_set)).select(
            *keys, *[F.col(m) for m, _ in ROLLUP_MEASURES]
        )
        wh.replace(stage, fresh, version)
        upsert_stored(wh, target, stage, keys, version)
    return True


def refresh_both(wh: Warehouse, version: str | None = None, tables: SalesTables = SalesTables()) -> bool:
    """Refresh the region and the country-item roll-ups from one scan of the fact table."""
    return refresh_rollups(
        wh,
        tables.target_sales,
        [
            (tables.stage_region, tables.target_region, REGION_KEYS),
            (tables.stage_country_item, tables.target_country_item, COUNTRY_ITEM_KEYS),
        ],
        version,
    )


def refresh_region(wh: Warehouse, version: str | None = None, tables: SalesTables = SalesTables()) -> bool:
    return refresh_rollup(wh, tables.target_sales, tables.stage_region, tables.target_region, REGION_KEYS, version)


def refresh_country_item(wh: Warehouse, version: str | None = None, tables: SalesTables = SalesTables()) -> bool:
    return refresh_rollup(
        wh, tables.target_sales, tables.stage_country_item, tables.target_country_item, COUNTRY_ITEM_KEYS, version
    )


def sales_full_run(
    spark: SparkSession,
    raw_path: str,
    wh: Warehouse,
    snapshot_path: str | None,
    tables: SalesTables = SalesTables(),
) -> RunReport:
    """Load, then refresh both roll-ups from the updated facts; any failure fails the whole run.

    A failed load raises before either refresh starts, so the roll-ups are never computed from a
    half-loaded fact table.
    """
    version = new_version("run")
    report = load_sales(spark, raw_path, wh, snapshot_path, version=version, tables=tables)
    refreshed = refresh_both(wh, version, tables)
    for name in (tables.target_region, tables.target_country_item):
        if refreshed:
            report.written[name] = version
        else:
            report.skipped.append(name)
    return report


def refresh_touched(
    wh: Warehouse, replaced: DataFrame, version: str | None = None, tables: SalesTables = SalesTables()
) -> None:
    """Refresh both stored roll-ups after a load, recomputing only the groups that it touched.

    A group is touched if a staged row or one of the ``replaced`` fact rows belongs to it, NULL being a
    value like any other. Touched groups get fresh measures over all facts; one that is left without facts
    keeps its stored row, as in a full refresh.
    """
    version = version or new_version("refresh")
    staged, facts = wh.table(tables.stage_sales), wh.table(tables.target_sales)
    for stage, target, keys in (
        (tables.stage_region, tables.target_region, REGION_KEYS),
        (tables.stage_country_item, tables.target_country_item, COUNTRY_ITEM_KEYS),
    ):
        touched = staged.select(*keys).union(replaced.select(*keys)).distinct().toDF(*[f"_{k}" for k in keys])
        belongs = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        wh.replace(stage, summarize(facts.join(touched, belongs, "left_semi"), keys), version)
        upsert_stored(wh, target, stage, keys, version)


def sales_incremental_run(
    spark: SparkSession, raw_path: str, wh: Warehouse, snapshot_path: str | None, tables: SalesTables = SalesTables()
) -> RunReport:
    """Load, then refresh the groups that the load touched; the cost of the refresh follows the batch.

    If a run fails after its load, ``refresh_both`` brings the roll-ups up to date again.
    """
    create_sales_tables(wh, tables)
    before = wh.read_version(tables.target_sales, wh.location(tables.target_sales))
    version = new_version("run")
    report = load_sales(spark, raw_path, wh, snapshot_path, version=version, tables=tables)
    refresh_touched(wh, before.join(wh.table(tables.stage_sales).select("uuid"), "uuid", "left_semi"), version, tables)
    return report


def repair_warehouse(wh: Warehouse, tables: SalesTables = SalesTables()) -> DataFrame:
    """Keep one of each set of fully equal fact rows and rebuild both roll-ups from the rest.

    All three tables are written first and put in place only when complete; without facts none is touched.
    Returns rows and revenue of each table before and after.
    """
    version = new_version("repair")
    targets = (tables.target_sales, tables.target_region, tables.target_country_item)
    before = {name: wh.location(name) for name in targets}
    after = dict(before)
    facts = wh.table(tables.target_sales)
    if has_rows(facts):
        after[tables.target_sales] = wh.write_version(tables.target_sales, facts.distinct(), version)
        repaired = wh.read_version(tables.target_sales, after[tables.target_sales])
        for name, keys in ((tables.target_region, REGION_KEYS), (tables.target_country_item, COUNTRY_ITEM_KEYS)):
            after[name] = wh.write_version(name, summarize(repaired, keys), version)
        for name in targets:
            wh.show(name, after[name])
    def sides(name: str) -> DataFrame:
        old, new = (wh.read_version(name, places[name]).withColumn("old", F.lit(places is before)) for places in (before, after))
        was = F.col("old")
        revenue = [F.sum(F.when(side, F.col("total_revenue"))).cast("decimal(38,2)") for side in (was, ~was)]
        return old.union(new).agg(
            F.count_if(was).alias("rows_before"), F.count_if(~was).alias("rows_after"),
            revenue[0].alias("revenue_before"), revenue[1].alias("revenue_after"),
        ).select(F.lit(name).alias("target"), "*")

    return reduce(DataFrame.unionByName, map(sides, targets))


def table_totals(wh: Warehouse, tables: SalesTables = SalesTables()) -> DataFrame:
    """Rows, revenue and units of the fact table and both stored roll-ups, one row per table."""
    facts = wh.table(tables.target_sales).select(
        F.lit(tables.target_sales).alias("target"), F.col("total_revenue"), F.col("units_sold").cast("bigint").alias("units")
    )
    parts = [facts]
    for name in (tables.target_region, tables.target_country_item):
        parts.append(
            wh.table(name).select(F.lit(name).alias("target"), F.col("total_revenue"), F.col("total_units_sold").alias("units"))
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
    )


def curate_snapshot(spark: SparkSession, raw_path: str, snapshot_path: str) -> int:
    """Replace the curated snapshot with the current raw zone, conformed; returns rows written.

    Fails before writing, leaving the earlier snapshot, when the zone has no rows.
    """
    raw = require_non_empty(read_raw_zone(spark, raw_path), f"raw zone {raw_path}")
    seen = Observation("snapshot-rows")
    overwrite_parquet(conform(raw).observe(seen, F.count(F.lit(1)).alias("rows")), snapshot_path)
    return seen.get["rows"]


def typed_table_write(wh: Warehouse, table: str, batch: DataFrame) -> bool:
    """Create ``table`` with the declared sales types if absent, then append ``batch`` under them.

    Returns whether the table was created. A value wider than its column fails the append, and a
    failed append commits no file, so the table keeps its prior rows.
    """
    created = wh.create(table, SALES_DDL)
    wh.append(table, batch)
    return created
