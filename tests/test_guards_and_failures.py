"""Empty inputs, over-wide values and failed writes leave every table as it was."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordertide.operators.conform import conform
from ordertide.operators.guards import EmptySourceError
from ordertide.plans import jobs
from ordertide.sources.warehouse import Warehouse

HEADER = "uuid,Country,ItemType,SalesChannel,OrderPriority,OrderDate,Region,ShipDate,UnitsSold,UnitPrice,UnitCost,TotalRevenue,TotalCost,TotalProfit\n"
# Made-up order lines for the checks below.
GOOD = HEADER + "1,France,Fruit,Online,H,1/5/2020,Europe,1/9/2020,10,2.50,1.00,25.00,10.00,15.00\n"
WIDE = HEADER + "2,France,Fruit,Online,1-URGENT,1/5/2020,Europe,1/9/2020,1,2.50,1.00,2.50,1.00,1.50\n"


def _zone(path: str, text: str | None) -> str:
    os.makedirs(path, exist_ok=True)
    if text is not None:
        with open(f"{path}/sales.csv", "w") as fh:
            fh.write(text)
    return path


def _warehouse(spark, workdir) -> Warehouse:
    return Warehouse(spark, f"g_{uuid.uuid4().hex[:8]}", f"{workdir}/wh")


def test_header_only_file_fails_the_load_before_any_write(spark, workdir):
    wh = _warehouse(spark, workdir)
    with pytest.raises(EmptySourceError):
        jobs.load_sales(spark, _zone(f"{workdir}/raw", HEADER), wh, f"{workdir}/snap")
    assert not os.path.exists(f"{workdir}/snap") and not wh.exists("target_sales")


def test_empty_directory_fails_the_load(spark, workdir):
    with pytest.raises(Exception):
        jobs.load_sales(spark, _zone(f"{workdir}/raw", None), _warehouse(spark, workdir), None)


def test_refresh_on_empty_facts_succeeds_without_writing(spark, workdir):
    wh = _warehouse(spark, workdir)
    jobs.create_sales_tables(wh)
    before = wh.location("target_sales_by_region")
    assert jobs.refresh_region(wh) is False
    assert wh.location("target_sales_by_region") == before


def test_over_wide_value_fails_and_leaves_tables_unchanged(spark, workdir):
    wh = _warehouse(spark, workdir)
    snapshot = f"{workdir}/snap"
    jobs.load_sales(spark, _zone(f"{workdir}/raw", GOOD), wh, snapshot)
    locations = {t: wh.location(t) for t in ("stage_sales", "target_sales")}
    with pytest.raises(Exception, match="VARCHAR\\(5\\)"):
        jobs.load_sales(spark, _zone(f"{workdir}/raw2", WIDE), wh, snapshot)
    assert {t: wh.location(t) for t in locations} == locations
    assert [r.uuid for r in spark.read.parquet(snapshot).collect()] == [1]
    assert [r.uuid for r in wh.table("target_sales").collect()] == [1]


def test_typed_write_creates_once_and_rejects_wide_values(spark, workdir):
    wh = _warehouse(spark, workdir)
    good = conform(spark.read.options(header=True).csv(_zone(f"{workdir}/raw", GOOD)))
    assert jobs.typed_table_write(wh, "facts", good) is True
    assert jobs.typed_table_write(wh, "facts", good) is False
    wide = good.withColumn("country", F.lit("x" * 101))
    with pytest.raises(Exception):
        jobs.typed_table_write(wh, "facts", wide)
    assert wh.table("facts").count() == 2


def test_rollup_sum_beyond_declared_precision_fails(spark):
    from ordertide.operators.aggregate import sales_by_region

    largest = "CAST(9999999999999.99 AS DECIMAL(15,2))"
    facts = spark.range(1001).selectExpr(
        "'r' AS region", f"{largest} AS total_revenue", f"{largest} AS total_cost",
        "CAST(0 AS DECIMAL(15,2)) AS total_profit", "1 AS units_sold",
    )
    with pytest.raises(Exception, match="exceeds decimal\\(18,2\\)"):
        sales_by_region(facts).collect()


def _load_order(spark, wh, zone: str, workdir: str, line: str | None) -> None:
    jobs.load_sales(spark, _zone(f"{workdir}/{zone}", HEADER + line), wh, f"{workdir}/snap")


@pytest.mark.parametrize("failing", ["stage_sales", "snapshot", "target_sales"])
def test_a_failure_in_any_write_leaves_all_tables(spark, workdir, monkeypatch, failing):
    wh = _warehouse(spark, workdir)
    line = "{},A,Tea,Online,H,1/1/2024,B,1/2/2024,1,1.00,1.00,1.00,1.00,0.00\n"
    _load_order(spark, wh, "one", workdir, line.format(1))

    def state() -> list[list[int]]:
        tables = [wh.table("stage_sales"), wh.table("target_sales"), spark.read.parquet(f"{workdir}/snap")]
        return [sorted(r.uuid for r in t.select("uuid").collect()) for t in tables]

    write, beside = Warehouse.write_version, jobs.write_beside

    def fail_for(name: str) -> None:
        if name == failing:
            raise OSError("storage is gone")

    monkeypatch.setattr(Warehouse, "write_version", lambda self, table, *a: fail_for(table) or write(self, table, *a))
    monkeypatch.setattr(jobs, "write_beside", lambda *a: fail_for("snapshot") or beside(*a))
    with pytest.raises(OSError):
        _load_order(spark, wh, "two", workdir, line.format(2))
    assert state() == [[1]] * 3
    monkeypatch.undo()
    _load_order(spark, wh, "two", workdir, line.format(2))
    assert state() == [[2], [1, 2], [2]]


def test_hidden_raw_files_fail_the_load(spark, workdir):
    zone = _zone(f"{workdir}/raw", HEADER + "1,A\n")
    with open(f"{zone}/_late.csv", "w") as fh:
        fh.write(HEADER + "2,A\n")
    with pytest.raises(ValueError, match="_late.csv"):
        jobs.load_sales(spark, zone, _warehouse(spark, workdir), None)
