"""Two successive runs of the whole pipeline on small CSV batches with dirty and repeated keys."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.plans import jobs
from ordertide.sources.warehouse import Warehouse

HEADER = "uuid,Country,ItemType,SalesChannel,OrderPriority,OrderDate,Region,ShipDate,UnitsSold,UnitPrice,UnitCost,TotalRevenue,TotalCost,TotalProfit\n"
# Made-up order lines: unreadable numbers, a fractional unit count, an empty region, repeats.
BATCH_A = HEADER + """1,France,Fruit,Online,H,1/5/2020,Europe,1/9/2020,10,2.50,1.00,25.00,10.00,15.00
2,Japan,Tea,Offline,L,2/1/2020,Asia,2/3/2020,4,5.00,3.00,20.00,12.00,8.00
3,"Korea, South",Tea,Online,M,not a date,Asia,,2.9,1.005,1.00,2.01,2.00,0.01
4,Peru,Fruit,Online,C,3/1/2020,Americas,3/2/2020,1,9.00,4.00,9.00,4.00,5.00
x,France,Fruit,Offline,L,4/1/2020,Europe,4/2/2020,abc,1.00,1.00,7.00,$5,2.00
5,Chad,Fruit,Online,H,5/1/2020,,5/2/2020,3,1.00,0.50,3.00,1.50,1.50
"""
BATCH_B = HEADER + """4,France,Fruit,Online,C,3/1/2020,Europe,3/2/2020,2,9.00,4.00,18.00,8.00,10.00
6,Japan,Tea,Online,H,6/1/2020,Asia,6/2/2020,1,5.00,3.00,5.00,3.00,2.00
6,Japan,Tea,Online,H,6/1/2020,Asia,6/2/2020,1,5.00,3.00,5.00,3.00,2.00
x,France,Fruit,Offline,L,4/1/2020,Europe,4/2/2020,abc,1.00,1.00,7.00,$5,2.00
"""


def _counts(spark, wh: Warehouse, snapshot: str) -> tuple[int, int, int, int]:
    t = jobs.SalesTables()
    return (
        spark.read.parquet(snapshot).count(),
        wh.table(t.target_sales).count(),
        wh.table(t.target_region).count(),
        wh.table(t.target_country_item).count(),
    )


def test_two_batch_run(spark, workdir):
    zone, snapshot = f"{workdir}/raw", f"{workdir}/curated"
    os.makedirs(zone)
    wh = Warehouse(spark, f"golden_{uuid.uuid4().hex[:8]}", f"{workdir}/wh")
    with open(f"{zone}/sales.csv", "w") as fh:
        fh.write(BATCH_A)
    jobs.sales_full_run(spark, zone, wh, snapshot)
    assert _counts(spark, wh, snapshot) == (6, 6, 4, 5)

    with open(f"{zone}/sales.csv", "w") as fh:
        fh.write(BATCH_B)
    report = jobs.sales_full_run(spark, zone, wh, snapshot)
    assert report.records_read == 4
    assert _counts(spark, wh, snapshot) == (4, 9, 5, 5)

    t = jobs.SalesTables()
    keys = sorted((r.uuid for r in wh.table(t.target_sales).collect()), key=lambda k: (k is None, k or 0))
    assert keys == [1, 2, 3, 4, 5, 6, 6, None, None]
    region = sorted(
        (tuple(r) for r in wh.table(t.target_region).collect()), key=lambda r: (r[0] is None, r[0] or "")
    )
    d = Decimal
    assert region == [
        ("Americas", d("9.00"), d("4.00"), d("5.00"), 1, 1),
        ("Asia", d("32.01"), d("20.00"), d("12.01"), 8, 4),
        ("Europe", d("57.00"), d("18.00"), d("29.00"), 12, 4),
        (None, d("3.00"), d("1.50"), d("1.50"), 3, 1),
        (None, d("3.00"), d("1.50"), d("1.50"), 3, 1),
    ]


def _bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_refreshing_touched_groups_equals_a_full_refresh(spark, workdir):
    zone = f"{workdir}/raw"
    os.makedirs(zone)
    t = jobs.SalesTables()
    runs = {}
    for name, run in (("full", jobs.sales_full_run), ("touched", jobs.sales_incremental_run)):
        wh = runs[name] = Warehouse(spark, f"{name}_{uuid.uuid4().hex[:8]}", f"{workdir}/{name}")
        with open(f"{zone}/sales.csv", "w") as fh:
            fh.write(BATCH_A)
        jobs.sales_full_run(spark, zone, wh, None)
        # Marks the stored row of a group that the second batch does not touch.
        marked = wh.table(t.target_region).withColumn("order_count", F.expr("if(region = 'Untouched', 99, order_count)"))
        wh.replace(t.target_region, marked.unionByName(marked.limit(1).withColumn("region", F.lit("Untouched"))), "marked")
        with open(f"{zone}/sales.csv", "w") as fh:
            fh.write(BATCH_B)
        run(spark, zone, wh, None)
    # Order 4 moved from the Americas, which lose their last order and keep their old row, to Europe.
    touched = _bag(runs["touched"].table(t.stage_region).select("region"))
    assert touched == Counter([("Asia",), ("Europe",)])
    full, partly = (_bag(wh.table(t.target_region).where("region is not null")) for wh in runs.values())
    assert full == partly
    # Without a region in the batch, the NULL group is not added once more.
    assert runs["touched"].table(t.target_region).where("region is null").count() == 1


def test_repair_removes_equal_rows_and_rebuilds_the_rollups(spark, workdir):
    zone = f"{workdir}/raw"
    os.makedirs(zone)
    wh = Warehouse(spark, f"repair_{uuid.uuid4().hex[:8]}", f"{workdir}/wh")
    t = jobs.SalesTables()
    jobs.create_sales_tables(wh)
    assert {(r.rows_before, r.rows_after, r.revenue_after) for r in jobs.repair_warehouse(wh).collect()} == {(0, 0, None)}
    with open(f"{zone}/sales.csv", "w") as fh:
        fh.write(BATCH_A + BATCH_B.removeprefix(HEADER))
    for _ in range(2):
        jobs.sales_full_run(spark, zone, wh, None)
    report = {r.target: r for r in jobs.repair_warehouse(wh).collect()}
    # Orders 1 to 3 and 5, two versions of order 4, order 6 once and the line without a number once.
    assert (report[t.target_sales].rows_before, report[t.target_sales].rows_after) == (12, 8)
    assert len({r.revenue_after for r in report.values()}) == 1
    assert all(r.rows_before == r.rows_after for r in jobs.repair_warehouse(wh).collect())
