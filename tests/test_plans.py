"""Physical plans: pruned scans, one shuffle per roll-up, no Python in the load's hot path."""

from __future__ import annotations

import contextlib
import io
import re

from ordertide.operators.conform import conform
from ordertide.plans import facts, rollups
from ordertide.schema import RAW_HEADERS
from ordertide.sources.raw_zone import read_raw_files


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rollup_reads_only_its_columns(spark, data_root):
    text = plan(rollups.sales_by_region(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == sorted(
        ["region", "units_sold", "total_revenue", "total_cost", "total_profit"]
    )


def test_rollup_has_one_exchange_with_partial_aggregation(spark, data_root):
    text = plan(rollups.sales_by_country_item(spark, f"{data_root}/sf0.001"))
    assert text.count("Arguments: hashpartitioning") == 1
    assert "partial_sum" in text


def test_conform_runs_in_the_jvm(spark, data_root):
    text = plan(facts.conform_sales(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_upsert_deletes_with_an_anti_join_on_keys_only(spark, data_root):
    df = facts.upsert_sales(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in text
    raw_scans = [m for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan(df)) if "UnitsSold" in m or "uuid:string" in m]
    assert raw_scans, "the batch is read from the raw lines"


def test_conform_keeps_one_row_per_raw_row(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_sales.parquet")
    assert conform(raw).count() == raw.count()


def test_lines_of_arrived_files_stay_put(spark, workdir):
    """Lines get the place of their file in the scan, without a shuffle."""
    paths = [f"{workdir}/{name}.csv" for name in "ba"]
    for number, path in enumerate(paths, 1):
        with open(path, "w") as fh:
            fh.write(",".join(RAW_HEADERS) + f"\n{number}" + "," * (len(RAW_HEADERS) - 1) + "\n")
    lines = read_raw_files(spark, paths, "place")
    assert "hashpartitioning" not in plan(lines)
    assert sorted(lines.select("uuid", "place").collect()) == [("1", 1), ("2", 2)]
