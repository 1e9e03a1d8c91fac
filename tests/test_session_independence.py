"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from tests.bags import describe_difference, duckdb_bag, duckdb_views, spark_bag
from tests.test_reference_sql import CASES, TABLES

NAMES = ["conform_sales", "cast_integers", "cast_decimals", "sales_by_order_year", "upsert_sales",
         "dedupe_notifications", "arrival_requests", "arrival_reconcile", "rollup_drift"]


@pytest.fixture()
def lenient_pacific_session(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_without_ansi_in_another_time_zone(lenient_pacific_session, data_root, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/odd"
    got = spark_bag(job(lenient_pacific_session, tables_dir))
    want = duckdb_bag(duckdb_views(tables_dir, TABLES), sql)
    assert got == want, describe_difference(got, want)
