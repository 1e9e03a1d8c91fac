"""Approximate per-region distinct orders and revenue quantiles against exact brute force."""

from __future__ import annotations

import math

import pytest

from ordertide.plans import rollups
from tests.bags import duckdb_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_orders_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r.region: (r.distinct_orders, r.rows) for r in rollups.approx_distinct_orders_by_region(spark, tables_dir).collect()}
    con = duckdb_views(tables_dir, ["sales_facts"])
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT region, count(DISTINCT uuid), count(*) FROM sales_facts GROUP BY region").fetchall()}
    assert got.keys() == exact.keys()
    for region, (estimate, rows) in got.items():
        distinct, exact_rows = exact[region]
        assert rows == exact_rows
        assert abs(estimate - distinct) <= 0.05 * distinct, region


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = rollups.approx_revenue_quantiles_by_region(spark, tables_dir).collect()
    con = duckdb_views(tables_dir, ["sales_facts"])
    values: dict = {}
    for region, revenue in con.execute(
        "SELECT region, total_revenue FROM sales_facts WHERE total_revenue IS NOT NULL ORDER BY 2"
    ).fetchall():
        values.setdefault(region, []).append(revenue)
    assert {r.region for r in got} == set(values)
    for r in got:
        ordered = values[r.region]
        n = len(ordered)
        assert r.n == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            # Ranks counted from 1; a value repeated in the group covers a run of ranks.
            low = ordered.index(value) + 1
            high = n - ordered[::-1].index(value)
            # The nearest rank: for small groups no whole rank lies within 1% of n of q * n itself.
            target = math.ceil(q * n)
            assert low - 0.01 * n <= target <= high + 0.01 * n, (r.region, q, value)
