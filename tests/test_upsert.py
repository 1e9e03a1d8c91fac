"""The upsert against the same delete-then-insert run in DuckDB, on generated keyed rows."""

from __future__ import annotations

from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertide.operators.upsert import append_rows, delete_matching, upsert

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", None]), st.integers(0, 3)), max_size=12)
SCHEMA = "k bigint, txt string, n int"


def _duckdb_upsert(target, stage):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k BIGINT, txt VARCHAR, n INTEGER)")
    con.execute("CREATE TABLE s (k BIGINT, txt VARCHAR, n INTEGER)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if stage:
        con.executemany("INSERT INTO s VALUES (?, ?, ?)", stage)
    con.execute("DELETE FROM t USING s WHERE t.k = s.k")
    con.execute("INSERT INTO t SELECT * FROM s")
    return Counter(con.execute("SELECT * FROM t").fetchall())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, stage=ROWS)
def test_upsert_equals_delete_then_insert(spark, target, stage):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(stage, SCHEMA)
    got = Counter(tuple(r) for r in upsert(t, s, ["k"]).collect())
    assert got == _duckdb_upsert(target, stage)


def test_null_keys_never_match_and_duplicates_all_come_in(spark):
    # Made-up keyed rows: a NULL key on both sides and a key staged twice.
    t = spark.createDataFrame([(None, "old", 1), (1, "old", 1), (2, "keep", 1)], SCHEMA)
    s = spark.createDataFrame([(None, "new", 2), (1, "new", 2), (1, "new", 2)], SCHEMA)
    got = sorted(upsert(t, s, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.txt))
    assert [tuple(r) for r in got] == [(1, "new", 2), (1, "new", 2), (2, "keep", 1), (None, "new", 2), (None, "old", 1)]


def test_composite_keys_need_both_parts(spark):
    schema = "a string, b string, n int"
    t = spark.createDataFrame([("x", "y", 1), ("x", None, 1), ("x", "z", 1)], schema)
    s = spark.createDataFrame([("x", "y", 2), ("x", None, 2)], schema)
    got = sorted((tuple(r) for r in delete_matching(t, s, ["a", "b"]).collect()), key=lambda r: r[1] or "")
    assert got == [("x", None, 1), ("x", "z", 1)]


def test_append_keeps_target_order_and_types(spark):
    t = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    s = spark.createDataFrame([(2, "b", 3)], "k int, txt string, n long")
    out = append_rows(t, s)
    assert out.dtypes == t.dtypes and out.count() == 2


def test_delete_keeps_target_column_order(spark):
    t = spark.createDataFrame([(1, "a", 1)], "n int, txt string, k bigint")
    s = spark.createDataFrame([(5, "b", 1)], SCHEMA)
    assert delete_matching(t, s, ["k"]).columns == ["n", "txt", "k"]
