"""Comparing query results as bags of rows, across Spark and DuckDB value types."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def spark_bag(df) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def duckdb_bag(con, sql: str) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())


def describe_difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_left}\nonly in sql ({sum((right - left).values())}): {only_right}"


def duckdb_views(tables_dir: str, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
