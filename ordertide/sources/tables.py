"""Landing tables kept as one Parquet dataset per table under a directory (``<dir>/<name>.parquet``).

``raw_sales`` holds raw CSV lines as text with their ``source_file``, ``raw_files`` the listing
of the raw zone, ``upload_events`` the upload notifications, ``sales_facts`` the accumulated fact
table, and ``region_rollup`` / ``country_item_rollup`` the stored roll-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table; Parquet scans prune columns and push filters down by themselves."""
    return spark.read.parquet(table_path(tables_dir, name))
