"""Jobs over the raw-zone listing, the raw lines and the upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import notifications, reports
from ordertide.plans.sqltext import CONFORMED_RAW, SALES_COLUMN_LIST
from ordertide.sources.tables import read_table


def dedupe_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per notification id with its first delivery and delivery count."""
    return notifications.dedupe_notifications(read_table(spark, tables_dir, "upload_events"))


def arrival_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects never announced, announcements for missing objects, and notification lag."""
    return notifications.arrival_reconcile(
        read_table(spark, tables_dir, "raw_files"), read_table(spark, tables_dir, "upload_events")
    )


def arrival_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after their arrival files are announced, day by day."""
    return notifications.arrival_lag_by_day(
        read_table(spark, tables_dir, "raw_files"), read_table(spark, tables_dir, "upload_events")
    )


def arrival_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run requests the notifications start, computed in batch over all deliveries."""
    return notifications.arrival_requests(read_table(spark, tables_dir, "upload_events"))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: arrival time, whether the stream takes it, its lines, orders and revenue."""
    files = read_table(spark, tables_dir, "raw_files")
    return reports.file_row_counts(
        read_table(spark, tables_dir, "raw_sales"), files, notifications.accepted_name(F.col("file_path"))
    )


def cross_file_uuid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders sent in more than one raw file, with versions and the first and last file."""
    return reports.cross_file_conflicts(read_table(spark, tables_dir, "raw_sales"), read_table(spark, tables_dir, "raw_files"))


# Reference SQL (DuckDB) for the jobs above, over the landing tables as views.

DEDUPE_NOTIFICATIONS_SQL = """
WITH d AS (
  SELECT event_id, received_at,
         CASE WHEN records IS NOT NULL THEN len(records) END AS record_count,
         CASE WHEN records IS NOT NULL THEN len(list_filter(records, lambda r: suffix(r.key, '.csv'))) END AS csv_keys
  FROM upload_events
)
SELECT event_id, min(received_at) AS first_received_at, count(*) AS deliveries,
       CAST(first(record_count ORDER BY received_at, COALESCE(-record_count, 1), csv_keys) AS INTEGER) AS record_count,
       CAST(first(csv_keys ORDER BY received_at, COALESCE(-record_count, 1), csv_keys) AS INTEGER) AS csv_keys
FROM d GROUP BY event_id
"""
ARRIVAL_RECONCILE_SQL = """
WITH n AS (
  SELECT r.bucket AS bucket, r.key AS key, count(*) AS notified, min(received_at) AS first_received_at
  FROM (SELECT received_at, unnest(records) AS r FROM upload_events) WHERE r.key IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(f.bucket, n.bucket) AS bucket, COALESCE(f.file_path, n.key) AS key, f.file_path IS NOT NULL AS listed,
       COALESCE(n.notified, 0) AS notified, n.first_received_at,
       epoch_us(n.first_received_at) - epoch_us(f.modified_at) AS lag_us
FROM raw_files AS f FULL OUTER JOIN n ON f.bucket = n.bucket AND f.file_path = n.key
"""
ARRIVAL_LAG_BY_DAY_SQL = f"""
WITH lags AS (
  SELECT CAST(make_timestamp(epoch_us(f.modified_at)) AS DATE) AS arrival_day, r.lag_us
  FROM raw_files AS f JOIN ({ARRIVAL_RECONCILE_SQL}) AS r ON r.bucket = f.bucket AND r.key = f.file_path
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY arrival_day ORDER BY lag_us NULLS LAST) AS place,
         count(lag_us) OVER (PARTITION BY arrival_day) AS n
  FROM lags
)
SELECT arrival_day, count(*) AS files, count(lag_us) AS announced,
       min(lag_us) FILTER (WHERE 2 * place >= n) AS p50_us, min(lag_us) FILTER (WHERE 10 * place >= 9 * n) AS p90_us
FROM ranked GROUP BY arrival_day
"""
_MICROS = "epoch_us(received_at)"
ARRIVAL_REQUESTS_SQL = f"""
SELECT r.bucket AS bucket, r.key AS key,
       strftime(make_timestamp({_MICROS}), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN {_MICROS} % 1000000 <> 0 THEN '.' || lpad(CAST({_MICROS} % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '+00:00' AS triggered_at
FROM (SELECT received_at, unnest(records) AS r FROM upload_events) WHERE suffix(r.key, '.csv')
"""
FILE_ROW_COUNTS_SQL = f"""
WITH l AS (
  SELECT source_file, count(*) AS data_lines, count(DISTINCT uuid) AS orders, sum(total_revenue) AS revenue
  FROM {CONFORMED_RAW} GROUP BY source_file
)
SELECT f.file_path, f.modified_at, suffix(f.file_path, '.csv') AS accepted, COALESCE(l.data_lines, 0) AS data_lines,
       COALESCE(l.orders, 0) AS orders, CAST(l.revenue AS DECIMAL(38,2)) AS revenue
FROM raw_files AS f LEFT JOIN l ON l.source_file = f.file_path
"""
CROSS_FILE_UUID_CONFLICTS_SQL = f"""
WITH lines AS (SELECT * FROM {CONFORMED_RAW} WHERE uuid IS NOT NULL),
pf AS (SELECT uuid, source_file, count(*) AS n FROM lines GROUP BY ALL),
ranked AS (SELECT pf.*, f.modified_at FROM pf LEFT JOIN raw_files AS f ON f.file_path = pf.source_file),
agg AS (
  SELECT uuid, count(*) AS files, CAST(sum(n) AS BIGINT) AS rows,
         first(source_file ORDER BY modified_at IS NULL, modified_at, source_file) AS first_file,
         first(source_file ORDER BY modified_at IS NULL DESC, modified_at DESC NULLS LAST, source_file DESC) AS last_file
  FROM ranked GROUP BY uuid HAVING count(*) >= 2
),
v AS (SELECT uuid, count(*) AS versions FROM (SELECT DISTINCT {SALES_COLUMN_LIST} FROM lines) GROUP BY uuid)
SELECT agg.uuid, files, rows, versions, first_file, last_file FROM agg JOIN v ON v.uuid = agg.uuid
"""
