"""Roll-up jobs over the landing tables: fresh summaries, upserts into stored roll-ups, drift.

``sales_facts`` is the fact table; ``region_rollup`` and ``country_item_rollup`` are the stored
roll-ups as the last refresh left them (stale values are expected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import aggregate as agg
from ordertide.operators import reports
from ordertide.operators.upsert import delete_matching, upsert
from ordertide.plans.sqltext import summary, upsert_text
from ordertide.schema import COUNTRY_ITEM_KEYS, REGION_KEYS
from ordertide.sources.tables import read_table


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_facts")


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, profit, units and order count per region."""
    return agg.sales_by_region(_facts(spark, tables_dir))


def sales_by_country_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measures per country and item type."""
    return agg.sales_by_country_item(_facts(spark, tables_dir))


def sales_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sales_by_item_type(_facts(spark, tables_dir))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country; the largest country holds about a tenth of the rows and is merged map-side."""
    return agg.sales_by_country(_facts(spark, tables_dir))


def sales_by_channel_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sales_by_channel_priority(_facts(spark, tables_dir))


def sales_by_order_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sales_by_order_year(_facts(spark, tables_dir))


def approx_distinct_orders_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_distinct_orders(_facts(spark, tables_dir), list(REGION_KEYS))


def approx_revenue_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_revenue_quantiles(_facts(spark, tables_dir), list(REGION_KEYS))


def shipping_days_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders take to ship, by region and order priority."""
    return reports.shipping_days(_facts(spark, tables_dir), ["region", "order_priority"])


def delete_by_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored country-item rows whose country and item type both match no fresh row."""
    fresh = agg.sales_by_country_item(_facts(spark, tables_dir))
    return delete_matching(read_table(spark, tables_dir, "country_item_rollup"), fresh, COUNTRY_ITEM_KEYS)


def upsert_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored region roll-up after upserting a fresh one by region."""
    fresh = agg.sales_by_region(_facts(spark, tables_dir))
    return upsert(read_table(spark, tables_dir, "region_rollup"), fresh, REGION_KEYS)


def upsert_country_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored country-item roll-up after upserting a fresh one on both keys."""
    fresh = agg.sales_by_country_item(_facts(spark, tables_dir))
    return upsert(read_table(spark, tables_dir, "country_item_rollup"), fresh, COUNTRY_ITEM_KEYS)


def rollup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored region roll-up against a fresh one: new, stale, matching and differing regions."""
    fresh = agg.sales_by_region(_facts(spark, tables_dir))
    return reports.rollup_drift(read_table(spark, tables_dir, "region_rollup"), fresh, "region")


def rollup_totals_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact totals next to the totals of both fresh roll-ups."""
    return reports.rollup_totals(_facts(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over the landing tables as views.

SALES_BY_REGION_SQL = summary("sales_facts", ["region"])
SALES_BY_COUNTRY_ITEM_SQL = summary("sales_facts", ["country", "item_type"])
SALES_BY_ITEM_TYPE_SQL = summary("sales_facts", ["item_type"])
SALES_BY_COUNTRY_SQL = summary("sales_facts", ["country"])
SALES_BY_CHANNEL_PRIORITY_SQL = summary("sales_facts", ["sales_channel", "order_priority"])



def _date_sql(text: str) -> str:
    return rf"""CASE
    WHEN regexp_full_match({text}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN TRY_CAST(
        regexp_extract({text}, '(\d{{4}})$', 1) || '-' || lpad(regexp_extract({text}, '^(\d{{1,2}})/', 1), 2, '0')
        || '-' || lpad(regexp_extract({text}, '/(\d{{1,2}})/', 1), 2, '0') AS DATE)
    WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({text} AS DATE)
  END"""


SALES_BY_ORDER_YEAR_SQL = summary(
    f"(SELECT CAST(year({_date_sql('order_date')}) AS INTEGER) AS order_year, * FROM sales_facts)", ["order_year"]
)

SHIPPING_DAYS_BY_PRIORITY_SQL = f"""
SELECT region, order_priority, count(*) AS order_count, count(days) AS dated,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS p50_days, CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days
FROM (SELECT region, order_priority, date_diff('day', {_date_sql('order_date')}, {_date_sql('ship_date')}) AS days FROM sales_facts)
GROUP BY region, order_priority
"""

_ROLLUP_COLUMNS_REGION = "region, total_revenue, total_cost, total_profit, total_units_sold, order_count"
_ROLLUP_COLUMNS_COUNTRY_ITEM = "country, item_type, total_revenue, total_cost, total_profit, total_units_sold, order_count"

DELETE_BY_COMPOSITE_KEY_SQL = (
    f"SELECT {_ROLLUP_COLUMNS_COUNTRY_ITEM} FROM country_item_rollup AS t WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({SALES_BY_COUNTRY_ITEM_SQL}) AS s WHERE s.country = t.country AND s.item_type = t.item_type)"
)
UPSERT_REGION_SQL = upsert_text("region_rollup", f"({SALES_BY_REGION_SQL})", ["region"], _ROLLUP_COLUMNS_REGION)
UPSERT_COUNTRY_ITEM_SQL = upsert_text(
    "country_item_rollup", f"({SALES_BY_COUNTRY_ITEM_SQL})", ["country", "item_type"], _ROLLUP_COLUMNS_COUNTRY_ITEM
)

ROLLUP_DRIFT_SQL = f"""
WITH fresh AS ({SALES_BY_REGION_SQL}),
stored AS (
  SELECT s.region,
         count(*) AS stored_rows,
         CAST(sum(s.total_revenue) AS DECIMAL(38,2)) AS stored_revenue,
         CAST(sum(s.order_count) AS BIGINT) AS stored_order_count,
         count(*) FILTER (WHERE f.order_count IS NOT NULL
             AND s.total_revenue IS NOT DISTINCT FROM f.total_revenue AND s.total_cost IS NOT DISTINCT FROM f.total_cost
             AND s.total_profit IS NOT DISTINCT FROM f.total_profit
             AND s.total_units_sold IS NOT DISTINCT FROM f.total_units_sold AND s.order_count = f.order_count) AS matching
  FROM region_rollup AS s LEFT JOIN fresh AS f ON s.region IS NOT DISTINCT FROM f.region
  GROUP BY s.region
)
SELECT COALESCE(s.region, f.region) AS region, COALESCE(s.stored_rows, 0) AS stored_rows, s.stored_revenue,
       s.stored_order_count, f.total_revenue AS fresh_revenue, f.order_count AS fresh_order_count,
       CASE WHEN s.stored_rows IS NULL THEN 'new' WHEN f.order_count IS NULL THEN 'stale'
            WHEN s.matching = 1 THEN 'match' ELSE 'differs' END AS status
FROM stored AS s FULL OUTER JOIN fresh AS f ON s.region IS NOT DISTINCT FROM f.region
"""

ROLLUP_TOTALS_RECONCILE_SQL = f"""
WITH r AS ({SALES_BY_REGION_SQL}), c AS ({SALES_BY_COUNTRY_ITEM_SQL})
SELECT (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM sales_facts) AS fact_revenue,
       (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM r) AS region_revenue,
       (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM c) AS country_item_revenue,
       (SELECT CAST(sum(units_sold) AS BIGINT) FROM sales_facts) AS fact_units,
       (SELECT CAST(sum(total_units_sold) AS BIGINT) FROM r) AS region_units,
       (SELECT CAST(sum(total_units_sold) AS BIGINT) FROM c) AS country_item_units,
       (SELECT count(*) FROM sales_facts) AS fact_rows,
       (SELECT CAST(sum(order_count) AS BIGINT) FROM r) AS region_orders,
       (SELECT CAST(sum(order_count) AS BIGINT) FROM c) AS country_item_orders
"""
