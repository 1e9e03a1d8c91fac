"""Roll-ups of the fact table: revenue, cost, profit, units and order count per key.

``summarize`` is one hash aggregate. Spark plans it as a partial aggregate before the shuffle and
a final one after it, so a key that holds a large share of the rows (one country holds about a
tenth of all orders) is collapsed map-side and never lands whole on one reducer. Only the key and
measure columns are read, which prunes the Parquet scan to six or seven of fourteen columns.

Semantics: keys compare exactly (case, spaces and Unicode form count) and NULL is a group of its
own; sums skip NULLs and are NULL when every value is; ``order_count`` counts rows, repeats
included. The decimal sums are exact (Spark widens to ``decimal(25,2)``) and are stored as
``decimal(18,2)``; a larger sum fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.checks import fit_decimal
from ordertide.functions.dates import date_text_year
from ordertide.schema import COUNTRY_ITEM_KEYS, REGION_KEYS

MONEY_MEASURES = ("total_revenue", "total_cost", "total_profit")


def summarize(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The five roll-up measures per distinct value of ``keys`` over every row of ``facts``."""
    sums = facts.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in MONEY_MEASURES],
        F.sum("units_sold").alias("total_units_sold"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return sums.select(
        *[F.col(k) for k in keys],
        *[fit_decimal(F.col(m), 18, 2, m).alias(m) for m in MONEY_MEASURES],
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.col("order_count"),
    )


def summarize_sets(facts: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Several roll-ups from one scan: grouping sets over the union of the keys.

    Each input row is expanded once per key set right before the partial aggregate, in the same
    stage as the scan, so the one shuffle still carries only partial sums per group. ``set_id``
    tells the roll-ups apart (a NULL key value is a group; a key outside the set is NULL).
    """
    columns = list(dict.fromkeys(k for keys in key_sets for k in keys))
    sums = facts.groupingSets([list(keys) for keys in key_sets], *columns).agg(
        F.grouping_id(*columns).alias("set_id"),
        *[F.sum(m).alias(m) for m in MONEY_MEASURES],
        F.sum("units_sold").alias("total_units_sold"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return sums.select(
        "set_id",
        *[F.col(k) for k in columns],
        *[fit_decimal(F.col(m), 18, 2, m).alias(m) for m in MONEY_MEASURES],
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.col("order_count"),
    )


def set_id(all_keys: Sequence[str], keys: Sequence[str]) -> int:
    """The ``grouping_id`` of one key set: a bit per key column left out of the set."""
    n = len(all_keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(all_keys) if k not in keys)


def sales_by_region(facts: DataFrame) -> DataFrame:
    return summarize(facts, REGION_KEYS)


def sales_by_country_item(facts: DataFrame) -> DataFrame:
    return summarize(facts, COUNTRY_ITEM_KEYS)


def sales_by_item_type(facts: DataFrame) -> DataFrame:
    return summarize(facts, ["item_type"])


def sales_by_country(facts: DataFrame) -> DataFrame:
    return summarize(facts, ["country"])


def sales_by_channel_priority(facts: DataFrame) -> DataFrame:
    return summarize(facts, ["sales_channel", "order_priority"])


def sales_by_order_year(facts: DataFrame) -> DataFrame:
    """Measures per calendar year of the order-date text; unreadable dates form the NULL year."""
    return summarize(facts.withColumn("order_year", date_text_year(F.col("order_date"))), ["order_year"])


def approx_distinct_orders(facts: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL uuids per key, with the exact row count.

    A relative standard deviation of 1% keeps the estimate well inside 5% of the exact count, and
    the sketch is merged map-side, so the shuffle carries one small sketch per key and task.
    """
    return facts.groupBy(*keys).agg(
        F.approx_count_distinct("uuid", rsd).cast("bigint").alias("distinct_orders"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_revenue_quantiles(facts: DataFrame, keys: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ``total_revenue`` per key, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per key; ``accuracy`` 10000 bounds the
    rank error at 0.01% of the group size.
    """
    q = F.percentile_approx("total_revenue", [0.5, 0.9], accuracy)
    return (
        facts.where(F.col("total_revenue").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            *keys,
            "n",
            F.col("q")[0].cast("decimal(15,2)").alias("p50"),
            F.col("q")[1].cast("decimal(15,2)").alias("p90"),
        )
    )
