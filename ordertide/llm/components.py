"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Alternates two steps that hang every node below the smallest one it can see, so that chains
    shorten by half or more each time, until no node hangs below two others or below one that hangs itself.
    All steps are minimums over each node's edges; the driver sees one flag a turn. Edges with a null end are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a <> b").select(high, low).distinct()
    node = Window.partitionBy("a")
    least = F.col("least").alias("b")
    while True:
        both = edges.union(edges.select("b", "a")).withColumn("least", F.least("a", F.min("b").over(node)))
        edges = both.where("b > a").select(F.col("b").alias("a"), least)
        # Brought together by node first, rows stay put for both the comparison and the minimum.
        hung = edges.repartition("a").distinct().withColumn("least", F.min("b").over(node))
        edges = checkpointed(hung.select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), least).distinct())
        ends = edges.select("a", F.lit(1).alias("above")).union(edges.select("b", F.lit(0)))
        if ends.groupBy("a").agg(F.sum("above").alias("n"), F.min("above").alias("least")).where("n > least").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
