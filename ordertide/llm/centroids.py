"""k-means over integer vectors, in DataFrame functions only.

Integers make every sum and distance exact, so the result depends neither on the order of rows nor on how
they are spread over machines. The centroids are literals in the plan: few enough for the driver, whatever
the number of vectors. Each round is one scan that sums up the columns of each cluster before anything moves.
"""

from __future__ import annotations

import json
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import stored


def grid_vectors(vectors: DataFrame, components: int, scale: int, vector: str = "embedding") -> DataFrame:
    """The rows whose ``vector`` has just so many components, all of them finite, as ``floor(scale * x)``."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    on_grid = F.transform(doubles, lambda x: F.floor(x * scale))
    return vectors.where((F.size(vector) == components) & finite).withColumn(vector, on_grid)


def first_by_hash(vectors: DataFrame, count: int, seed: int, id: str = "vec_id", vector: str = "embedding") -> list[list[int]]:
    """The vectors of the ``count`` rows whose ``seed:id`` has the smallest SHA-256: a sample that anyone can repeat."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256)
    return [row[0] for row in vectors.orderBy(order.asc_nulls_last(), vector).limit(count).select(vector).collect()]


def product(x: Column, y: Column) -> Column:
    """The inner product of two arrays of integers."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0).cast("long"), lambda total, value: total + value)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the nearest centroid by squared distance; of several, the first.

    ``distance`` lacks the vector's own square, which is the same for all centroids.
    """
    known = [{"square": sum(x * x for x in centroid), "at": centroid} for centroid in centroids]
    # Read as one text and folded into one literal, instead of one plan node for each component.
    literals = F.from_json(F.lit(json.dumps(known)), "array<struct<square long, at array<long>>>")
    distances = F.transform(
        literals, lambda c, i: F.struct((c["square"] - 2 * product(vector, c["at"])).alias("distance"), i.alias("cluster"))
    )
    return F.array_min(distances)


def moved(vectors: DataFrame, centroids: list[list[int]], vector: str = "embedding") -> list[list[int]]:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    places = range(len(centroids[0]))
    assigned = vectors.select(nearest(F.col(vector), centroids)["cluster"].alias("cluster"), F.col(vector).alias("x"))
    sums = assigned.groupBy("cluster").agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in places])
    # One row per centroid reaches the driver.
    found = {cluster: [total // rows for total in totals] for cluster, rows, *totals in sums.collect()}
    return [found.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster_vectors(
    vectors: DataFrame, centroids: list[list[int]], rounds: int, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    ``centroids`` are moved ``rounds`` times before the vectors are assigned. Distances are squared; inertia is
    their sum, over the cluster and over all. ``vectors`` are read once a round, so pass a stored table. The hash is that of the centroid's components, joined by commas.
    Repeated rows count each time, and null or repeated ids are kept. Without centroids, as of an empty table,
    there are no rows. Other columns play no part. Vectors too far apart for 64-bit distances raise an error.
    """
    vectors = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    if not centroids:
        return vectors.limit(0).selectExpr(
            f"id as `{id}`", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    for _ in range(rounds):
        centroids = moved(vectors, centroids, "vector")
    vector = F.col("vector")
    placed = vectors.select("id", product(vector, vector).alias("square"), nearest(vector, centroids).alias("nearest"))
    assigned = stored(placed.select("id", "nearest.cluster", (F.col("square") + F.col("nearest.distance")).alias("distance")))
    # One row per centroid again.
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [
        (number, inertia[number], sum(inertia.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids) if number in inertia
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    described = vectors.sparkSession.createDataFrame(clusters, schema)
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
