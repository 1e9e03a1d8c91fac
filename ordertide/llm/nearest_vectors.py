"""Exact search for the largest inner products with M-trees.

Vectors are points in a metric space once each has one more coordinate that gives all the same norm:
then the nearest point has the largest inner product. An M-tree keeps points in pages. Each page has
a routing point, a covering radius, and its members' distances to the routing point. A query visits
pages from the nearest on. The triangle inequality rules out pages that lie too far away, and, by the
stored distances, members that need not be compared.

Spark deals the vectors by nearest pivot and distance into blocks of bounded size and builds one tree
in each. Queries first search the block nearest to them; the result then limits which other blocks
they are sent to.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import checkpointed

PAGE = 64
#: Vectors in a block, as long as there are no more than ``MOST_BLOCKS`` blocks.
BLOCK = 4096
MOST_BLOCKS = 20_000
PIVOTS = 256
#: Queries sent to a block together.
QUERIES = 256


@dataclass
class Page:
    """Members of a leaf: ids, vectors, last coordinates, and distances to the routing point."""

    center: np.ndarray
    center_lift: float
    radius: float
    ids: np.ndarray
    vectors: np.ndarray
    to_center: np.ndarray


def distances(vectors: np.ndarray, lifts: np.ndarray, center: np.ndarray, lift: float) -> np.ndarray:
    """Distances of points to one; ``lifts`` are the added coordinates."""
    return np.sqrt(((vectors - center).astype(np.float64) ** 2).sum(axis=1) + (lifts - lift) ** 2)


def build_pages(ids: np.ndarray, vectors: np.ndarray, lifts: np.ndarray) -> list[Page]:
    """Halve the points between two far ones until each part fits a page."""
    pages, parts = [], [np.arange(len(ids))]
    while parts:
        part = parts.pop()
        middle = vectors[part].mean(axis=0)
        router = part[distances(vectors[part], lifts[part], middle, lifts[part].mean()).argmin()]
        away = distances(vectors[part], lifts[part], vectors[router], lifts[router])
        if len(part) <= PAGE:
            pages.append(Page(vectors[router], lifts[router], float(away.max()), ids[part], vectors[part], away))
            continue
        one = part[away.argmax()]
        from_one = distances(vectors[part], lifts[part], vectors[one], lifts[one])
        other = part[from_one.argmax()]
        order = np.argsort(from_one - distances(vectors[part], lifts[part], vectors[other], lifts[other]), kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return pages


def search(pages: list[Page], query: np.ndarray, own: int, norm: float, k: int, limit: float) -> list[tuple[int, int]]:
    """The best ``(score, id)`` of one tree for a query, without ``own`` and beyond distance ``limit``.

    ``norm`` is the squared norm of all lifted points. Bounds get a little slack for rounding.
    """
    whole = norm + float((query.astype(np.float64) ** 2).sum())
    to_pages = np.sqrt(np.maximum(0, whole - 2 * np.stack([p.center for p in pages]) @ query).astype(np.float64))
    slack = 1e-6 * (1 + np.sqrt(whole))
    best: list[tuple[int, int]] = []
    for least, number in sorted(zip(np.maximum(0, to_pages - [p.radius for p in pages]), range(len(pages)))):
        if least > limit + slack:
            break
        page = pages[number]
        near = np.abs(to_pages[number] - page.to_center) <= limit + slack
        near &= page.ids != own
        scores = page.vectors[near] @ query
        best = heapq.nsmallest(k, [*best, *zip((-scores).astype(np.int64).tolist(), page.ids[near].tolist())])
        if len(best) == k:
            limit = min(limit, float(np.sqrt(max(0.0, whole + 2 * best[-1][0]))))
    return [(-score, id) for score, id in best]


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled with zeros."""
    out = np.zeros((len(column), width), kind)
    for row, values in zip(out, column):
        row[: len(values)] = values.values.to_numpy(zero_copy_only=False)
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products with other rows.

    ``vectors(vec_id, vector)`` holds whole numbers whose squared norm fits 63 bits. Ties go to the
    smaller ``vec_id``. Rows whose id or vector is null take no part; missing last components are zeros.
    Rows with the query's own id are no candidates. A query row that is repeated counts once; an id is
    taken to stand for one vector.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    norm_of = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    count, norm, width = vectors.agg(F.count("*"), F.max(norm_of), F.max(F.size("vector"))).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    kind = np.float64 if norm < 1 << 52 else np.int64
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = _matrix(sample.column("vector").combine_chunks(), width, kind)

    def lifted(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, float(norm) - (rows.astype(np.float64) ** 2).sum(axis=1)))

    pivot_lifts = lifted(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width, kind)
            lifts = lifted(rows)
            away = np.stack([distances(rows, lifts, p, x) for p, x in zip(pivots, pivot_lifts)])
            columns = [batch.column(0), batch.column(1), pa.array(away.argmin(axis=0)), pa.array(away.min(axis=0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "pivot", "distance"])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), _matrix(b.column(1), width, kind)) for b in batches if b.num_rows]
        if rows:
            ids, points = (np.concatenate(x) for x in zip(*rows))
            pages = build_pages(ids, points, lifted(points))
            whole = build_root(pages)
            columns = [pa.array([int(ids.min())]), pa.array([pickle.dumps(whole)]), pa.array([pickle.dumps(pages)])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "root", "pages"])

    blocks = min(MOST_BLOCKS, -(-count // BLOCK))
    assigned = vectors.mapInArrow(assign, "vec_id long, vector array<long>, pivot long, distance double")
    trees = checkpointed(
        assigned.repartitionByRange(blocks, "pivot", "distance", "vec_id").select("vec_id", "vector")
        .mapInArrow(plant, "block long, root binary, pages binary")
    )
    roots = [(block, *pickle.loads(root)) for block, root in trees.select("block", "root").toLocalIterator()]
    numbers, centers, radii = (np.array([x[i] for x in roots]) for i in range(3))

    def route(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        """Send each query to the nearest block, or to all others that may hold something better."""
        for batch in batches:
            queries, limits = _matrix(batch.column(1), width, kind), batch.column(2).to_numpy(zero_copy_only=False)
            rows, targets = [], []
            for row, query in enumerate(queries):
                whole = norm + float((query.astype(np.float64) ** 2).sum())
                away = np.sqrt(np.maximum(0, whole - 2 * (centers @ query)).astype(np.float64))
                least = np.maximum(0, away - radii)
                nearest = np.lexsort((away, least))[0]
                wanted = np.flatnonzero(least <= limits[row] + 1e-6 * (1 + np.sqrt(whole)))
                found = [nearest] if first else wanted[wanted != nearest]
                rows += [row] * len(found)
                targets += numbers[found].tolist()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(targets, pa.int64())], ["query_id", "vector", "limit", "block"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pages, out = pickle.loads(batch.column(0)[row].as_py()), []
                for query in batch.column(1)[row].as_py():
                    vector = np.zeros(width, kind)
                    vector[: len(query["vector"])] = query["vector"]
                    for score, id in search(pages, vector, query["query_id"], float(norm), k, query["limit"]):
                        out.append((query["query_id"], id, score))
                columns = [pa.array([x[i] for x in out], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def ask(queries: DataFrame, first: bool) -> DataFrame:
        routed = queries.mapInArrow(lambda x: route(x, first), "query_id long, vector array<long>, limit double, block long")
        parts = max(1, -(-count // (QUERIES * BLOCK)))
        asked = routed.groupBy("block", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")).agg(
            F.collect_list(F.struct("query_id", "vector", "limit")).alias("queries")
        )
        return asked.join(trees, "block").select("pages", "queries").mapInArrow(visit, "query_id long, vec_id long, score long")

    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.lit(float("inf")).alias("limit"))
    queries = queries.dropDuplicates(["query_id", "vector"])
    nearby = checkpointed(ask(queries, first=True))
    worst = nearby.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("worst"))
    squared = F.lit(float(norm)) + norm_of.cast("double") - 2 * F.col("worst")
    limit = F.when(F.col("found") >= k, F.sqrt(F.greatest(F.lit(0.0), squared))).otherwise(float("inf"))
    limited = queries.drop("limit").join(worst, "query_id", "left").select("query_id", "vector", limit.alias("limit"))
    found = nearby.union(ask(limited, first=False))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score"))


def build_root(pages: list[Page]) -> tuple[np.ndarray, float]:
    """A routing point for all pages and the radius that covers them."""
    centers, lifts = np.stack([p.center for p in pages]), np.array([p.center_lift for p in pages])
    middle = distances(centers, lifts, centers.mean(axis=0), lifts.mean()).argmin()
    away = distances(centers, lifts, centers[middle], lifts[middle])
    return centers[middle], float((away + [p.radius for p in pages]).max())


def quantized(embedding: str, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if any component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
