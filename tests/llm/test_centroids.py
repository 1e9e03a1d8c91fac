from __future__ import annotations

import math
from hashlib import sha256

import pytest

from ordertide.llm.centroids import cluster_vectors, first_by_hash, grid_vectors

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def vectors(spark):
    """Made-up vectors of two components with ties, repeats, gaps and odd rows."""
    rows = [(i, [math.sin(i * i), (i % 7) / 8 - 0.4], i) for i in range(200)]
    rows += [(500 + i, [0.25, -0.25], 0) for i in range(100)]
    rows += [(900, None, 0), (901, [1.0], 0), (902, [1.0, None], 0), (903, [NAN, 1.0], 0), (904, [INF, 1.0], 0), (None, [0.5, 0.5], 0), (3, [9.0, 9.0], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")


def plain(rows, count, rounds):
    order = sorted(rows, key=lambda row: (row[0] is None, sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [row[1] for row in order[:count]]

    def assigned():
        return [min((sum((x - c) ** 2 for x, c in zip(v, centroid)), k) for k, centroid in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        members = [[v for (_, v), (_, k) in zip(rows, assigned()) if k == n] for n in range(count)]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else old for m, old in zip(members, centroids)]
    found = assigned()
    total = sum(d for d, _ in found)
    return [
        (i, k, d, sum(e for e, n in found if n == k), total, sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for (i, _), (d, k) in zip(rows, found)
    ]


def test_clusters_equal_a_plain_computation(vectors):
    grid = grid_vectors(vectors, components=2, scale=256)
    rows = [(row.vec_id, row.embedding) for row in grid.collect()]
    assert len(rows) == 302
    found = cluster_vectors(grid, first_by_hash(grid, 12, 2), rounds=3).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain(rows, 12, 3)))


def test_fewer_vectors_than_centroids_and_none(vectors):
    few = grid_vectors(vectors.where("vec_id in (4, 5, 900)"), components=2, scale=256)
    assert {row.distance for row in cluster_vectors(few, first_by_hash(few, 40, 2), rounds=2).collect()} == {0}
    none = few.limit(0)
    empty = cluster_vectors(none, first_by_hash(none, 40, 2), rounds=2)
    assert empty.collect() == [] and len(empty.columns) == 6
