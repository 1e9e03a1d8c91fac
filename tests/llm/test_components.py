"""Connected components against a plain search, and how often a turn moves its edges."""

from __future__ import annotations

import random

from ordertide.llm.components import connected_components


def _by_search(edges: list[tuple[int, int]]) -> dict[int, int]:
    label = {x: x for edge in edges for x in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_equal_a_search(spark):
    # Made-up graph: a shuffled chain, a star, a ring and loose pairs; some edges are there twice or have a null end.
    numbers = random.Random(5).sample(range(-500, 500), 200)
    edges = [*zip(numbers[:40], numbers[1:40]), *[(numbers[50], x) for x in numbers[51:90]]]
    edges += [*zip(numbers[100:130], numbers[101:130] + numbers[100:101]), *zip(numbers[140:170:2], numbers[141:170:2])]
    rows = [*edges, *edges[::3], *[(b, a) for a, b in edges[::5]], (None, numbers[0]), (numbers[60], None)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert len(found) == len({x for edge in edges for x in edge})
    assert {row["node"]: row["component"] for row in found} == _by_search(edges)


def test_a_turn_has_few_stages(spark):
    """Every stage costs the driver memory for its plan, code and tasks."""
    spark.sparkContext.setJobGroup("components", "one turn over a few pairs")
    try:
        connected_components(spark.createDataFrame([(1, 2), (3, 4)], "a long, b long"))
        status = spark.sparkContext.statusTracker()
        ran = [s for job in status.getJobIdsForGroup("components") for s in status.getJobInfo(job).stageIds]
        assert 0 < len([s for s in set(ran) if status.getStageInfo(s) and status.getStageInfo(s).numCompletedTasks]) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
