"""Components must equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ordertide.llm.near_duplicates import near_duplicates, nearest_tree, signatures, sketch


def shingles(text: str | None, words: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, int]:
    sets, root = {i: shingles(text, words) for i, text in rows}, {i: i for i, _ in rows}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  ", "One", "one", "two words", "Two  words"]
    for length in (8, 12, 20, 45, 120, 300):
        for _ in range(6):
            base = rng.choices(vocabulary, k=length)
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + length // 60)):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                texts.append(" ".join(copy[rng.randint(0, 1) :]))
    rows = list(enumerate(texts, 5))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == components(rows, words, percent)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(text, words)) for i, text in rows}


def test_a_large_group_of_near_copies(spark):
    """More sets share signatures than one list holds, and they only link through others."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[: i % 190], f"x{i}", *base[i % 190 + 1 :]]) for i in range(400)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 90).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [5, 9, 10, 19, 20, 33, 64, 100, 350, 1000] * 5:
        common = rng.integers(0, 1 << 63, size, np.int64).astype(np.uint64)
        extra = size * (100 - percent) // percent
        split = rng.integers(0, extra + 1)
        a, b = (np.sort(np.r_[common, rng.integers(0, 1 << 63, n, np.int64).astype(np.uint64)]) for n in (split, extra - split))
        if extra:
            assert set(signatures(a, percent)) & set(signatures(b, percent)), (size, split)


def test_odd_rows(odd, empty):
    found = {r.doc_id: r.component_id for r in near_duplicates(odd).collect()}
    count = len(found) // 2
    assert found[0] == 0 and found[count] == count
    assert found[count + 3] == found[3] == 3
    assert near_duplicates(empty).collect() == []


def test_a_tree_of_smallest_distances_joins_a_chain():
    """Sets that only link with their neighbours are joined by as many pairs as links are needed."""
    chain = [np.arange(i * 3, i * 3 + 60, dtype=np.uint64) for i in np.random.default_rng(1).permutation(60)]
    one, other = nearest_tree(np.stack([sketch(x) for x in chain]), np.array([len(x) for x in chain]))
    starts = np.array([x[0] for x in chain]).astype(int)
    assert len(one) == 59 and set(np.abs(starts[one] - starts[other])) == {3}
