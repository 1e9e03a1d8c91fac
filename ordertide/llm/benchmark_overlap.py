"""Benchmark passages in training documents: a Wu-Manber search for many word sequences at once.

Every run of ten consecutive words of a benchmark item is a pattern; an item of fewer words is one
pattern. Words are compared by 64-bit hashes. For patterns of one length, a table tells how far the
search may move on after it has seen a pair of words: past the pair if no pattern holds it, else up
to where the pair last stands in a pattern. Only where a pair ends some pattern are the patterns
that end so compared in full. So most words of a document are never looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import schema_with_id
from ordertide.llm.words import ALPHANUMERIC, BASE, pieces, word_hashes

#: Benchmark items searched for in one go; more items mean further searches over the same rows.
ITEMS_PER_SEARCH = 20_000


class PatternSearch:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[int, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.shifts: dict[int, int] = {}
        self.endings: dict[int, list[tuple[tuple[int, ...], set[str]]]] = defaultdict(list)
        for words, items in patterns.items():
            blocks = block_hashes(np.array(words, np.uint64), self.block).tolist()
            for place, block in enumerate(blocks):
                shift = len(blocks) - 1 - place
                self.shifts[block] = min(shift, self.shifts.get(block, shift))
            self.endings[blocks[-1]].append((words, items))

    def find(self, words: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """``(first word, items)`` of every occurrence."""
        blocks = block_hashes(words, self.block).tolist()
        last, longest = self.length - self.block, self.length - self.block + 1
        at, shifts = last, self.shifts
        while at < len(blocks):
            shift = shifts.get(blocks[at], longest)
            if shift:
                at += shift
                continue
            window = tuple(words[at - last : at + self.block].tolist())
            for pattern, items in self.endings[blocks[at]]:
                if pattern == window:
                    yield at - last, items
            at += 1


def block_hashes(words: np.ndarray, block: int) -> np.ndarray:
    return words if block == 1 else words[:-1] * np.uint64(BASE) + words[1:]


def build_searches(items: list[tuple[str | None, str | None]], window: int) -> list[PatternSearch]:
    patterns: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    hashes, bounds = word_hashes(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    for (name, _), begin, end in zip(items, bounds[:-1], bounds[1:]):
        words, length = hashes[begin:end].tolist(), min(window, end - begin)
        for i in range(len(words) - length + 1 if length else 0):
            patterns[length][tuple(words[i : i + length])] |= {name} - {None}
    return [PatternSearch(length, found) for length, found in sorted(patterns.items())]


def _search(batches: Iterator[pa.RecordBatch], searches: list[PatternSearch]) -> Iterator[pa.RecordBatch]:
    """Adds the hit places and items of one set of searches to those already found."""
    for batch in pieces(batches):
        hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
        places, found = batch.column("places").to_pylist(), batch.column("items").to_pylist()
        for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            hits, names = set(places[row]), set(found[row])
            for search in searches:
                for start, items in search.find(hashes[begin:end]):
                    hits.update(range(start, start + search.length))
                    names |= items
            places[row], found[row] = sorted(hits), sorted(names)
        columns = [batch.column("id"), batch.column("text"), pa.array(np.diff(bounds)),
                   pa.array(places, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "places", "items"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id") -> DataFrame:
    """``(id, text, n_words, places, items)`` for each row of ``docs(id, text)``.

    ``places`` are the words, counted from 0, that lie in an occurrence of a window of an item of
    ``benchmark(item_id, text)``; ``items`` are the ids of these items as text, sorted. Words are runs
    of digits, letters and non-ASCII characters; A-Z count as a-z. A null text has no words. An item
    without words is never found, one with a null id is found but not named. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    parts = -(-items.count() // ITEMS_PER_SEARCH)
    found = docs.select(
        F.col(id).alias("id"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("places"), F.array().cast("array<string>").alias("items"),
    )
    for part in range(max(1, parts)):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))) == part).collect()
        searches = build_searches([tuple(r) for r in rows], window)
        found = found.mapInArrow(
            lambda batches, searches=searches: _search(batches, searches),
            schema_with_id(docs, id, "text string, n_words long, places array<long>, items array<string>"),
        )
    return found.withColumnRenamed("id", id)


def overlap_digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of the items for each row of ``benchmark_overlap``."""
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("places") > 0).alias("contaminated"),
    )
