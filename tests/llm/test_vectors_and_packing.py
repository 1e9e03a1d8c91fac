from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm import nearest_vectors, packing
from ordertide.llm.nearest_vectors import quantized, top_products
from ordertide.llm.packing import pack_documents, token_lengths


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 200)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(6, 8))
    rows = [(int(i), (centers[i % 6] + rng.normal(size=8) * 0.2).tolist()) for i in rng.permutation(1500)]
    rows = [(i, rows[0][1] if i % 3 == 0 else v) for i, v in rows]
    rows += [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 8), (2300, [float("inf")] * 8), (2400, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products(frame.select("vec_id", quantized("embedding").alias("vector")), F.col("vec_id") % 100 == 0).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows[:1500]} | {2400: np.zeros(8, int)}
    expected = set()
    for q in [i for i in whole if i % 100 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == expected


def test_top_products_of_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (5, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_products(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 11)]
    assert top_products(frame.limit(1), F.lit(True)).collect() == []
    assert top_products(frame.limit(0), F.lit(True)).collect() == []


def test_top_products_of_a_repeated_query(spark):
    rows = [(0, [1, 1]), (0, [1, 1]), *((i, [i, 0]) for i in range(1, 15))]
    found = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(rank, 15 - rank) for rank in range(1, 11)]


def check_packing(pieces, lengths: dict[int, int], capacities: tuple[int, ...]) -> None:
    """Every token is somewhere once, nothing overlaps, and no shorter sequence would do."""
    sequences, documents = {}, {}
    for p in pieces:
        sequences.setdefault((p.sequence_id, p.capacity), []).append((p.place, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, p.length))
    assert len({number for number, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        used = 0
        for place, length in sorted(parts):
            assert place == used
            used += length
        assert capacity == min(c for c in capacities if c >= used)
    for parts in documents.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
    assert {i: sum(n for _, n in parts) for i, parts in documents.items()} == lengths


def test_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    rng = random.Random(1)
    capacities = (10, 20, 50)
    rows = [(i, rng.choice([None, 0, 1, 3, 9, 10, 11, 20, 49, 50, 51, 160])) for i in range(400)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, n long"), F.col("n"), capacities).collect()
    check_packing(packed, {i: n for i, n in rows if n}, capacities)
    assert sum({p.sequence_id: p.capacity for p in packed}.values()) < 1.1 * sum(n for _, n in rows if n)


def test_packing_takes_the_tightest_room():
    chosen, places, final = packing.pack([6, 7, 3, 4], (10,))
    assert chosen == [1, 0, 0, 1] and places == [0, 0, 7, 6] and final == [10, 10]


def test_packing_documents_of_equal_length():
    for length in (300, 600, 1100):
        _, _, final = packing.pack([length] * 800, (512, 1024, 2048, 4096, 8192))
        assert 800 * length > 0.85 * sum(final)
        assert sum(map(packing.sequence_cost, final)) < 1.35 * 800 * length


def test_no_sequence_has_more_tokens_than_it_holds(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    texts = {r.doc_id: r.text for r in odd.collect()} | {100: "\u6771\u4eac" * 3000, 101: "naïve " * 500}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as length", "2 as row", "3 as n_tokens")
    packed = pack_documents(token_lengths(docs, vocabulary), F.col("n_tokens")).collect()
    tokenizer = Tokenizer.from_file(path)
    lengths = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in texts.items() if text}
    check_packing(packed, lengths, (512, 1024, 2048, 4096, 8192))
    assert pack_documents(token_lengths(empty, vocabulary), F.col("n_tokens")).collect() == []


def test_rows_without_ids_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    packed = pack_documents(spark.range(1000).selectExpr("cast(null as long) as doc_id", "400L as n"), F.col("n")).collect()
    assert len(packed) == 1000
    assert max(Counter(p.sequence_id >> 32 for p in packed).values()) < 200
