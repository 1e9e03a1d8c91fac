"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language would need a look-up per language. Here the filters lie side by side:
each cell holds a bit mask with one bit per language, and the masks in an n-gram's cells, joined by
AND, name every language that has it. Counting the bits over a text gives each language's share of
known n-grams; the share that a filter reports by mistake, known from how full it is, is taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import broadcast_if_small, checkpointed, schema_with_id
from ordertide.llm.words import BASE, mix

NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Characters of a text handled in one go.
PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageFilter:
    """``cells[i]`` has bit l set if an n-gram of ``languages[l]`` falls there; 64 languages a column."""

    languages: tuple[str, ...]
    cells: np.ndarray
    mistaken: np.ndarray
    length: int
    hashes: int


def ngrams(text: str, length: int) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams within and around words, in pieces; none without letters."""
    for at in range(0, len(text), PIECE):
        letters = NOT_LETTERS.sub(" ", text[max(0, at - length + 1) : at + PIECE].lower()).strip()
        # Signs such as ½ and ² count as word characters, but not as letters.
        if any(map(str.isalpha, letters)):
            codes = np.frombuffer(f" {letters} ".ljust(length).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
            out = codes[: len(codes) - length + 1].copy()
            for i in range(1, length):
                out = out * np.uint64(BASE) + codes[i : i + len(out)]
            yield mix(out)


def cells_of(grams: np.ndarray, size: int, hashes: int) -> list[np.ndarray]:
    step = (grams >> np.uint64(32)) | np.uint64(1)
    return [((grams + np.uint64(i) * step) % np.uint64(size)).astype(np.int64) for i in range(hashes)]


def _count_ngrams(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            for grams in ngrams(text, length):
                found, counts = np.unique(grams, return_counts=True)
                columns = [pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def sample_by_language(labelled: DataFrame, per_language: int, key: str) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of ``key``."""
    counts = broadcast_if_small(checkpointed(labelled.groupBy("lang").agg(F.count("*").alias("rows"))))
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return labelled.join(counts, "lang").where(place < per_language / F.col("rows"))


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", per_language: int = 1500, length: int = 4, size: int = 1 << 18, hashes: int = 3,
    own_share: float = 0.3, least: int = 3,
) -> LanguageFilter:
    """Build the filter from ``labelled(key, text, lang)``, of which it reads ``per_language`` texts a language.

    A language has an n-gram if it occurs ``least`` times there, and at least ``own_share`` as
    often as in the language where it is most frequent; that keeps out stray foreign passages.
    The driver gets at most ``size`` cells.
    """
    rows = labelled.where("lang is not null and text is not null").select(key, "text", "lang")
    chosen = sample_by_language(rows, per_language, key).select("lang", "text")
    counts = (
        chosen.mapInArrow(lambda x: _count_ngrams(x, length), "lang string, gram long, n long")
        .groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    )
    by_gram = counts.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts")).persist()
    totals = by_gram.select(F.explode("counts").alias("lang", "n")).groupBy("lang").agg(F.sum("n")).collect()
    languages = tuple(lang for lang, _ in sorted(totals, key=lambda x: (-x[1], x[0])))
    words = max(1, -(-len(languages) // 64))
    cells = np.zeros((size, words), np.uint64)
    total = dict(totals)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.array(batch.column(0).to_numpy()).view(np.uint64)
            masks = np.zeros((len(grams), words), np.uint64)
            for row, seen in enumerate(batch.column(1).to_pylist()):
                shares = {lang: n / total[lang] for lang, n in seen}
                most = max(shares.values())
                for lang, n in seen:
                    if n >= least and shares[lang] >= own_share * most:
                        bit = languages.index(lang)
                        masks[row, bit // 64] |= np.uint64(1 << bit % 64)
            for cell in cells_of(grams, size, hashes):
                for word in range(words):
                    columns = [pa.array(cell), pa.array(np.full(len(cell), word)), pa.array(masks[:, word].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["cell", "word", "mask"])

    placed = by_gram.mapInArrow(place, "cell long, word long, mask long").where("mask <> 0")
    for cell, word, mask in placed.groupBy("cell", "word").agg(F.bit_or("mask")).toLocalIterator():
        cells[cell, word] = np.array(mask, np.int64).view(np.uint64)
    by_gram.unpersist()
    full = np.array([((cells[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilter(languages, cells, full**hashes, length, hashes)


def detect(text: str, model: LanguageFilter) -> tuple[str, float]:
    """The language of a text and its share of the evidence; ``und`` without letters."""
    total, known = 0, np.zeros(len(model.languages))
    for grams in ngrams(text, model.length):
        masks = np.bitwise_and.reduce([model.cells[x] for x in cells_of(grams, len(model.cells), model.hashes)])
        total += len(grams)
        for i in range(len(known)):
            known[i] += np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64))
    if not total or not model.languages:
        return "und", 0.0
    known = np.maximum(0, known / total - model.mistaken) / np.maximum(1e-9, 1 - model.mistaken)
    best = int(known.argmax())
    return model.languages[best], float(known[best] / known.sum()) if known.sum() else 0.0


def detect_languages(docs: DataFrame, model: LanguageFilter, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for each row, from its whole text alone; null texts are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [detect(x.as_py() or "", shared.value) for x in batch.column(1)]
            columns = [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(apply, schema_with_id(docs, id, "lang_pred string, score double"))
    return found.withColumnRenamed("id", id)


def held_out(id: Column) -> Column:
    """A third of the rows, by a checksum of their id, from which no model here learns labels."""
    return F.crc32(id.cast("string")) % 3 == 1
