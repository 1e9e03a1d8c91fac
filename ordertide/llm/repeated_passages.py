"""Passages that an earlier document has already, removed from all later ones.

A window is a run of so many consecutive words. Most windows occur once, so a count-min sketch sorts them out
before anything is grouped exactly. To keep the sketch small, a window is counted by its anchor: of the runs
half as long inside it, the one with the smallest hash. Neighbouring windows mostly share an anchor, and a
repeated window has a repeated anchor, so an anchor's count is never below that of its windows.

Each partition counts the cells that its anchors fall in, Spark adds up these partial sketches, and one bit
per cell says whether it holds several. In a second pass, the windows that all their cells call repeated are
grouped exactly. No repeated window is lost; a crowded sketch only sends more of them to the exact pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import schema_with_id, stored
from ordertide.llm.words import SPACED, mix, pieces, sequence_hashes, word_hashes

#: Cells that each anchor is counted in.
LINES = 2
#: Cells of a line for each byte of text; with windows of 50 words, about four for each anchor.
CELLS_PER_BYTE = 1 / 20
#: The sketch grows with the corpus to at most 2 ** 31 bits, 256 MB in each Python process. Beyond about
#: 20 GB of text it fills up, and the exact pass gets a growing share of the windows, in the end all.
LEAST_BITS, MOST_BITS = 20, 30
#: Spark builds bitmaps in parts of so many bytes.
BITMAP_BYTES = 4096


@dataclass
class Windows:
    """All windows of a batch, in order: their text's row, their first word's place, and their anchors."""

    words: np.ndarray
    start: np.ndarray
    row: np.ndarray
    place: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> Windows:
        words, bounds = word_hashes(texts, SPACED, any_case=False)
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        start = np.flatnonzero(row[: max(0, len(row) - length + 1)] == row[length - 1 :])
        run = (length + 1) // 2
        least = sliding_least(sequence_hashes(words, run), length - run + 1)
        return cls(words, start, row[start], start - bounds[row[start]], least[start])


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cells of each anchor, one column for each line of ``2 ** bits`` cells."""
    lines = [mix(anchors + np.uint64(line)) >> np.uint64(64 - bits) for line in range(1, LINES + 1)]
    return np.stack([cell.astype(np.int64) + (line << bits) for line, cell in enumerate(lines)], axis=1)


def _count(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        windows = Windows.of(batch.column(0), length)
        order = np.lexsort((windows.anchor, windows.row))
        row, anchor = windows.row[order], windows.anchor[order]
        once = np.r_[True, (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])][: len(row)]
        yield pa.RecordBatch.from_arrays([pa.array(cells(anchor[once], bits).ravel())], ["cell"])


def repeated_cells(texts: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """A bit for each cell of the sketch, set if several texts fall there, and the bits of a cell's number."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, int(size * CELLS_PER_BYTE).bit_length()))
    counted = texts.select("text").mapInArrow(lambda x: _count(x, length, bits), "cell long").groupBy("cell").count()
    # Spark's bitmap functions number from 1.
    cell = F.col("cell") + 1
    parts = counted.where("count > 1").groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bitmap")
    )
    sketch = np.zeros((LINES << bits) // 8, np.uint8)
    for part, bitmap in parts.toLocalIterator():
        sketch[(part - 1) * BITMAP_BYTES : part * BITMAP_BYTES] = np.frombuffer(bitmap, np.uint8)
    return sketch, bits


def _select(batches: Iterator[pa.RecordBatch], length: int, sketch: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The windows that the sketch calls repeated, with 96 bits to tell them apart."""
    for batch in pieces(batches):
        windows = Windows.of(batch.column(2), length)
        cell = cells(windows.anchor, bits)
        found = np.flatnonzero((sketch[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).all(axis=1))
        start, row = windows.start[found], windows.row[found]
        hashes, others = (
            sequence_hashes(words, length)[start] if len(start) else np.zeros(0, np.uint64) for words in (windows.words, mix(~windows.words))
        )
        columns = [
            *[batch.column(i).take(pa.array(row)) for i in (0, 1)],
            pa.array(windows.place[found].astype(np.int32)),
            pa.array(hashes.view(np.int64)),
            pa.array((others >> np.uint64(32)).astype(np.uint32).view(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "row", "place", "hash", "more_hash"])


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        n_words, n_removed, kept = [], [], []
        for text, places in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if places.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, places.values.to_numpy(), 1)
                np.add.at(change, places.values.to_numpy() + length, -1)
                words = [words[i] for i in np.flatnonzero(change[:-1].cumsum() == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and the text that is ``kept``.

    A word goes if it lies in a window of ``length`` words that also occurs in a document with a smaller id,
    whether or not it is kept there. Words end at white space and compare exactly; kept ones are joined by a
    space. A null text has no words. Of rows with the same id, none is earlier than the other, so what only
    they share stays. A null id comes after all others. Other columns play no part.
    """
    row = F.xxhash64(F.col(id), F.col(text))
    texts = docs.select(F.col(id).alias("id"), row.alias("row"), F.col(text).alias("text"))
    sketch, bits = repeated_cells(texts, length)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    columns = "row long, place int, hash long, more_hash int"
    windows = stored(texts.mapInArrow(lambda x: _select(x, length, shared.value, bits), schema_with_id(docs, id, columns)))
    window = ["hash", "more_hash"]
    firsts = windows.groupBy(window).agg(F.min("id").alias("first"))
    later = windows.join(firsts, window).where("id > first or (id is null and first is not null)")
    places = stored(later.groupBy("row").agg(F.collect_set("place").alias("places")))
    schema = schema_with_id(docs, id, "n_words long, n_removed long, kept string")
    found = texts.join(places, "row", "left").select("id", "text", "places").mapInArrow(lambda x: _remove(x, length), schema)
    return found.withColumnRenamed("id", id)
