"""Training sequences of several permitted lengths, filled from documents by best fit.

Pieces are placed from the longest down, each into the open sequence that it leaves the least room
in. If none has room, a sequence opens, at no less than a given length. In the end each sequence shrinks
to the smallest permitted length for its contents. All permitted lengths are tried as the least one to
open at, and the packing that costs least is kept: long sequences cost more per token, but short ones
may leave more room empty.
Documents are dealt by hash into groups of bounded size, which are packed independently; at worst a
few sequences of a group stay part empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import schema_with_id, stored
from ordertide.llm.token_alignment import byte_level_encoding
from ordertide.llm.words import pieces

#: Documents packed together.
GROUP = 8192
#: Length at which attention costs as much as everything else in a model.
ATTENTION_SCALE = 32_768


def sequence_cost(length: int) -> float:
    """Relative cost of a training step on one sequence."""
    return length * (1 + length / ATTENTION_SCALE)


def pack(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """Sequence of each piece, its place there, and each sequence's final capacity, at the least cost."""
    capacities = tuple(sorted(capacities))
    tried = (best_fit(lengths, capacities, least) for least in capacities)
    return min(tried, key=lambda packed: sum(map(sequence_cost, packed[2])))


def best_fit(lengths: list[int], capacities: tuple[int, ...], least: int) -> tuple[list[int], list[int], list[int]]:
    """As ``pack``, with sequences that open at ``least`` tokens or more. ``capacities`` are sorted."""
    rooms: list[tuple[int, int]] = []
    used: list[int] = []
    chosen, places = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(rooms, (lengths[i], -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = next(c for c in capacities if c >= max(least, lengths[i])), len(used)
            used.append(0)
        chosen[i], places[i] = number, used[number]
        used[number] += lengths[i]
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], number))
    return chosen, places, [next(c for c in capacities if c >= n) for n in used]


def _pack_group(group: pa.Table, capacities: tuple[int, ...]) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("id", "ascending")])
    longest, rows, starts, lengths = max(capacities), [], [], []
    for row, length in enumerate(group.column("length").to_pylist()):
        for start in range(0, length, longest):
            rows.append(row)
            starts.append(start)
            lengths.append(min(longest, length - start))
    chosen, places, final = pack(lengths, capacities)
    first = (group.column("group")[0].as_py() if group.num_rows else 0) << 32
    columns = [np.array(x, np.int64) for x in (starts, lengths, [first + x for x in chosen], places, [final[x] for x in chosen])]
    names = ["id", "start", "length", "sequence_id", "place", "capacity"]
    return pa.table([group.column("id").take(pa.array(rows, pa.int64())), *map(pa.array, columns)], names)


def pack_documents(
    docs: DataFrame, length: Column, capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192), id: str = "doc_id"
) -> DataFrame:
    """One row per piece of a document: ``id, start, length, sequence_id, place, capacity``.

    ``length`` counts a document's tokens. Tokens ``start`` to ``start + length`` of the document go to
    ``place`` in the sequence, which holds ``capacity`` tokens. Only documents longer than the largest
    capacity are cut. Documents without tokens, or with a null length, need no room and have no row.
    """
    # Numbered and stored first, so that rows with the same id, or none, spread over all groups for good.
    sized = docs.select(F.col(id).alias("id"), length.cast("long").alias("length")).where("length > 0")
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()))
    groups = max(1, -(-sized.count() // GROUP))
    dealt = sized.select("id", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    schema = schema_with_id(docs, id, "start long, length long, sequence_id long, place long, capacity long")
    packed = dealt.groupBy("group").applyInArrow(lambda group: _pack_group(group, capacities), schema)
    return packed.withColumnRenamed("id", id)


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return byte_level_encoding(vocabulary)[0]


def _count(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(vocabulary)
    for batch in pieces(batches):
        counts = [len(encoding.encode_to_numpy(text.as_py() or "")) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])


def token_lengths(docs: DataFrame, vocabulary: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens)`` of each row under a byte-level BPE ``vocabulary`` (the contents of its JSON file).

    A null or empty text has no tokens. Other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counted = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _count(batches, shared.value), schema_with_id(docs, id, "n_tokens long")
    )
    return counted.withColumnRenamed("id", id)
