"""Near-duplicate documents: a Jaccard similarity join on sets of word n-grams.

Candidates come from PartEnum signatures. Two sets with Jaccard similarity J differ in at most
``(1 - J) / (1 + J) * (|A| + |B|)`` elements, say k. When the domain of elements is cut into k + m
parts by hash, similar sets agree on at least m whole parts. A signature is the content of m parts;
with every subset of m parts signed, similar sets share one. As k depends on the sizes, a set is
signed once for each band of sizes that it belongs to; any two sizes that can be similar share one.

Parts with few elements are alike in unrelated sets. So there are some spare parts, and each set
leaves out as many of its emptiest parts before it enumerates subsets. As equal parts rank equally,
of the parts that two similar sets agree on, the fullest m stay in both.

Only connections are wanted, not all pairs. Equal sets are one node. Of the sets with a common signature, each
is first compared along a tree of smallest distances. What links at all mostly links along it, with fewer pairs than
sets, however large a group is. A second pass compares all those that this has not connected. A bit sketch of
each set, whose distance never exceeds that of the sets, rules out most pairs; the sets themselves decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.storage import broadcast_if_small, checkpointed, schema_with_id, stored
from ordertide.llm.words import SPACED, mix, pieces, sequence_hashes, word_hashes

#: Largest to smallest size in a band.
BAND = 1.8
#: Up to this many differing elements, signatures hold two parts each; beyond it, one.
PAIRED = 4
#: Members of a bucket that one row lists; larger buckets are compared list by list.
LISTED = 128
#: Numbers of 64 bits that a sketch is folded to for a first look.
COARSE = 4


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``words``-grams of each text, as hashes; a shorter text is one element."""
    hashes, bounds = word_hashes(texts, SPACED)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        elements = sequence_hashes(hashes[begin:end], max(1, min(words, end - begin)))
        elements.sort()
        yield elements[np.diff(elements, prepend=~elements[:1]) != 0]


def set_key(elements: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    return int(mix(elements + np.uint64(len(elements))).sum(dtype=np.uint64).astype(np.int64))


def bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """``(number, largest size)`` of the bands that sets of ``size`` belong to.

    Band i holds the sizes from ``step ** i`` to ``BAND * step ** i``. As the step is ``BAND`` times
    the similarity, a set and one that is smaller by that factor lie in one band.
    """
    step = np.log(BAND * percent / 100)
    last = int(np.floor(np.log(size) / step + 1e-9))
    first = max(0, int(np.ceil(np.log(size / BAND) / step - 1e-9)))
    for i in range(first, last + 1):
        yield i, int(BAND * np.exp(i * step) + 1e-6)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set; two different sets of at least that similarity share one."""
    found = [np.zeros(0, np.uint64)]
    spread = mix(elements ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)
    for band, largest in bands(len(elements), percent) if len(elements) else ():
        differing = 2 * largest * (100 - percent) // (100 + percent)
        if differing == 0:
            continue
        subset = 2 if differing <= PAIRED else 1
        kept = differing + subset
        parts = kept + 1 + kept * (100 - percent) // 100
        part = (spread * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        content = np.zeros(parts, np.uint64)
        np.add.at(content, part, elements)
        fullest = np.lexsort((np.arange(parts), content, np.bincount(part, minlength=parts)))[-kept:]
        signed = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))[np.sort(fullest)]
        if subset == 2:
            a, b = np.triu_indices(kept, 1)
            signed = mix(signed[a] + np.uint64(3) * signed[b])
        found.append(signed)
    return np.concatenate(found)


def sketch(elements: np.ndarray) -> np.ndarray:
    """A bit for each of 2 to 4 cells per element, set if an odd number of elements falls there."""
    cells = 64 * COARSE << max(0, int(np.ceil(np.log2(max(1, len(elements)) / 32 / COARSE))))
    odd = np.bincount((elements & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches as rows of a matrix, longer ones folded to the length of the shortest."""
    shortest = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, shortest), axis=0) for x in sketches])


def may_link(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches allow the similarity. Two sets differ in at least as many elements as bits."""
    bits = np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)
    return bits * (100 + percent) <= (100 - percent) * (sizes + size)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = [(len(x), set_key(x)) for x in shingle_sets(batch.column(1), words)]
        sizes, keys = (pa.array([x[i] for x in sets], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, keys], ["id", "size", "key"])


def _sign(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        signed, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for key, elements in {set_key(x): x for x in shingle_sets(batch.column(0), words)}.items():
            signed.append(signatures(elements, percent))
            keys.append(np.full(len(signed[-1]), key))
        columns = [np.concatenate(signed).view(np.int64), np.concatenate(keys)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["signature", "key"])


def _list_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of the keys that share a signature, from rows sorted by signature and key, with the first of these keys.

    Every list but the last is complete when the next one begins, so only one is held back.
    """
    signature = key = np.zeros(0, np.int64)
    number = head = 0
    for batch in chain(batches, [None]):
        if batch is not None:
            signature = np.concatenate([signature, batch.column(0).to_numpy()])
            key = np.concatenate([key, batch.column(1).to_numpy()])
        if not len(key):
            continue
        fresh = np.r_[True, (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])]
        signature, key = signature[fresh], key[fresh]
        bucket = np.r_[0, np.flatnonzero(signature[1:] != signature[:-1]) + 1]
        lengths = np.diff(bucket, append=len(key))
        place = np.arange(len(key)) - np.repeat(bucket, lengths)
        place[: lengths[0]] += number * LISTED
        heads = key[bucket]
        heads[0] = head if number else heads[0]
        start = np.flatnonzero(place % LISTED == 0)
        first = heads[np.searchsorted(bucket, start, "right") - 1]
        ends = np.r_[start[1:], len(key)]
        numbers = place[start] // LISTED
        more = np.r_[signature[start[1:]] == signature[start[:-1]], False]
        split = (numbers > 0) | more
        done = (ends - start > 1) | split
        if batch is not None:
            done[-1] = False
        members = [key[a:b] for a, b in zip(start[done], ends[done])]
        split_bucket = pa.array(signature[start[done]], mask=~split[done])
        columns = [split_bucket, pa.array(numbers[done]), pa.array(first[done]), pa.array(members, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "number", "first", "members"])
        number, head = int(numbers[-1]), int(heads[-1])
        signature, key = signature[start[-1] :], key[start[-1] :]


def _load_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(batch.column(0), words))
        sketches = [sketch(x) for x in sets]
        columns = [
            pa.array([set_key(x) for x in sets], pa.int64()),
            pa.array([len(x) for x in sets], pa.int32()),
            pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
            pa.array([x.tobytes() for x in sketches], pa.binary()),
            pa.array([fold([x, np.zeros(COARSE, np.uint64)])[0].view(np.int64) for x in sketches], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["key", "size", "elements", "sketch", "coarse"])


def _compare_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches allow a link."""
    for batch in pieces(batches):
        sizes = [batch.column(i).to_numpy() for i in (2, 3)]
        near = []
        for i, both in enumerate(zip(batch.column(4), batch.column(5))):
            one, other = fold([np.frombuffer(x.as_py(), np.uint64) for x in both])
            near.append(may_link(one, sizes[0][i], other[None], sizes[1][i : i + 1], percent)[0])
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def _compare_lists(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of members with different labels whose sketches allow a link."""
    for batch in pieces(batches):
        found: set[tuple[int, int]] = set()
        for members in batch.column(0).to_pylist():
            keys, labels, sizes = (np.array([x[n] for x in members]) for n in ("key", "label", "size"))
            bits = fold([np.frombuffer(x["sketch"], np.uint64) for x in members])
            for i in range(len(keys) - 1):
                rest = np.flatnonzero(labels[i + 1 :] != labels[i]) + i + 1
                if len(rest):
                    near = rest[may_link(bits[i], sizes[i], bits[rest], sizes[rest], percent)]
                    found.update((min(keys[i], k), max(keys[i], k)) for k in keys[near])
        columns = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b"])


def nearest_tree(bits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the edges of a tree that joins all sets by their smallest distances, in relation to their sizes."""
    bits = np.bitwise_count(bits[:, None] ^ bits).sum(axis=2, dtype=np.int64)
    distance = bits / (sizes[:, None] + sizes)
    near, end, found = distance[0].copy(), np.zeros(len(sizes), np.int64), np.arange(len(sizes)) == 0
    order = []
    for _ in range(len(sizes) - 1):
        order.append(int(np.where(found, np.inf, near).argmin()))
        found[order[-1]] = True
        closer = ~found & (distance[order[-1]] < near)
        near[closer], end[closer] = distance[order[-1]][closer], order[-1]
    return np.array(order, np.int64), end[order]


def _compare_nearest(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The edges of a tree over each list's members whose short sketches allow a link."""
    for batch in pieces(batches):
        found: set[tuple[int, int]] = set()
        for members in batch.column(0).to_pylist():
            keys, sizes, bits = (np.array([x[n] for x in members]) for n in ("key", "size", "coarse"))
            one, other = nearest_tree(bits, sizes) if len(keys) > 1 else (keys[:0], keys[:0])
            near = may_link(bits[one], sizes[one], bits[other], sizes[other], percent)
            ends = np.sort([keys[one[near]], keys[other[near]]], axis=0)
            found.update(zip(*ends.tolist()))
        columns = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b"])


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Stored ``pairs(a, b)`` with ``columns`` of both sets, as ``a_column`` and ``b_column``.

    Each side is looked up on its own: Spark sends the few pairs to the sets, and only what they hit moves.
    """
    a, b = (sets.select(F.col("key").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in columns]) for x in "ab")
    return pairs.join(a, "a").join(pairs.join(b, "b"), ["a", "b"])


def _links(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``near(a, b)`` whose sets are similar enough."""
    common = F.size(F.array_intersect("a_elements", "b_elements"))
    union = F.size("a_elements") + F.size("b_elements") - common
    return _with_both(stored(near), sets, "elements").where(100 * common >= percent * union).select("a", "b")


def _first_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between each set and the nearest ones that share a signature.

    The first set of a bucket belongs to all lists of the bucket, the others to one.
    """
    members = F.array_distinct(F.concat(F.array("first"), "members"))
    rows = lists.select(members.alias("members")).select(F.xxhash64("members").alias("list"), F.explode("members").alias("key"))
    near = (
        rows.join(sets.select("key", "size", "coarse"), "key")
        .groupBy("list").agg(F.collect_list(F.struct("key", "size", "coarse")).alias("members")).select("members")
        .mapInArrow(lambda x: _compare_nearest(x, percent), "a long, b long").distinct()
    )
    rows = _with_both(stored(near), sets, "size", "sketch").select("a", "b", "a_size", "b_size", "a_sketch", "b_sketch")
    return _links(rows.mapInArrow(lambda x: _compare_pairs(x, percent), "a long, b long"), sets, percent)


def _further_links(lists: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between sets with a common signature that have different ``labels(node, component)``."""
    lists = lists.select(F.xxhash64("bucket", "members").alias("list"), "bucket", "number", "members")
    known = labels.withColumnRenamed("node", "key")
    labelled = (
        lists.select("list", F.explode("members").alias("key")).join(known, "key", "left")
        .select("list", "key", F.coalesce("component", "key").alias("label"))
    )
    # A list whose members are all connected can still have links to other lists of its bucket.
    spread = labelled.groupBy("list").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    lists = lists.join(spread, "list")
    names = ["list", "number", "members", "low", "high"]
    other = lists.select("bucket", *[F.col(x).alias(f"other_{x}") for x in names])
    pairs = (
        lists.where("bucket is not null").join(other, "bucket")
        .where("number < other_number and (low < high or other_low < other_high or low <> other_low)")
    )
    whole = lists.where("low < high").select("members").union(pairs.select(F.concat("members", "other_members"))).distinct()
    rows = whole.select(F.xxhash64("members").alias("list"), F.explode("members").alias("key"))
    rows = rows.join(sets.select("key", "size", "sketch"), "key").join(known, "key", "left")
    member = F.struct("key", F.coalesce("component", "key").alias("label"), "size", "sketch")
    near = (
        rows.groupBy("list").agg(F.collect_list(member).alias("members")).select("members")
        .mapInArrow(lambda x: _compare_lists(x, percent), "a long, b long").distinct()
    )
    return _links(near, sets, percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of ``words``-grams is at least
    ``percent`` / 100. Words end at white space; A-Z count as a-z; a document with fewer words is one
    element. ``component_id`` is the smallest id reachable by links. A null text or one without words
    has no elements and links with nothing; a null id gets the smallest id that its copies have, if any.
    Other columns of ``docs`` play no part. Set fingerprints have 64 bits.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    described = checkpointed(
        texts.mapInArrow(lambda x: _describe(x, words), schema_with_id(docs, id, "size long, key long"))
    )
    signed = texts.select("text").mapInArrow(lambda x: _sign(x, words, percent), "signature long, key long")
    lists = stored(
        signed.repartition("signature").sortWithinPartitions("signature", "key")
        .mapInArrow(_list_buckets, "bucket long, number long, first long, members array<long>")
        .dropDuplicates(["bucket", "members"])
    )
    candidates = lists.select(F.explode("members").alias("key")).distinct()
    chosen = checkpointed(
        described.join(candidates, "key", "left_semi").groupBy("key").agg(F.min("id").alias("id")).select("id")
    )
    sets = stored(
        texts.join(broadcast_if_small(chosen), "id", "left_semi").select("text")
        .mapInArrow(lambda x: _load_sets(x, words), "key long, size int, elements array<long>, sketch binary, coarse array<long>")
    )
    # Only sets of repeated ids can be there twice; the others needn't move.
    twice = stored(sets.groupBy("key").count().where("count > 1").select("key"))
    sets = sets.join(twice, "key", "left_anti").union(sets.join(twice, "key", "left_semi").dropDuplicates(["key"]))
    labels = connected_components(checkpointed(_first_links(lists, sets, percent)))
    further = checkpointed(_further_links(lists, sets, labels, percent))
    labels = connected_components(labels.toDF("a", "b").union(further)).withColumnRenamed("node", "key")
    grouped = described.join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = grouped.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    shown = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return grouped.join(first, "component", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), shown.alias("component_id")
    )
