"""How the tokens of two tokenizers line up, for moving token labels or probabilities from one model to another.

Both tokenizers cut the same bytes, so tokens are compared by byte offset. Within a batch of documents,
``merge_asof`` finds for the start of each token the token of the other side that covers it. A token
overlaps exactly those that it finds and those that find it. Two overlapping tokens that end together are
linked, and a text falls into groups of tokens at these common ends.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordertide.llm.storage import schema_with_id, stored
from ordertide.llm.words import pieces

if TYPE_CHECKING:
    import pandas as pd

#: How byte-level BPE cuts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of token ids is one number: the first id times this, plus the second.
PAIR = 1 << 32


@dataclass(frozen=True)
class Vocabularies:
    """Contents of the two tokenizers' files: a byte-level BPE as JSON and a sentencepiece model."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Vocabularies:
        """From ``folder``, or the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
        contents = []
        for path in files:
            with open(path, "rb") as file:
                contents.append(file.read())
        return cls(*contents)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_encoding(file: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a byte-level BPE vocabulary, and the bytes of each token. Its special tokens are left out."""
    vocabulary, alphabet = json.loads(file), byte_alphabet()
    special = {token["content"] for token in vocabulary["added_tokens"] if token["special"]}
    ranks = {bytes(alphabet[c] for c in token): id for token, id in vocabulary["model"]["vocab"].items() if token not in special}
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, id in ranks.items():
        token_bytes[id] = token
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), token_bytes


class Encoders:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, files: Vocabularies):
        self.first, self.first_bytes = byte_level_encoding(files.byte_level)
        self.second = SentencePieceProcessor(model_proto=files.pieces)
        ids = range(self.second.get_piece_size())
        self.second_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.second.is_byte(id) else piece.replace("▁", " ").encode()
            for id, piece in zip(ids, map(self.second.id_to_piece, ids))
        ]
        self.lengths = tuple(np.array(list(map(len, x))) for x in (self.first_bytes, self.second_bytes))
        digits = np.array([str(id) for id in range(max(map(len, self.lengths)))], "S")
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)


    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text on both sides; none if a side doesn't give back a space and the text."""
        found: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        for text in texts:
            ids = (self.first.encode_to_numpy(f" {text}"), self.second.encode(text)) if text else ([], [])
            whole = f" {text}".encode() if text else b""
            same = self.first.decode_bytes(ids[0]) == whole == b"".join(map(self.second_bytes.__getitem__, ids[1]))
            for side, tokens in zip(found, ids):
                side.append(np.array(tokens if same else [], np.int64))
        return found


@lru_cache(maxsize=1)
def encoders(files: Vocabularies) -> Encoders:
    """Built once in each Python process."""
    return Encoders(files)


def token_table(ids: list[np.ndarray], lengths: np.ndarray) -> pd.DataFrame:
    """All tokens of a batch in order: their document's place, id, number, and where their bytes start and end."""
    import pandas as pd  # Only tasks need it, and it takes much of a driver's memory.

    token = np.concatenate([np.zeros(0, np.int64), *ids])
    end = lengths[token].cumsum()
    document = np.repeat(np.arange(len(ids)), list(map(len, ids)))
    return pd.DataFrame({"document": document, "token": token, "number": np.arange(len(token)), "start": end - lengths[token], "end": end})


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens, one from each side, that share bytes, by their numbers in the two tables.

    Offsets run on through the batch, so both tables are in order of ``start``.
    """
    import pandas as pd

    keys = ["document", "start", "number"]
    covering = pd.merge_asof(first[keys], second[keys], on="start", by="document", suffixes=("_first", "_second"))
    covered = pd.merge_asof(second[keys], first[keys], on="start", by="document", suffixes=("_second", "_first"))
    # Tokens that start together find each other; they are in the first result already.
    again = first["start"].to_numpy()[covered["number_first"]] == covered["start"].to_numpy()
    columns = ["number_first", "number_second"]
    return pd.concat([covering[columns], covered.loc[~again, columns]], ignore_index=True)


def common_ends(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the tokens that end together on both sides, in order. Each pair ends a group."""
    pairs = overlaps(first, second)
    one, other = pairs["number_first"].to_numpy(), pairs["number_second"].to_numpy()
    together = first["end"].to_numpy()[one] == second["end"].to_numpy()[other]
    return np.sort(one[together]), np.sort(other[together])


def group_texts(first: pd.DataFrame, second: pd.DataFrame, ends: tuple[np.ndarray, np.ndarray], digits: np.ndarray, documents: int) -> list[bytes]:
    """For each document its groups as ``1,2|3;4|5,6``: ids of the first side, then of the second."""
    sizes = [np.diff(last, prepend=-1) for last in ends]
    # A group's tokens of the first side stand before those of the second.
    before = (sizes[1].cumsum() - sizes[1], sizes[0].cumsum())
    characters = np.zeros((len(first) + len(second), digits.shape[1] + 1), np.uint8)
    document = np.zeros(len(characters), np.int64)
    for side, last, size, shift, separator in zip((first, second), ends, sizes, before, b"|;"):
        place = np.arange(len(side)) + np.repeat(shift, size)
        characters[place, :-1] = digits[side["token"]]
        characters[place, -1] = ord(",")
        characters[place[last], -1] = separator
        document[place] = side["document"]
    characters[np.flatnonzero(np.diff(document, append=documents)), -1] = 0
    used = characters != 0
    lengths = np.bincount(document, used.sum(axis=1), minlength=documents).astype(np.int64)
    text, until = characters[used].tobytes(), lengths.cumsum()
    return [text[end - length : end] for length, end in zip(lengths, until)]


def _align(batches: Iterator[pa.RecordBatch], files: Vocabularies) -> Iterator[pa.RecordBatch]:
    both = encoders(files)
    for batch in pieces(batches, 100):
        ids = both.encode(batch.column(1).to_pylist())
        first, second = map(token_table, ids, both.lengths)
        ends = common_ends(first, second)
        links = first["token"].to_numpy()[ends[0]] * PAIR + second["token"].to_numpy()[ends[1]]
        counts = np.bincount(first["document"].to_numpy()[ends[0]], minlength=batch.num_rows)
        groups = group_texts(first, second, ends, both.digits, batch.num_rows)
        columns = [
            batch.column(0),
            *[pa.array(list(map(len, x)), pa.int64()) for x in ids],
            pa.array([sha256(x).hexdigest() if x else "" for x in groups]),
            pa.ListArray.from_arrays(np.r_[0, counts.cumsum()].astype(np.int32), links),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "groups_sha256", "links"])


def _overlaps(batches: Iterator[pa.RecordBatch], files: Vocabularies) -> Iterator[pa.RecordBatch]:
    both = encoders(files)
    for batch in pieces(batches, 100):
        first, second = map(token_table, both.encode(batch.column(1).to_pylist()), both.lengths)
        pairs = overlaps(first, second).sort_values(["number_first", "number_second"])
        one, other = first.iloc[pairs["number_first"]], second.iloc[pairs["number_second"]]
        document = one["document"].to_numpy()
        begins = [np.searchsorted(side["document"], document) for side in (first, second)]
        columns = [
            batch.column(0).take(pa.array(document)),
            *[pa.array(side["number"].to_numpy() - begin) for side, begin in zip((one, other), begins)],
            *[pa.array(side["token"].to_numpy()) for side in (one, other)],
            pa.array(one["end"].to_numpy() == other["end"].to_numpy()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "a_place", "b_place", "a", "b", "end_together"])


def token_overlaps(docs: DataFrame, files: Vocabularies, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per pair of overlapping tokens: ``(id, a_place, b_place, a, b, end_together)``.

    ``a`` and ``b`` are token ids, places count a document's tokens from 0. Texts are read as in ``align_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    columns = "a_place long, b_place long, a long, b long, end_together boolean"
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _overlaps(batches, shared.value), schema_with_id(docs, id, columns)
    )
    return found.withColumnRenamed("id", id)


def align_tokens(docs: DataFrame, files: Vocabularies, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and how its tokens on both sides line up.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between common ends, and ``n_links`` the pairs
    that end together. The count of a pair of ids is the number of links that it has in all documents:
    ``count_sum`` adds these up over the document's links, and ``n_best`` counts the links whose pair is the
    most frequent one, ties included, of its second id. ``groups_sha256`` is the hash of all groups, written
    as in ``group_texts``.

    A space is put before each text. A null or empty text has no tokens, nor has one that a tokenizer can't
    give back byte by byte; its counts are 0 and its hash is ''. Repeated rows count each time, null and
    repeated ids are kept, and other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    columns = "n_a long, n_b long, groups_sha256 string, links array<long>"
    aligned = stored(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
        .mapInArrow(lambda batches: _align(batches, shared.value), schema_with_id(docs, id, columns))
        .withColumn("row", F.monotonically_increasing_id())
    )
    links = aligned.select("row", F.explode("links").alias("pair"))
    # Of two tokens that end together, one ends with the other. So there are at most as many pairs as all
    # tokens of both vocabularies have bytes, about a million, and their counts can go to every executor.
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("n")).withColumn("b", F.col("pair") % PAIR))
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    judged = counts.join(F.broadcast(best), "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    sums = links.join(F.broadcast(judged), "pair").groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    n_links = F.size("links").cast("long")
    counted = aligned.select("row", F.col("id").alias(id), "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "groups_sha256")
    return counted.join(sums, "row", "left").select(
        F.col(f"`{id}`"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
