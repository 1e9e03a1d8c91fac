"""Secrets in text: keywords found by an Aho-Corasick automaton, then anchored regular expressions.

One pass of the automaton over each lower-cased text finds the keywords of every kind of secret. A
kind's expression is tried only where one of its keywords stands. Kinds with a checksum inside count
only if it is right, which leaves hardly any false alarms. Long hexadecimal runs have no keyword; any
four hexadecimal digits in a row serve as one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import schema_with_id

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
#: Generator of the bech32 checksum.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def crc_base62(token: str) -> bool:
    """Whether the last six characters are the CRC32 of those between prefix and checksum, in base 62."""
    body, value, digits = token[token.index("_") + 1 : -6], 0, token[-6:]
    for c in digits:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def bech32_checksum(token: str) -> bool:
    """Whether a bech32 text is intact."""
    prefix, _, data = token.lower().rpartition("1")
    values = [ord(c) >> 5 for c in prefix] + [0] + [ord(c) & 31 for c in prefix] + [BECH32.index(c) for c in data]
    check = 1
    for value in values:
        top, check = check >> 25, (check & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(BECH32_GENERATOR):
            check ^= generator if top >> bit & 1 else 0
    return check == 1


@dataclass(frozen=True)
class SecretKind:
    """Where ``pattern`` matches at a keyword, ``valid`` tells whether the match is a secret."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    valid: Callable[[re.Match[str]], bool]


KINDS = (
    SecretKind(
        "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        lambda m: len(m[2]) >= 6,
    ),
    SecretKind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    SecretKind(
        "hex", tuple(map("".join, product("0123456789abcdef", repeat=4))), re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24
    ),
    SecretKind(
        "forge", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_base62(m[0]),
    ),
    SecretKind(
        "age", ("age-secret-key-1",), re.compile(f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}(?![A-Z0-9])"),
        lambda m: bech32_checksum(m[0]),
    ),
)
#: Kinds known by their form alone; the others carry a checksum.
PLAIN = ("assign", "access", "hex")
CAPITALS = {i: i + 32 for i in range(65, 91)}


@lru_cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, number of the kind)`` of every secret, sorted; no two of a kind overlap."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = text.translate(CAPITALS)
    hits = sorted((end + 1 - length, number) for end, (number, length) in keyword_automaton().iter(lower))
    found, free = [], [0] * len(KINDS)
    for start, number in hits:
        if start >= free[number] and (match := KINDS[number].pattern.match(text, start)):
            free[number] = match.end()
            if KINDS[number].valid(match):
                found.append((start, match.end(), number))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        rows = [
            [{"kind": KINDS[number].name, "start": start, "end": end} for start, end, number in find_secrets(text.as_py() or "")]
            for text in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "secrets"])


def scan_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, secrets)`` for each row: kind, start and end of every secret, in code points, end exclusive.

    Secrets are sorted by start, then kind. A null text counts as empty. Other columns are ignored.
    """
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _scan, schema_with_id(docs, id, "secrets array<struct<kind: string, start: long, end: long>>")
    )
    return found.withColumnRenamed("id", id)


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by plain kind, the places as text, and a digest of the places of plain kinds."""

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PLAIN]
    plain = F.filter("secrets", lambda x: x["kind"].isin(*PLAIN))
    return found.select(
        "doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )
