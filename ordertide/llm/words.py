"""Hashes of the words of whole text columns, computed from their UTF-8 bytes with numpy.

A word is a maximal run of bytes outside a set of ASCII separators; letters A-Z usually count as a-z. Each
word hashes to 64 bits by a polynomial over its bytes. Text is handled in blocks of 64 KB,
cut between words, so a text of any length needs little memory beside its word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16
BASE = 0x9E3779B97F4A7C15


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows, so that what is computed from one stays small.

    After each batch, Arrow's free memory goes back to the system: Python workers live on for later tasks.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def byte_codes(separators: bytes, any_case: bool = True) -> np.ndarray:
    """A random 64-bit code for each byte of a word, 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if any_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words end at white space only.
SPACED = bytes([0x20, *range(0x09, 0x0E)])
#: Words end at anything in ASCII but letters and digits.
ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


def _block_end(data: np.ndarray, offsets: np.ndarray, at: int, codes: np.ndarray) -> int:
    end = at + BLOCK
    if end >= offsets[-1]:
        return int(offsets[-1])
    row_start = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if row_start > at:
        return row_start
    gaps = np.flatnonzero(codes[data[at:end]] == 0)
    if len(gaps):
        return at + int(gaps[-1]) + 1
    row_end = int(offsets[np.searchsorted(offsets, at, "right")])
    gaps = np.flatnonzero(codes[data[end:row_end]] == 0)
    return end + int(gaps[0]) if len(gaps) else row_end


def word_hashes(
    texts: pa.Array, separators: bytes, beginnings: tuple[int, ...] = (), any_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, row after row, and where each row's words begin (one more than rows).

    A null text has no words. With ``beginnings``, each word has one column more for each of these
    lengths: the hash of so many of its first bytes. Without ``any_case``, A-Z differ from a-z.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    codes = byte_codes(separators, any_case)
    hashes, starts, at = [], [], int(offsets[0])
    while at < offsets[-1]:
        end = _block_end(data, offsets, at, codes)
        code = codes[data[at:end]]
        inside = code != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        first[rows] = inside[rows]
        begin = np.flatnonzero(first)
        if len(begin):
            up, down = _powers(max(BLOCK, 1 << (end - at - 1).bit_length()))
            scaled = code * up[: len(code)]
            sums = [np.add.reduceat(scaled, begin)]
            if beginnings:
                until = np.r_[np.zeros(1, np.uint64), np.cumsum(scaled)]
                after = np.r_[begin[1:], len(code)]
                sums += [until[np.minimum(begin + n, after)] - until[begin] for n in beginnings]
            hashes.append(mix(np.stack(sums, axis=1) * down[begin, None]) if beginnings else mix(sums[0] * down[begin]))
            starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros((0, len(beginnings) + 1)[: 1 + bool(beginnings)], np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length if len(out) else 0):
        out = out * np.uint64(BASE) + words[i : i + len(out)]
    return mix(out + np.uint64(length))
