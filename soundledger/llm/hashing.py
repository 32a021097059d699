"""Vectorised hashing of bytes, words and word shingles for whole batches of texts.

A batch is one byte buffer, so numpy touches every byte a fixed number of
times, however the bytes are spread over texts. Hashes are 64-bit and depend
on content only: equal strings hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=U64)
#: The bytes between words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries of a column in one buffer, without a copy, and
    where each string starts, closed by the total size. Null is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    start = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[start[0]:start[-1]], start - start[0]


def blocks(column: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive strings in runs of about `limit` bytes, so that working
    arrays stay small; a longer string is a run of its own. Yields (index of
    the first string, bytes, starts)."""
    data, start = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(start, start[first] + limit, "right")) - 1)
        yield first, data[start[first]:start[last]], start[first:last + 1] - start[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, U64)
        out[0] = 1
        return np.cumprod(out, dtype=U64)

    return run(BASE), run(pow(BASE, -1, 2**64))


class Rolling:
    """Hashes of any substrings of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers(1 << max(16, (len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODES[data] * power[:len(data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each data[start:end]."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of `size` bytes, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n])


def words(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, A-Z lower-cased, and the index of the
    first word of each text, closed by the number of words."""
    if not len(data):
        return np.zeros(0, U64), np.zeros(len(start), np.int64)
    gap = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[start] = True
    begins = np.flatnonzero(~gap & (edge[:-1] | np.concatenate(([True], gap[:-1]))))
    ends = np.flatnonzero(~gap & (edge[1:] | np.concatenate((gap[1:], [True])))) + 1
    return Rolling(LOWER[data]).spans(begins, ends), np.searchsorted(begins, start)


def shingles(data: np.ndarray, start: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of `size` words of every text, sorted within it,
    and the index of the first of each text, closed by their number. A text
    with fewer words has one shingle of all its words; without words, none."""
    word, first = words(data, start)
    n, count = len(word), np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)
    left = first[1:][doc] - np.arange(n)
    padded = np.concatenate((word, np.zeros(size, U64)))
    gram = np.zeros(n, U64)
    for k in range(size):
        part = padded[k:k + n] * U64((BASE * (2 * k + 3)) % 2**64 | 1)
        part ^= part >> U64(29)
        part[left <= k] = 0
        gram += part
    keep = (left >= size) | ((count[doc] < size) & (left == count[doc]))
    gram, doc = mix(gram[keep]), doc[keep]
    order = np.lexsort((gram, doc))
    gram, doc = gram[order], doc[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])
    gram, doc = gram[new], doc[new]
    return gram, np.searchsorted(doc, np.arange(len(count) + 1))
