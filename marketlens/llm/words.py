"""Words and word windows of whole batches of texts, as NumPy arrays.

An Arrow string column is one byte buffer with offsets, so words are found and
hashed for thousands of documents at once instead of one Python string at a time.
Every hash is a polynomial over 64-bit integers, read from running sums: the hash
of any byte range or word range costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            tables = []
            for base in (self.base, self.inverse):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                tables.append(np.multiply.accumulate(factors))
            self.up, self.down = tables
        return self.up, self.down


_BYTES = _Powers(0x9E3779B97F4A7C15)
_WORDS = _Powers(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range; equal content, equal hash."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Texts:
    """A run of documents: their bytes and, found on construction, their words.

    ``start``, ``end`` (bytes), ``doc`` (index within the run) and ``hash`` describe
    each word; ``first`` holds the index of each document's first word, plus the total.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        inside = solid[1:-1]
        self.start = np.flatnonzero(inside & (~solid[:-2] | edge[:-1]))
        self.end = np.flatnonzero(inside & (~solid[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.codes = data.astype(np.uint64) + np.uint64(1)
        self.hash = self.ranges(self.start, self.end)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges."""
        return range_hashes(self.codes, starts, ends, _BYTES)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(first word, hash)`` of every run of ``size`` words within one document."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return at, range_hashes(self.hash, at, at + size, _WORDS)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case, all others unchanged."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string column; null counts as empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_runs(column: pa.Array, lower: bool = False,
              limit: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Cut a string column into runs of about ``limit`` bytes (one document at least)
    with the rows each run covers, so that temporary arrays stay small."""
    data, offsets = string_buffer(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        part = data[offsets[at]:offsets[to]]
        yield slice(at, to), Texts(ascii_lower(part) if lower else part, offsets[at:to + 1] - offsets[at])
        at = to
