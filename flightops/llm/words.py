"""Vectorised word splitting and hashing of Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are 64-bit polynomial sums, so the hash
of any run of bytes or words is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int = _BASE):
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(2 * len(self.up), n + 1, 1 << 16)
            inverse = pow(self.base, -1, 1 << 64)
            self.up = _geometric(self.base, size)
            self.down = _geometric(inverse, size)
        return self.up, self.down


def _geometric(ratio: int, size: int) -> np.ndarray:
    out = np.full(size, ratio, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = Powers()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which `run_hashes` reads the hash of any run of `values`."""
    up, _ = POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end); equal runs have equal hashes anywhere."""
    _, down = POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and each text's first word."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of `size` words within one text."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        at = np.flatnonzero(owner[:n - size + 1] == owner[size - 1:])
        return at, run_hashes(prefix_sums(self.hashes), at, at + size)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(column, lower: bool = False, slice_bytes: int = SLICE_BYTES,
             word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Words of a text column, a few texts at a time, so that memory stays bounded
    by `slice_bytes` or the longest single text.

    `lower` puts A-Z in lower case; `word_bytes` tells which UTF-8 bytes form words.
    """
    data, offsets = text_buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        yield _split(first, _LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first],
                     word_bytes)
        first = last


def _split(first: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    hashes = run_hashes(prefix_sums(_BYTE_VALUES[data]), starts, ends)
    return Words(first, data, starts, ends, hashes, np.searchsorted(starts, offsets))
