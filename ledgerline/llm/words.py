"""Vectorised text kernels: words, windows and their 64-bit hashes over a block of documents.

Arrow string columns are read as one byte array with document offsets, so that splitting,
hashing and counting run in numpy for thousands of documents at once. Nothing is cut: a
block always holds whole documents, and a document longer than the block limit gets a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WINDOW_FACTOR = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block:
    """Whole documents as one byte array; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.size = len(offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per document, the number of true positions of a mask over the bytes."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, documents: np.ndarray) -> Block:
        """The chosen documents, in the given order."""
        lengths = np.diff(self.offsets)[documents]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        return Block(self.data[spans_index(self.offsets[documents], lengths)], offsets)


def spans_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several spans one after another."""
    before = np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else np.zeros(0, np.int64)
    return np.repeat(starts - before, lengths) + np.arange(int(np.sum(lengths)))


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cut a string column into blocks (first row, end row, block) of about ``limit`` bytes; null is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        part = offsets[low:high + 1]
        yield low, high, Block(data[part[0]:part[-1]], part - part[0])
        low = high


def byte_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of binary values, and all their bytes one after another."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.diff(offsets), np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:length], _powers[1][:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * power[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def split(block: Block, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes within documents: starts, ends, and each document's first run (with a last end)."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(block.size + 1, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += hashes[i:i + n] * _WINDOW_FACTOR[i]
    return mix(total)


def owners(first: np.ndarray) -> np.ndarray:
    """The document of every item, from each document's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows that lie within one document."""
    return spans_index(first[:-1], np.maximum(np.diff(first) - length + 1, 0))


def repeated(keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys found again in the same document, and those of them that are not the first."""
    own = mix(keys + mix(of.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, any_copy = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_copy[order[1:]] = same
    any_copy[order[:-1]] |= same
    return any_copy, later


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Positions below ``size`` that lie in any of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
