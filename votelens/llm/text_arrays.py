"""Words and hashes of whole Arrow text columns as NumPy arrays.

A column's UTF-8 bytes lie in one buffer, so a batch of documents is cut into
words and hashed without making a Python string per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A word is a run of bytes other than space and the control characters tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_FNV_OFFSET = np.uint64(0xCBF29CE484222325)
_FNV_PRIME = np.uint64(0x100000001B3)
LONG_WORD = 48  # bytes; longer words are hashed one by one


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct inputs stay distinct)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null row has no bytes."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)
    ends = ends[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def row_chunks(offsets: np.ndarray, max_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` each; a longer row makes a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """Lower-cased words of some rows: byte ranges, and ``bounds[i]:bounds[i+1]`` are row i's words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        inside = ~_IS_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        row_first, row_last = offsets[:-1][filled], offsets[1:][filled] - 1
        first[row_first] = inside[row_first]
        last[row_last] = inside[row_last]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        size = self.ends - self.starts
        out = np.full(len(size), _FNV_OFFSET)
        active = np.flatnonzero(size <= LONG_WORD)
        for at in range(LONG_WORD):
            active = active[size[active] > at]
            if not len(active):
                break
            out[active] = (out[active] ^ self.data[self.starts[active] + at]) * _FNV_PRIME
        for i in np.flatnonzero(size > LONG_WORD):
            word = self.data[self.starts[i]: self.ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(out)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.ends[i]].tobytes()


def word_chunks(column: pa.Array, max_bytes: int = 1 << 22) -> Iterator[tuple[int, int, Words]]:
    """``(first row, last row, words)`` for row ranges of bounded size."""
    data, offsets = utf8_column(column)
    for first, last in row_chunks(offsets, max_bytes):
        begin = offsets[first]
        yield first, last, Words(data[begin: offsets[last]], offsets[first: last + 1] - begin)
