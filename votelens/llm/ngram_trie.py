"""A compact trie of smoothed n-grams, kept in a memory-mapped file.

A level holds the n-grams of one length in lexical order, as numbers ``parent *
SYMBOLS + symbol`` with ``parent`` the place of the n-gram's beginning on the level
above.  That sequence is monotone, so Elias-Fano coding stores it in little more than
a byte per n-gram: the low eight bits as they are, the rest as a bit vector that counts
up.  A child is found by searching its symbol among the few successors of its context.
Probabilities and back-off weights are quantised logarithms.
"""

from __future__ import annotations

import io
import mmap
import tempfile
from collections.abc import Sequence

import numpy as np

# The symbols of a word: its bytes plus two, an edge before and after it, and the end of a text.
EDGE, END, SYMBOLS = 0, 1, 258
BITS = 9  # per symbol in the code of an n-gram
STEP = 2048.0  # quantised logarithms are multiples of 1 / STEP


def quantise(logarithms: np.ndarray) -> np.ndarray:
    """log10 values from -32 to 0, rounded down so that no probability is overstated."""
    return np.minimum(np.ceil(-np.asarray(logarithms) * STEP - 1e-9), 65535).astype(np.uint16)


def smoothed(levels: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[dict[str, np.ndarray]]:
    """Interpolated probabilities of n-grams from ``(sorted codes, counts)`` per length.

    A context with ``n`` occurrences and ``t`` different successors gives a share of
    ``t / (n + t)`` to the shorter context (Witten and Bell's estimate).
    """
    single = np.ones(SYMBOLS)
    codes, counts = levels[0]
    single[codes.astype(np.int64)] += counts
    above = np.arange(SYMBOLS, dtype=np.uint64)
    shorter = single / single.sum()
    out = [{"codes": above, "probability": shorter}]
    for length, (codes, counts) in enumerate(levels[1:], start=2):
        parent = np.searchsorted(above, codes >> np.uint64(BITS))
        total = np.bincount(parent, weights=counts, minlength=len(above))
        kinds = np.bincount(parent, minlength=len(above))
        lower = out[-1]
        lower["backoff"] = np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        suffix = codes & np.uint64((1 << BITS * (length - 1)) - 1)
        below = shorter[np.searchsorted(above, suffix)]
        shorter = (counts + kinds[parent] * below) / (total + kinds)[parent]
        above = codes
        out.append({"codes": codes, "parent": parent, "probability": shorter})
    return out


def build(levels: Sequence[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """The trie file for ``(sorted codes, counts)`` per n-gram length."""
    parts: dict[str, np.ndarray] = {}
    tables = smoothed(levels)
    for length, table in enumerate(tables, start=1):
        parts[f"p{length}"] = quantise(np.log10(table["probability"]))
        if "backoff" in table:
            parts[f"b{length}"] = quantise(np.log10(table["backoff"]))
        if length > 1:
            values = table["parent"] * SYMBOLS + (table["codes"] & np.uint64((1 << BITS) - 1)).astype(np.int64)
            high = values >> 8
            bits = np.zeros(len(values) + (len(tables[length - 2]["codes"]) * SYMBOLS >> 8) + 2, np.uint8)
            bits[high + np.arange(len(values))] = 1
            parts[f"low{length}"] = values.astype(np.uint8)
            parts[f"high{length}"] = np.packbits(bits)
            parts[f"size{length}"] = np.array([len(bits)])
    file = io.BytesIO()
    for name, array in parts.items():
        np.lib.format.write_array(file, np.frombuffer(name.encode().ljust(16), np.uint8))
        np.lib.format.write_array(file, array)
    return file.getvalue()


def search(low: np.ndarray, begin: np.ndarray, stop: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted runs ``low[begin:stop]``; -1 where it is missing."""
    begin, stop = begin.astype(np.int64), stop.astype(np.int64)
    end = stop.copy()
    open_ = np.flatnonzero(begin < end)
    while len(open_):
        middle = (begin[open_] + end[open_]) >> 1
        less = low[middle] < wanted[open_]
        begin[open_[less]] = middle[less] + 1
        end[open_[~less]] = middle[~less]
        open_ = open_[begin[open_] < end[open_]]
    found = begin < stop
    found[found] = low[begin[found]] == wanted[found]
    return np.where(found, begin, -1)


class WordLevel:
    """A level of a trie of word n-grams: numbers ``parent << 32 | word`` in order, split like those of a letter level.

    The low halves are kept as they are, and the high ones as the place where each parent's run begins.
    """

    def __init__(self, parent: np.ndarray, word: np.ndarray, parents: int):
        values, counts = np.unique(parent.astype(np.uint64) << np.uint64(32) | word, return_counts=True)
        self.low = values.astype(np.uint32)
        self.begins = np.searchsorted(values >> np.uint64(32), np.arange(parents + 1, dtype=np.uint64))
        self.counts = np.append(counts, 0)  # place -1 has none

    def child(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Places of the n-grams that lead from ``parent`` to ``word``; -1 where there is none."""
        return search(self.low, self.begins[parent], self.begins[parent + 1], word)


class Trie:
    """Answers n-gram queries from a trie file, which is mapped rather than loaded."""

    def __init__(self, content: bytes):
        self.file = tempfile.TemporaryFile()  # has no name, and goes with this object
        self.file.write(content)
        self.file.flush()
        self.map = mmap.mmap(self.file.fileno(), 0, access=mmap.ACCESS_READ)
        self.parts: dict[str, np.ndarray] = {}
        while self.map.tell() < len(content):
            name = self._array().tobytes().decode().strip()
            self.parts[name] = self._array()
        self.order = sum(name.startswith("p") for name in self.parts)
        # where each run of equal high bits begins, from the zeros of the bit vector
        self.begins = {}
        for n in range(2, self.order + 1):
            bits = np.unpackbits(self.parts[f"high{n}"], count=int(self.parts[f"size{n}"][0]))
            zeros = np.flatnonzero(bits == 0)
            self.begins[n] = np.concatenate([[0], zeros - np.arange(len(zeros))]).astype(np.int32)

    def _array(self) -> np.ndarray:
        version = np.lib.format.read_magic(self.map)
        shape, _, dtype = getattr(np.lib.format, f"read_array_header_{version[0]}_{version[1]}")(self.map)
        begin = self.map.tell()
        self.map.seek(begin + int(np.prod(shape)) * dtype.itemsize)
        return np.frombuffer(self.map, dtype, int(np.prod(shape)), begin)

    def child(self, length: int, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Places of the n-grams that continue ``parent`` by ``symbol``; -1 where there is none."""
        value = parent.astype(np.int64) * SYMBOLS + symbol
        low, wanted = self.parts[f"low{length}"], (value & 255).astype(np.uint8)
        if not len(low):
            return np.full(len(value), -1)
        return search(low, self.begins[length][value >> 8], self.begins[length][(value >> 8) + 1], wanted)

    def score(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of every symbol after those before it in its sequence.

        ``first`` marks where sequences begin; first symbols only serve as context.
        """
        begin = np.maximum.accumulate(np.where(first, np.arange(len(symbols)), 0))
        depth = np.arange(len(symbols)) - begin  # symbols before this one
        result = self.parts["p1"][symbols] / -STEP
        context = symbols.astype(np.int64)  # for each start, the place of the n-gram that begins there
        for length in range(2, self.order + 1):
            at = np.flatnonzero(depth >= length - 1)
            before = context[at - length + 1]
            at, before = at[before >= 0], before[before >= 0]
            found = self.child(length, before, symbols[at])
            seen = found >= 0
            result[at[seen]] = self.parts[f"p{length}"][found[seen]] / -STEP
            result[at[~seen]] -= self.parts[f"b{length - 1}"][before[~seen]] / STEP
            context = np.full(len(symbols), -1)
            context[at - length + 1] = found
        return np.where(first, 0.0, result)
