"""Byte-level byte-pair encoding and decoding of whole texts.

Tokenised text is a monoid: a long piece is encoded as two halves, and the halves
are joined by encoding only a window around their boundary anew.  The window grows
until the tokens next to it are stable, that is until encoding the pair on either
edge gives back the same two tokens.  A sequence all of whose neighbours are stable
is the encoding of its bytes, so the join equals encoding the whole piece.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a text is cut into pieces that are encoded separately: contractions, then
# letters, digits or other signs with a space before them, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_SPACE = regex.compile(r"\p{White_Space}")
_PART_START = regex.compile(r" (?=\P{White_Space})")  # no piece reaches over the start of such a space
LEAF_BYTES = 5  # halves of at most so many bytes are merged directly
SHORT_BYTES = 10  # halves up to this length are remembered
KNOWN = 400_000  # entries of each memory; a bound on space, results do not depend on it


class _Split(Exception):
    """A text has white space that a cut at single spaces would misplace."""


class Memory(dict):
    """A dictionary that computes what it lacks and starts afresh when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= KNOWN:
            self.clear()
        self[key] = value
        return value


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class BytePairs:
    """Encodes bytes by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = Memory(lambda pair: self.merge(pair[0] + pair[1]))
        self.halves = Memory(self._halve)
        self.words = Memory(self._encode_word)

    def merge(self, data: bytes) -> list[bytes]:
        """Merge neighbours by rank, the leftmost first among equals."""
        rank = self.ranks.get
        if len(data) > 64:
            return self._merge_long(data)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], 1 << 60) for i in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == 1 << 60:
                break
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], 1 << 60)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], 1 << 60)
        return parts

    def _merge_long(self, data: bytes) -> list[bytes]:
        """The same with a heap of candidate pairs, for long windows."""
        n, rank = len(data), self.ranks.get
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        alive = bytearray(b"\x01") * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j >= n or end[j] != stop:
                continue
            alive[j], end[i], after[i] = 0, stop, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := rank(data[i:end[after[i]]])) is not None:
                    heapq.heappush(heap, (r, i, end[after[i]]))
            if before[i] >= 0 and (r := rank(data[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return [data[i:end[i]] for i in range(n) if alive[i]]

    def stable(self, left: bytes, right: bytes) -> bool:
        return self.pairs[left, right] == [left, right]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of the joined bytes of two encoded neighbours."""
        if self.stable(left[-1], right[0]):
            return left + right
        back = ahead = 1
        while True:
            window = (self.pairs[left[-1], right[0]] if back == ahead == 1
                      else self.merge(b"".join(left[-back:] + right[:ahead])))
            left_ok = back >= len(left) or self.stable(left[-back - 1], window[0])
            right_ok = ahead >= len(right) or self.stable(window[-1], right[ahead])
            if left_ok and right_ok:
                return left[:max(0, len(left) - back)] + window + right[ahead:]
            back, ahead = back * (1 if left_ok else 2), ahead * (1 if right_ok else 2)

    def _halve(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.tokens(data[:middle]), self.tokens(data[middle:]))

    def tokens(self, data: bytes) -> list[bytes]:
        return self.halves[data] if len(data) <= SHORT_BYTES else self._halve(data)

    def encode_part(self, part: str) -> bytes:
        """Ids of the pieces of a part of a text, as little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        for piece in PIECES.findall(part):
            data = piece.encode()
            whole = self.ranks.get(data)
            ids += [whole] if whole is not None else [self.ranks[t] for t in self.tokens(data)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if not word or _SPACE.match(word):
            raise _Split
        return self.encode_part(" " + word)

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self.encode_part(first) + b"".join(map(self.words.__getitem__, words))
        except _Split:
            first, *words = _PART_START.split(text)
            return self.encode_part(first) + b"".join(map(self.words.__getitem__, words))


def encode_texts(documents: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, ready to
    be appended to a training shard.  A null text is an empty one, without tokens.
    Repeated rows are returned as often as they occur; other columns are ignored.
    The ranks file is read by the driver and sent to the tasks.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                encoded = [coder.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in encoded], pa.int64()),
                     pa.array(encoded, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the bytes of its ``token_ids`` in a column ``decoded``; null ids decode to nothing."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [b""] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            words[rank] = token
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes) - sizes
        letters = np.frombuffer(b"".join(words), np.uint8)
        for batch in batches:
            decoded = []
            for ids in batch.column("token_ids").to_pylist():
                ids = np.frombuffer(ids or b"", "<u4")
                spans = sizes[ids]
                at = np.repeat(begins[ids] - (np.cumsum(spans) - spans), spans)
                decoded.append(letters[at + np.arange(len(at))].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    columns = encoded.drop("decoded")
    return columns.mapInArrow(run, T.StructType([*columns.schema.fields, T.StructField("decoded", T.BinaryType())]))
