"""Ranked search of whole texts for the words of many items at once.

An index has a row per shard of documents.  Within a shard, documents are numbered by length, and each
term has an inverted list in compressed blocks.  A block tells its highest term frequency and its first,
shortest document, from which follows the most that the term can add to any document in it, whatever
the statistics of the whole corpus turn out to be.  So shards can be built apart and added later.

An item's lists are read from the strongest bound to the weakest.  Once the bounds of the remaining lists
together stay below the score of the last hit so far, these lists cannot bring in new documents
(MaxScore): they are only asked for the candidates at hand, and of their blocks only those are
decompressed whose bound can still lift a candidate among the hits (Block-Max).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votelens.llm.text_arrays import Words, row_chunks, utf8_column
from votelens.sources.stages import checkpoint_root, write_version

SHARD_BYTES = 1 << 24  # of text, after which a task begins another shard
BLOCK = 128  # postings of a list that are compressed together
ITEMS_AT_ONCE = 5000  # searched in one pass over the index; a bound on memory, results don't depend on it
NO_ID = (1 << 63) - 1  # stands for a null id, which comes last among equal scores

INDEX = ("texts long, terms_in_texts long, ids array<long>, lengths array<long>, terms array<long>, frequencies array<int>, "
         "block_first array<int>, block_most array<int>, block_start array<long>, postings binary")

# Letters and digits, ASCII or not, make up terms; all other bytes are turned into spaces.
_LETTERS = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _LETTERS[_first: _last + 1] = np.arange(_first, _last + 1)


def _term_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For row ranges of bounded size: the first row, terms of each row, and distinct (row, term) with their frequency."""
    data, offsets = utf8_column(column)
    for first, last in row_chunks(offsets):
        words = Words(_LETTERS[data[offsets[first]: offsets[last]]], offsets[first: last + 1] - offsets[first])
        lengths = np.diff(words.bounds)
        terms, codes = np.unique(words.hashes().view(np.int64), return_inverse=True)
        keys, frequencies = np.unique(np.repeat(np.arange(last - first), lengths) * max(len(terms), 1) + codes, return_counts=True)
        rows, codes = np.divmod(keys, max(len(terms), 1))
        yield first, lengths, rows, terms[codes], frequencies


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2**35 as bytes of seven bits each, and the place behind each number."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(sizes)
    packed = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for place in range(5):
        at = np.flatnonzero(sizes > place)
        more = np.where(sizes[at] > place + 1, 128, 0)
        packed[ends[at] - sizes[at] + place] = (values[at] >> (7 * place)) & 127 | more
    return packed, ends


def unpack(packed: np.ndarray) -> np.ndarray:
    last = packed < 128
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1]) if len(packed) else np.zeros(0, np.int64)
    place = np.arange(len(packed)) - np.repeat(starts, np.diff(starts, append=len(packed)))
    return np.add.reduceat((packed & 127).astype(np.int64) << (7 * place), starts) if len(packed) else starts


def _shard(ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray, frequencies: np.ndarray) -> pa.RecordBatch:
    """A row of the index from documents and their distinct terms."""
    order = np.argsort(lengths, kind="stable")
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.arange(len(order))
    names, codes = np.unique(terms, return_inverse=True)
    codes *= len(order)
    codes += numbers[rows]
    by = np.argsort(codes)
    codes, often = codes[by], frequencies[by]
    found = np.diff(np.searchsorted(codes, np.arange(len(names) + 1) * len(order)))
    number = codes % max(len(order), 1)
    del by, codes
    at = np.arange(len(number)) - np.repeat(np.cumsum(found) - found, found)  # place in the term's list
    first = np.flatnonzero(at % BLOCK == 0)
    gaps = np.diff(number, prepend=0)
    gaps[first] = 0
    packed, ends = pack(np.column_stack([gaps, often]).ravel())
    starts = np.concatenate([[0], ends[2 * first[1:] - 1]]) if len(first) else first
    columns = {
        "ids": ids[order], "lengths": lengths[order], "terms": names, "frequencies": found.astype(np.int32),
        "block_first": number[first].astype(np.int32),
        "block_most": (np.maximum.reduceat(often, first) if len(first) else first).astype(np.int32), "block_start": starts}
    arrays = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), *(pa.array([c]) for c in columns.values())]
    return pa.RecordBatch.from_arrays([*arrays, pa.array([packed.tobytes()])], ["texts", "terms_in_texts", *columns, "postings"])


def _index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held, size = [], 0, 0
    for batch in batches:
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        for first, lengths, rows, terms, frequencies in _term_chunks(batch.column("text")):
            parts.append((ids[first: first + len(lengths)], lengths, (rows + held).astype(np.int32), terms, frequencies.astype(np.int32)))
            held, size = held + len(lengths), size + int(lengths.sum()) * 6
            if size > SHARD_BYTES:
                yield _shard(*map(np.concatenate, zip(*parts)))
                parts, held, size = [], 0, 0
    if parts:
        yield _shard(*map(np.concatenate, zip(*parts)))


def index_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index of all texts, written to the shared folder; documents with a null text are in it without terms."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    path = f"{checkpoint_root(spark)}/votelens-lexical-index/{uuid.uuid4().hex}"
    return spark.read.parquet(write_version(texts.mapInArrow(_index_texts, INDEX), path))


class Shard:
    """A row of the index, ready to be searched with the statistics of the whole corpus."""

    def __init__(self, row: dict[str, pa.Scalar], texts: int, terms_in_texts: int):
        values = {name: value.values.to_numpy() for name, value in row.items() if name != "postings"}
        self.ids, self.terms, self.frequencies = values["ids"], values["terms"], values["frequencies"].astype(np.int64)
        self.block_first, self.block_start = values["block_first"].astype(np.int64), values["block_start"]
        self.postings = np.frombuffer(row["postings"].as_buffer(), np.uint8)
        distinct, codes = np.unique(values["lengths"], return_inverse=True)
        self.damping = np.array([50 + 50 * int(n) * texts // max(terms_in_texts, 1) for n in distinct], np.int64)[codes]
        blocks = -(-self.frequencies // BLOCK)
        self.list_start = np.concatenate([[0], np.cumsum(blocks)])
        self.block_bound = self.saturated(values["block_most"].astype(np.int64), self.block_first)
        self.block_size = np.full(len(self.block_first), BLOCK)
        self.block_size[self.list_start[1:] - 1] = self.frequencies - BLOCK * (blocks - 1)
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def saturated(self, often: np.ndarray, number: np.ndarray) -> np.ndarray:
        """What a term adds to documents for each unit of its weight."""
        return 1_000_000_000 * often // (1000 * often + 20 * self.damping[number])

    @cached_property
    def list_bound(self) -> np.ndarray:
        return np.maximum.reduceat(self.block_bound, self.list_start[:-1]) if len(self.terms) else self.block_bound

    def decompress(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the documents in some blocks, and what the term adds to each."""
        starts, ends = self.block_start[blocks], np.append(self.block_start, len(self.postings))[blocks + 1]
        sizes = ends - starts
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        gaps, often = unpack(self.postings[at]).reshape(-1, 2).T
        held = self.block_size[blocks]
        number = np.cumsum(gaps)
        begins = np.cumsum(held) - held
        number += np.repeat(self.block_first[blocks] - number[begins], held)
        return number, self.saturated(often, number)

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A whole list, kept for the items that follow."""
        if term not in self.whole:
            self.whole[term] = self.decompress(np.arange(self.list_start[term], self.list_start[term + 1]))
        return self.whole[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that can be among the ``count`` best and reach the score ``least``."""
        places = np.searchsorted(self.terms, terms)
        there = places < len(self.terms)
        there[there] = self.terms[places[there]] == terms[there]
        places, weights = places[there], weights[there]
        bounds = weights * self.list_bound[places]
        order = np.argsort(-bounds, kind="stable")
        rest = np.cumsum(bounds[order][::-1])[::-1]  # what this list and those after it can add
        scores = np.zeros(len(self.ids), np.int64)
        turn = 0
        while turn < len(order) and rest[turn] >= least:  # lists that can bring in documents
            number, adds = self.list_of(places[order[turn]])
            scores[number] += weights[order[turn]] * adds
            least = max(least, self._last_hit(scores, count))
            turn += 1
        rest = np.append(rest, 0)
        hits = np.flatnonzero(scores)
        sums = scores[hits]
        for turn in range(turn, len(order)):  # lists that are only asked for the candidates
            hits, sums = hits[sums + rest[turn] >= least], sums[sums + rest[turn] >= least]
            weight, place = weights[order[turn]], places[order[turn]]
            begin, end = self.list_start[place], self.list_start[place + 1]
            block = begin + np.searchsorted(self.block_first[begin:end], hits, side="right") - 1
            asked = np.flatnonzero((block >= begin) & (sums + weight * self.block_bound[block] + rest[turn + 1] >= least))
            if len(asked):
                number, adds = self.whole.get(place) or self.decompress(np.unique(block[asked]))
                found = np.minimum(np.searchsorted(number, hits[asked]), len(number) - 1)
                sums[asked] += np.where(number[found] == hits[asked], weight * adds[found], 0)
                least = max(least, self._last_hit(sums, count))
        kept = (sums >= least) & (sums > 0)
        return self.ids[hits[kept]], sums[kept]

    @staticmethod
    def _last_hit(scores: np.ndarray, count: int) -> int:
        return int(np.partition(scores, -count)[-count]) if len(scores) >= count else 0


def _search_shards(shared, count: int):
    """Task function: each item's best documents among the shards of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, texts, terms_in_texts = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                shard = Shard(row, texts, terms_in_texts)
                for k, (_, terms, weights) in enumerate(items):
                    ids, scores = best[k]
                    more = shard.search(terms, weights, count, int(scores[-1]) if len(scores) == count else 0)
                    ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                    order = np.lexsort((ids, -scores))[:count]
                    best[k] = ids[order], scores[order]
        item = [item for (item, _, _), (ids, _) in zip(items, best) for _ in ids]
        columns = [pa.array(np.concatenate(c) if best else [], pa.int64()) for c in zip(*best)] or [pa.array([], pa.int64())] * 2
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), *columns], ["item_id", "doc_id", "score"])
    return run


def _frequencies_of(asked):
    """Task function: in how many documents of each shard the asked terms occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, found = (batch.column(c).flatten() for c in ("terms", "frequencies"))
            here = pa.array(np.isin(terms.to_numpy(), asked.value))
            yield pa.RecordBatch.from_arrays([terms.filter(here), found.filter(here).cast(pa.int64())], ["term", "found"])
    return run


def _terms_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, rows, terms, _ in _term_chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(first + rows)), pa.array(terms)], ["item_id", "term"])


def search_texts(index: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` highest-scoring documents for each item: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``; rows of one id, nulls too, are one item with the terms of all.
    Terms are runs of letters and digits, ASCII ones lower-cased; they are told apart by 64-bit hashes.
    A term weighs more the fewer documents hold it; its frequency counts with saturation, damped in
    long documents.  Equal scores are ranked by document id, null ids last.  Documents without a common
    term are no hits, so items without terms and an empty index have none.  Items are taken to the
    tasks in groups of bounded size, each in its own pass over the index; only hits are shuffled.
    """
    spark = index.sparkSession
    texts, terms_in_texts = (n or 0 for n in index.agg(F.sum("texts"), F.sum("terms_in_texts")).first())
    asked = (items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_terms_of_items, "item_id long, term long")
             .groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    found = []
    for group in batched(asked.toLocalIterator(), ITEMS_AT_ONCE):
        terms = spark.sparkContext.broadcast(np.unique(np.concatenate([r.terms for r in group])))
        counts = (index.select("terms", "frequencies").mapInArrow(_frequencies_of(terms), "term long, found long")
                  .groupBy("term").agg(F.sum("found").alias("found")).collect())
        weight = {r.term: math.floor(1000 * math.log((2 * texts + 2) / (2 * r.found + 1))) for r in counts}
        known = [(r.item_id, sorted(t for t in r.terms if weight.get(t, 0) > 0)) for r in group]
        shared = spark.sparkContext.broadcast((
            [(item, np.array(ts, np.int64), np.array([weight[t] for t in ts], np.int64)) for item, ts in known], texts, terms_in_texts))
        found.append(index.drop("texts", "terms_in_texts").mapInArrow(_search_shards(shared, count), "item_id long, doc_id long, score long"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    hits = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return hits.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
