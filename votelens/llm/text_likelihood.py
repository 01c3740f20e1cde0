"""Log probabilities of texts under a word n-gram model that falls back to a trie of spellings.

A word's probability after the two words before it mixes its count there with its
probability after one word, and that mixes the count with its probability on its own
(Dirichlet priors).  As a sum of logarithms, each part of this needs one n-gram only:
what an n-gram adds where it was learned, and what its beginning takes off.  So n-grams
are dealt over shards, and every shard counts and scores its own in a trie that leads
from a word to those before it.

On their own, learned words keep most of their frequency.  What is taken off, half a count for every
kind of word, goes to all words by how they are spelt: the product of their letters'
probabilities, each after the letters before it in the word.  What falls to words that
were never learned is the probability of an unknown word; how it is spelt says how much
of that one word of its own gets.  A plain word-frequency model is computed for comparison.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votelens.llm.components import key_runs
from votelens.llm.ngram_trie import BITS, EDGE, END, Trie, WordLevel, build
from votelens.llm.text_arrays import Words, mix, word_chunks
from votelens.sources.stages import checkpoint_root

ORDER = 6
DISCOUNT = 0.5
CHUNK_BYTES = 1 << 24
ASK_BYTES = 1 << 22  # smaller, as every word then comes with those before it
PAIR_PRIOR, TRIPLE_PRIOR = 300.0, 30.0  # counts that the shorter context is worth
MOST_WORDS = 1 << 21  # words whose counts every task knows; those of rarer ones are looked up in one more exchange
SHARD_TOKENS = 4_000_000
KEPT_SPELLINGS = 500_000  # words whose scores a task remembers; a bound on space, results do not depend on it
TEXT_END = np.uint64(0x9E3779B97F4A7C15)  # hash of the end of a text
START, NOTHING = 0, 0xFFFFFFFF  # numbers of a text's start, and of what is before it
NO_ID = -(1 << 63)  # stands for a null id between the steps


def spelling(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the chosen words, each between two edges, and where each begins."""
    sizes = (words.ends - words.starts)[which]
    ends = np.cumsum(sizes + 2)
    begins = ends - sizes - 2
    symbols = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols[np.repeat(begins + 1, sizes) + within] = words.data[np.repeat(words.starts[which], sizes) + within].astype(np.int64) + 2
    return symbols, begins


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in word_chunks(batch.column("text"), CHUNK_BYTES):
            hashes, at, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.astype(np.int64)), pa.array([words.word(i) for i in at.tolist()], pa.binary()), pa.array(counts)],
                ["hash", "word", "n"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _listed(batch.column("word"))
        sizes = words.ends - words.starts
        symbols, begins = spelling(words, np.arange(len(sizes)))
        first = np.zeros(len(symbols), bool)
        first[begins] = True
        depth = np.arange(len(symbols)) - np.repeat(begins, sizes + 2)
        code = np.zeros(len(symbols), np.int64)
        for length in range(1, ORDER + 1):
            # code[i] spells the last ``length`` symbols up to i
            at = np.flatnonzero(depth >= max(1, length - 1))
            code[at] = code[at] | symbols[at - length + 1] << BITS * (length - 1)
            codes, where = np.unique(code[at], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(codes), length)), pa.array(codes), pa.array(np.bincount(where))],
                ["length", "code", "n"])


def word_log10(counts: np.ndarray, spelt: np.ndarray, kinds: int, tokens: int, known_mass: float) -> np.ndarray:
    """log10 probabilities of words from their counts and the log10 probabilities of their spellings.

    All unknown words count as one; ``known_mass`` is the probability that letters spell a known word.
    """
    if not tokens:
        return np.zeros(len(counts))
    with np.errstate(divide="ignore"):
        kept = np.log(np.maximum(counts - DISCOUNT, 0))
    spelt = np.where(counts > 0, spelt, math.log10(1 - known_mass))
    shared = math.log(DISCOUNT * kinds) + spelt * math.log(10)
    return (np.logaddexp(kept, shared) - math.log(tokens)) / math.log(10)


def spelling_scores(model: Trie, words: Words, which: np.ndarray) -> np.ndarray:
    """log10 probabilities of the chosen words' spellings."""
    scores = np.zeros(len(which))
    for a in range(0, len(which), 100_000):
        symbols, begins = spelling(words, which[a: a + 100_000])
        first = np.zeros(len(symbols), bool)
        first[begins] = True
        scores[a: a + 100_000] = np.add.reduceat(model.score(symbols, first), begins)
    return scores


class Spellings:
    """Spelling scores of the words of one chunk after another; words of earlier chunks are not scored again."""

    def __init__(self, model: Trie):
        self.model = model
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros(0, np.float32)

    def of(self, words: Words, hashes: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Scores of the chosen words, whose different ``hashes`` ascend."""
        known, at = np.zeros(len(hashes), bool), np.searchsorted(self.hashes, hashes)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        scores = np.zeros(len(hashes), np.float32)
        scores[known], scores[~known] = self.scores[at[known]], spelling_scores(self.model, words, which[~known])
        if len(self.hashes) > KEPT_SPELLINGS:
            self.hashes, self.scores = hashes, scores
        else:
            new = at[~known]
            self.hashes, self.scores = np.insert(self.hashes, new, hashes[~known]), np.insert(self.scores, new, scores[~known])
        return scores


def _known_mass(trie):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Trie(trie.value)
        for batch in batches:
            words = _listed(batch.column("word"))
            mass = 10 ** spelling_scores(model, words, np.arange(len(words.ends)))
            yield pa.RecordBatch.from_arrays([pa.array([float(mass.sum())])], ["mass"])
    return run


def _listed(column: pa.Array) -> Words:
    """A column of single words."""
    texts = column.to_pylist()
    words = Words.__new__(Words)
    words.data, words.ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)
    words.starts = np.concatenate([[0], words.ends[:-1]]).astype(np.int64)
    return words


def train_trie(words: DataFrame, ended: bool) -> bytes:
    """The trie of the n-grams of all distinct words, and of the end of a text if any ended.

    Words are cut into n-grams and counted on the cluster.  Only n-grams of up to six
    letters inside words reach the driver, which come in far fewer kinds than words.
    """
    counted = (words.select("word").mapInArrow(_count_ngrams, "length long, code long, n long")
               .groupBy("length", "code").agg(F.sum("n").alias("n")).toArrow())
    length, code, n = (counted.column(c).to_numpy() for c in ("length", "code", "n"))
    levels = []
    for want in range(1, ORDER + 1):
        codes, counts = code[length == want], n[length == want]
        if ended and want <= 2:
            codes, counts = np.append(codes, (EDGE << BITS) + END), np.append(counts, 1)
        order = np.argsort(codes)
        levels.append((codes[order].astype(np.uint64), counts[order].astype(np.float64)))
    return build(levels)


class Vocabulary:
    """Numbers from 1 for the most frequent words, whose counts every task knows."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, texts: int, tokens: int, shards: int):
        by_count = np.lexsort((hashes, -counts))
        hashes, counts = hashes[by_count], counts[by_count]
        self.counts = np.concatenate([[texts], counts])
        self.order = np.argsort(hashes).astype(np.uint32)
        self.hashes = hashes[self.order]
        # these words are too frequent for one shard, and are dealt by the word before them
        common = counts * 4 * shards > tokens
        self.common, self.common_counts = np.append(hashes[common], TEXT_END), np.append(counts[common], texts)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words; the others get hashes above all numbers."""
        other = (hashes >> np.uint64(33)).astype(np.uint32) | np.uint32(1 << 31)
        other[other == NOTHING] -= 1
        if not len(self.hashes):
            return other
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at] + np.uint32(1), other)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, all their second bytes and so on, which compress better."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _ask(trie, vocabulary, end: float, shards: int):
    """Score the spellings of a chunk's words, and pack the n-grams that each shard must count or look up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spellings, words_known = Spellings(Trie(trie.value)), vocabulary.value
        block = (TaskContext.get().partitionId() << 32) - 1
        for batch in batches:
            for first, last, words in word_chunks(batch.column("text"), ASK_BYTES):
                hashes, at, where = np.unique(words.hashes(), return_index=True, return_inverse=True)
                scores = np.append(spellings.of(words, hashes, at), np.float32(end))
                hashes = np.append(hashes, TEXT_END)
                sizes = np.diff(words.bounds)
                rows = last - first
                ids = batch.column("number").slice(first, rows).to_numpy()
                learned = batch.column("learned").slice(first, rows).to_numpy(zero_copy_only=False)
                block += 1

                # every text's words and its end, and the one and two words before each
                row = np.repeat(np.arange(rows), sizes + 1)
                token = np.full(len(row), len(hashes) - 1)
                token[np.arange(len(where)) + np.repeat(np.arange(rows), sizes)] = where
                begins = np.cumsum(sizes + 1) - sizes - 1
                before, second = np.full((2, len(row)), START, np.uint32)
                before[1:] = words_known.numbers(hashes)[token[:-1]]
                before[begins] = START
                second[1:] = before[:-1]
                second[begins] = NOTHING

                shard = (hashes % np.uint64(shards)).astype(np.int64)[token]
                common = np.isin(hashes, words_known.common)[token]
                shard[common] = (mix(hashes[token[common]] ^ before[common]) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard.astype(np.uint16 if shards <= 1 << 16 else np.int64), kind="stable")
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                place = np.zeros(len(hashes), np.int64)
                out = [(block % shards, 2, block, ids.tobytes(), sizes.astype(np.int64).tobytes(), b"", b"", b"")]
                for s in np.flatnonzero(np.diff(edges)).tolist():
                    tokens = order[edges[s]: edges[s + 1]]
                    place[:] = 0
                    place[token[tokens]] = 1
                    asked = np.flatnonzero(place)
                    place[asked] = np.arange(len(asked))
                    narrow = np.uint16 if len(asked) <= 1 << 16 else np.uint32
                    per_text = np.bincount(row[tokens], minlength=rows) << 1 | learned
                    out.append((s, 1, block, hashes[asked].tobytes(), per_text.astype(np.uint32).tobytes(),
                                place[token[tokens]].astype(narrow).tobytes(), scores[asked].tobytes(),
                                _planes(before[tokens]) + _planes(second[tokens])))
                yield pa.RecordBatch.from_pydict(dict(zip(PACKED.names, map(list, zip(*out)))), PACKED)
    return run


PACKED = pa.schema([("shard", pa.int64()), ("kind", pa.int64()), ("block", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary()), ("d", pa.binary()), ("e", pa.binary())])
PACKED_SQL = "shard long, kind long, block long, a binary, b binary, c binary, d binary, e binary"


def _pack_counts(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = batch.column("hash").to_numpy().astype(np.uint64), batch.column("n").to_numpy()
            shard = (hashes % np.uint64(shards)).astype(np.int64)
            out = [(s, 0, 0, hashes[shard == s].tobytes(), n[shard == s].tobytes(), b"", b"", b"") for s in np.unique(shard).tolist()]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(PACKED.names, map(list, zip(*out)))), PACKED)
    return run


class Shard:
    """Word counts and n-grams of one shard, and the texts' words that are looked up there."""

    def __init__(self, counted: list, asked: list, vocabulary: Vocabulary):
        known = np.concatenate([vocabulary.common, *(np.frombuffer(r["a"], np.uint64) for r in counted)])
        counts = np.concatenate([vocabulary.common_counts, *(np.frombuffer(r["b"], np.int64) for r in counted)])
        order = np.argsort(known, kind="stable")
        self.known, self.counts, self.vocabulary = known[order], np.append(counts[order], 0), vocabulary
        learned = [self.tokens(r, True) for r in asked]
        word, before, second = (np.concatenate([x[i] for x in learned] or [np.zeros(0, np.int64)]) for i in range(3))
        self.pairs = WordLevel(word, before, len(known))
        pair = self.pairs.child(word, before)
        inner = second != NOTHING
        self.triples = WordLevel(pair[inner], second[inner], len(self.pairs.low))

    def places(self, asked: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, asked)
        at[at == len(self.known)] = -1
        return np.where(self.known[at] == asked, at, -1)

    def tokens(self, row: dict, learned: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the words and numbers of the two before each, of all texts or the learned ones."""
        places = self.places(np.frombuffer(row["a"], np.uint64))
        word = places[np.frombuffer(row["c"], np.uint16 if len(places) <= 1 << 16 else np.uint32)]
        half = len(row["e"]) // 2
        found = word, _from_planes(row["e"][:half]), _from_planes(row["e"][half:])
        if not learned:
            return found
        per_text = np.frombuffer(row["b"], np.uint32)
        use = np.repeat(per_text & 1 == 1, per_text >> 1)
        return tuple(x[use] for x in found)

    def context_scores(self, row: dict, alone: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """What the words before each word add to its log10 probability ``alone``, and what it takes off the word after it.

        A triple also needs the count of its middle word.  Where that is a rare one, the triple is left out and
        returned with the middle word's number, its place, and what its count is to be multiplied by.
        """
        word, before, second = self.tokens(row, False)
        pair = self.pairs.child(word, before)
        pairs, triples = self.pairs.counts[pair], self.triples.counts[self.triples.child(pair, second)]
        prior = PAIR_PRIOR * 10 ** alone
        score = np.log10(1 + pairs / prior)
        numbered = before < len(self.vocabulary.counts)
        at, rare = np.flatnonzero((triples > 0) & numbered), np.flatnonzero((triples > 0) & ~numbered)
        after_one = (pairs[at] + prior[at]) / (self.vocabulary.counts[before[at]] + PAIR_PRIOR)
        score[at] += np.log10(1 + triples[at] / (TRIPLE_PRIOR * after_one))
        n = self.counts[word]
        taken = np.log10(1 + n / PAIR_PRIOR) + np.log10(1 + pairs / TRIPLE_PRIOR)
        later = before[rare], rare, triples[rare] / (TRIPLE_PRIOR * (pairs[rare] + prior[rare]))
        return score - np.where(self.known[word] == TEXT_END, 0.0, taken), later


def _answer(vocabulary, kinds: int, total: int, known_mass: float, shards: int):
    """Per chunk and shard the texts' known words, and their sums of log10(count + 1) and of both scores.

    Triples around a rare word are passed on to the shard of that word.
    """
    def answers(rows: list) -> Iterator[pa.RecordBatch]:
        asked = [r for r in rows if r["kind"] == 1]
        shard = Shard([r for r in rows if r["kind"] == 0], asked, vocabulary.value)
        for row in asked:
            n = shard.counts[shard.places(np.frombuffer(row["a"], np.uint64))]
            per_text = np.frombuffer(row["b"], np.uint32) >> 1
            tokens = np.frombuffer(row["c"], np.uint16 if len(n) <= 1 << 16 else np.uint32)
            text = np.repeat(np.arange(len(per_text)), per_text)
            add = lambda values: np.bincount(text, weights=values, minlength=len(per_text))
            spelt = np.frombuffer(row["d"], np.float32).astype(np.float64)
            alone = word_log10(n, spelt, kinds, total, known_mass)[tokens]
            own = np.where(n > 0, 0.0, spelt - math.log10(1 - known_mass))
            context, (middle, at, factor) = shard.context_scores(row, alone)
            score = alone + context
            for s in np.unique(middle % shards).tolist():
                of = middle % shards == s
                yield pa.RecordBatch.from_pylist([{
                    "shard": s, "kind": 3, "block": row["block"], "a": middle[of].tobytes(), "b": text[at[of]].astype(np.int64).tobytes(),
                    "c": factor[of].tobytes(), "d": np.int64(len(per_text)).tobytes(), "e": b""}], PACKED)
            yield pa.RecordBatch.from_pylist([row | {
                "a": add((n > 0)[tokens]).astype(np.uint32).tobytes(), "b": add(own[tokens]).tobytes(),
                "c": add(np.log10(n + 1.0)[tokens]).tobytes(), "d": add(score).tobytes(), "e": b""}], PACKED)
        yield pa.RecordBatch.from_pylist([r for r in rows if r["kind"] == 2], PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in itertools.groupby(rows, key=lambda r: r["shard"]):
            yield from answers(list(group))
    return run


def _pack_rare(vocabulary, shards: int):
    """Counts of the words that are not numbered, by the hashes that stand for their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, n = vocabulary.value.numbers(batch.column("hash").to_numpy().astype(np.uint64)), batch.column("n").to_numpy()
            for s in np.unique(numbers % shards).tolist():
                of = numbers % shards == s
                yield pa.RecordBatch.from_pylist([{"shard": s, "kind": 0, "block": 0, "a": numbers[of].astype(np.uint32).tobytes(),
                                                   "b": n[of].tobytes(), "c": b"", "d": b"", "e": b""}], PACKED)
    return run


def _add_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the triples around rare words into answers for their texts; other answers pass through."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in itertools.groupby(rows, key=lambda r: r["shard"]):
        counted, known = [], None
        for row in group:
            if row["kind"] == 0:
                counted.append(row)
                continue
            if row["kind"] == 3:
                if known is None:
                    known, where = np.unique(np.concatenate([np.frombuffer(r["a"], np.uint32) for r in counted]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([np.frombuffer(r["b"], np.int64) for r in counted]))
                count = counts[np.searchsorted(known, np.frombuffer(row["a"], np.uint32))]
                texts = int(np.frombuffer(row["d"], np.int64)[0])
                more = np.bincount(np.frombuffer(row["b"], np.int64), np.log10(1 + np.frombuffer(row["c"]) * (count + PAIR_PRIOR)), texts)
                none = np.zeros(texts).tobytes()
                row |= {"kind": 1, "a": np.zeros(texts, np.uint32).tobytes(), "b": none, "c": none, "d": more.tobytes()}
            yield pa.RecordBatch.from_pylist([row], PACKED)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the shards answered for the texts of each chunk."""
    for block in key_runs(batches, ["block"]):
        seen = own = logs = score = 0
        for kind, a, b, c, d in zip(*(block.column(x).to_pylist() for x in ("kind", "a", "b", "c", "d"))):
            if kind == 1:
                seen = seen + np.frombuffer(a, np.uint32).astype(np.int64)
                own, logs, score = (x + np.frombuffer(y, np.float64) for x, y in ((own, b), (logs, c), (score, d)))
            else:
                ids, sizes = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
        none = np.zeros(len(ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(sizes), pa.array((none + seen).astype(np.int64)), pa.array(none + logs), pa.array(none + score),
             pa.array(none + own)], ["number", "words", "known", "logs", "score", "own"])


def score_texts(documents: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``spelt_score`` of every row.

    Both models learn from the rows that satisfy ``learn_from``.  Tokens are the words of
    the lower-cased text and its end; a null text has its end only.  ``n_known`` tokens
    occur in the learned texts, which have ``train_tokens``.  ``base_score`` sums log10 of
    the tokens' frequencies with one added to each count and one kind of word more.
    ``score`` is the log10 probability of the text under the word n-gram model, each word
    after the two before it, which like ``base_score`` takes all unknown words for one; ``spelt_score`` also
    counts how they are spelt.  Repeated rows are returned as often as they occur; other
    columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_column).alias("text")
    learned = documents.filter(F.coalesce(learn_from, F.lit(True)))
    counts = (learned.select(text).mapInArrow(_count_words, "hash long, word binary, n long")
              .groupBy("hash", "word").agg(F.sum("n").alias("n")).checkpoint())
    texts = learned.count()
    kinds, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    kinds, tokens = int(kinds + (texts > 0)), int(tokens + texts)
    content = train_trie(counts, texts > 0)
    end = float(Trie(content).score(np.array([EDGE, END]), np.array([True, False]))[1])
    trie = spark.sparkContext.broadcast(content)
    spelt = counts.select("word").mapInArrow(_known_mass(trie), "mass double").agg(F.sum("mass")).first()[0] or 0.0
    known_mass = min(1 - 1e-9, spelt + (10 ** end if texts else 0.0))

    shards = max(shards, -(-tokens // SHARD_TOKENS))
    least = 1 if kinds <= MOST_WORDS else -(-tokens // MOST_WORDS)  # no more words than MOST_WORDS can be so frequent
    frequent = counts.filter(F.col("n") >= least).select("hash", "n").toArrow()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(
        frequent.column("hash").to_numpy().astype(np.uint64), frequent.column("n").to_numpy(), texts, tokens, shards))

    asked = documents.select(text, F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("number"),
                             F.coalesce(learn_from, F.lit(True)).alias("learned"))
    packed = asked.mapInArrow(_ask(trie, vocabulary, end, shards), PACKED_SQL)
    packed = packed.unionByName(counts.select("hash", "n").mapInArrow(_pack_counts(shards), PACKED_SQL))
    answers = (packed.repartition(shards, "shard").sortWithinPartitions("shard", "kind")
               .mapInArrow(_answer(vocabulary, kinds, tokens, known_mass, shards), PACKED_SQL))
    if least > 1:
        rare = counts.filter(F.col("n") < least).select("hash", "n").mapInArrow(_pack_rare(vocabulary, shards), PACKED_SQL)
        answers = (answers.unionByName(rare).repartition(shards, "shard").sortWithinPartitions("shard", "kind")
                   .mapInArrow(_add_rare, PACKED_SQL))
    whole = (answers.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_gather, "number long, words long, known long, logs double, score double, own double"))
    n_tokens = F.col("words") + 1
    start = -math.log10(1 + texts / PAIR_PRIOR)
    return whole.select(
        F.nullif("number", F.lit(NO_ID)).alias("doc_id"), n_tokens.alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - n_tokens * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("score") + start).alias("score"), (F.col("score") + F.col("own") + start).alias("spelt_score"))
