"""The trie against plain dictionaries, and text scores against their definitions."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from votelens.llm import ngram_trie, text_likelihood
from votelens.llm.text_likelihood import ORDER, PAIR_PRIOR, TRIPLE_PRIOR, score_texts
from votelens.llm.text_arrays import word_chunks

SCHEMA = "doc_id long, text string, block long, score double"


def made_up(n, seed=4):
    rng = random.Random(seed)
    parts = "the ing on er at ré tion es".split()
    return [(i, " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(0, 60)))
             + rng.choice(["", "\n", " The"]), 1, 0.5) for i in range(n)]


def spelled(text):
    """Sequences of symbols whose first only serves as context."""
    return [[0, *(b + 2 for b in w), 0] for w in (text or "").encode().lower().split()] + [[0, 1]]


class PlainModel:
    def __init__(self, texts):
        self.counts = collections.Counter()
        self.words = collections.Counter(tuple(s) for text in texts for s in spelled(text))
        for s in self.words:
            if s:
                for i in range(1, len(s)):
                    for n in range(1, ORDER + 1):
                        if i - n + 1 >= 0 and (n > 1 or i > 0):
                            self.counts[tuple(s[i - n + 1:i + 1])] += 1
        self.total, self.kinds = collections.Counter(), collections.Counter()
        for gram, n in self.counts.items():
            self.total[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1
        self.known = sum(10 ** self.spelt(s) for s in self.words)
        self.runs = collections.Counter()
        for text in texts:
            run = [None, *map(tuple, spelled(text))]
            self.runs.update(tuple(run[i:i + n]) for n in (1, 2, 3) for i in range(len(run) - n + 1))

    def probability(self, gram):
        if len(gram) == 1:
            ends = self.counts[(1,)]
            return (self.counts[gram] - (ends if gram == (1,) else 0) + 1) / (self.total[()] - ends + 258)
        context = gram[:-1]
        lower = self.probability(gram[1:])
        if not self.total[context]:
            return lower
        return (self.counts[gram] + self.kinds[context] * lower) / (self.total[context] + self.kinds[context])

    def spelt(self, s):
        return sum(math.log10(self.probability(tuple(s[max(0, i - ORDER + 1):i + 1]))) for i in range(1, len(s)))

    def score(self, text):
        """With all unknown words taken for one, and with their spellings."""
        total = own = 0.0
        run = [None, *map(tuple, spelled(text))]
        for i, s in enumerate(run[1:], start=1):
            spelt, unknown = self.spelt(s), math.log10(1 - self.known)
            kept = max(self.words[s] - 0.5, 0)
            shared = math.log10(0.5 * len(self.words)) + (spelt if kept else unknown)
            chance = (kept + 10 ** shared) / self.words.total()
            for n, prior in ((1, PAIR_PRIOR), (2, TRIPLE_PRIOR)):
                if i >= n:
                    before = tuple(run[i - n:i])
                    chance = (self.runs[(*before, s)] + prior * chance) / (self.runs[before] + prior)
            total += math.log10(chance)
            own += 0 if kept else spelt - unknown
        return total, total + own


def test_scores(spark):
    rows = made_up(400)
    odd = [(1000, None, 1, 0.5), (1001, "", 1, 0.5), (1002, "zz\x00 ☺☺☺☺ q", 1, 0.5), (None, "the the", 1, 0.5), rows[7], rows[7], (1003, "x" * 70_000, 1, 0.5)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    learn = F.col("doc_id") % 7 != 2
    got = score_texts(df, learn).collect()
    learned = [t for i, t, *_ in rows + odd if i is None or i % 7 != 2]
    counts = collections.Counter(w for t in learned for w in (t or "").encode().lower().split())
    counts[None] = len(learned)
    n, v = sum(counts.values()), len(counts)
    model, texts = PlainModel(learned), {i: t for i, t, *_ in rows + odd}
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows + odd)
    for r in got:
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        symbols = sum(len(s) - 1 for s in spelled(texts[r.doc_id]))
        exact, spelt = model.score(texts[r.doc_id])
        assert r.score == pytest.approx(exact, abs=1e-4 + symbols * ORDER / ngram_trie.STEP)
        assert r.spelt_score == pytest.approx(spelt, abs=1e-2 + symbols * ORDER / ngram_trie.STEP)


@pytest.mark.parametrize("kept", [0, 3, 500_000])
def test_words_of_earlier_chunks_are_not_scored_again(monkeypatch, kept):
    monkeypatch.setattr(text_likelihood, "KEPT_SPELLINGS", kept)
    scored = []
    monkeypatch.setattr(text_likelihood, "spelling_scores", lambda model, words, which: scored.extend(
        words.word(i) for i in which.tolist()) or np.array([len(words.word(i)) for i in which.tolist()], float))
    spellings = text_likelihood.Spellings(None)
    for text in ("a bb ccc dddd", "bb eeeee a", "", "ffffff eeeee ccc bb"):
        for _, _, words in word_chunks(pa.array([text]), 1 << 22):
            hashes, at = np.unique(words.hashes(), return_index=True)
            assert spellings.of(words, hashes, at).tolist() == [len(words.word(i)) for i in at.tolist()]
    assert kept < 500_000 or sorted(scored) == [b"a", b"bb", b"ccc", b"dddd", b"eeeee", b"ffffff"]


def test_order_of_words_counts(spark):
    rows = [(i, f"n{i} the cat sat on a mat", 1, 0.5) for i in range(50)]
    rows += [(100, "the cat sat on a mat", 1, 0.5), (101, "mat a on sat cat the", 1, 0.5)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 0.5


def test_rare_words_count_between_others(spark, monkeypatch):
    """Scores do not depend on how many words' counts every task knows."""
    df = spark.createDataFrame(made_up(300), SCHEMA)
    scores = lambda: {r.doc_id: r.score for r in score_texts(df, F.col("doc_id") % 5 != 2).collect()}
    whole = scores()
    monkeypatch.setattr(text_likelihood, "MOST_WORDS", 20)
    few = scores()
    assert len(few) == 300 and all(few[i] == pytest.approx(whole[i], rel=1e-9) for i in whole)


def test_better_than_word_frequencies_on_held_out_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    held = got.filter(F.crc32(F.col("doc_id").cast("string")) % 7 == 2).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    got = score_texts(spark.createDataFrame([(1, "a b", 1, 0.5)], SCHEMA), F.lit(False)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens, got.base_score) == (3, 0, 0, 0.0)
    assert got.score == 0 > got.spelt_score


def test_trie_finds_exactly_its_ngrams():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 258, 4000) << 9 | rng.integers(0, 258, 4000))
    triples = np.unique(rng.choice(pairs, 6000) << 9 | rng.integers(0, 258, 6000))
    triples = triples[np.isin(triples & (1 << 18) - 1, pairs)]
    levels = [(np.zeros(0, np.uint64), np.zeros(0))] + [(x.astype(np.uint64), np.ones(len(x))) for x in (pairs, triples)]
    trie = ngram_trie.Trie(ngram_trie.build(levels))
    everything = np.arange(258 * 258)
    found = trie.child(2, everything // 258, everything % 258)
    wanted = np.isin(everything // 258 << 9 | everything % 258, pairs)
    assert (found >= 0).tolist() == wanted.tolist() and found[wanted].tolist() == list(range(len(pairs)))
    parents = np.searchsorted(pairs, triples >> 9)
    assert trie.child(3, parents, triples & 511).tolist() == list(range(len(triples)))
