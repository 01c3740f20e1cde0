"""Toxicity scores of texts whose insults may be disguised.

A disguised word is read as the output of a noisy channel: letters may have been
replaced by look-alikes, drawn out, or spaced apart.  All readings of its characters
form a lattice, and the Viterbi path through it under a character language model is
the restored word.  Words without such signs have one reading and are taken as they
are.  A logistic model then scores the terms of the restored text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votelens.llm.text_arrays import Words, mix, word_chunks

TERMS = 2000  # terms that the score may use
EVIDENCE = 9.0  # log likelihood ratio that a term needs
LONGEST = 40  # characters of a word that can be a disguised insult
KNOWN = 200_000  # restored words a task remembers; a bound on space, results do not depend on it

# What a sign may stand for in place of a letter.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SIGN_COST, REPEAT_COST = -1.0, -0.5  # log10 weights of a look-alike and of a dropped repetition

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOK_ALIKES]] = True
_EDGE = np.zeros(256, bool)  # signs around a word that are no part of it
_EDGE[33:48] = _EDGE[58:65] = _EDGE[91:97] = _EDGE[123:127] = True


def train_letters(counts: np.ndarray) -> np.ndarray:
    """log10 P(letter | two before) from trigram counts over a-z and a word edge, smoothed with shorter contexts."""
    pairs, singles = counts.sum(axis=0), counts.sum(axis=(0, 1))
    one = (singles + 1) / (singles.sum() + 27)
    two = (pairs + 5 * one) / (pairs.sum(axis=1, keepdims=True) + 5)
    return np.log10((counts + 5 * two[None]) / (counts.sum(axis=2, keepdims=True) + 5))


def restore(word: str, letters: list) -> str:
    """The most likely plain word behind a disguised one."""
    # state: the last two letters (26: word edge) -> (score, text so far, last character as written)
    states = {(26, 26): (0.0, "")}
    for at, sign in enumerate(word):
        repeated = at > 0 and word[at - 1] == sign
        readings = [(ord(c) - 97, SIGN_COST) for c in LOOK_ALIKES.get(sign, "")]
        if "a" <= sign <= "z":
            readings = [(ord(sign) - 97, 0.0)]
        reached: dict = {}
        for (a, b), (score, text) in states.items():
            options = [((b, c), score + cost + letters[a][b][c], text + chr(97 + c)) for c, cost in readings]
            if repeated or not readings:
                options.append(((a, b), score + REPEAT_COST, text))
            for state, total, new in options:
                if state not in reached or total > reached[state][0]:
                    reached[state] = (total, new)
        states = reached
    return max((score + letters[a][b][26], text) for (a, b), (score, text) in states.items())[1]


def word_cores(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the words without the signs around them."""
    starts, ends = words.starts.copy(), words.ends.copy()
    active = np.arange(len(starts))
    while len(active):
        active = active[(starts[active] < ends[active])]
        active = active[_EDGE[words.data[starts[active]]]]
        starts[active] += 1
    active = np.arange(len(starts))
    while len(active):
        active = active[(starts[active] < ends[active])]
        active = active[_EDGE[words.data[ends[active] - 1]]]
        ends[active] -= 1
    return starts, ends


def disguised(words: Words, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, str]]:
    """``(word number, characters)`` of words with look-alikes or drawn-out letters, and of runs of single letters."""
    data = words.data
    letter, sign = _LETTER[data], _SIGN[data]
    drawn = np.zeros(len(data), bool)
    drawn[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    total = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    within = lambda sums, a, b: sums[b] - sums[a]
    letters, size = total(letter), ends - starts
    inner = within(total(sign), starts, ends) > 0
    long_run = (size >= 3) & (within(total(drawn), np.minimum(starts + 2, ends), ends) > 0)
    some = within(letters, starts, ends)
    # signs at the edge may be letters too ("$tupid"), so such words are read with them
    edge = (within(total(sign), words.starts, words.ends) > 0) & (words.ends - words.starts - size <= 2)
    odd = (some >= 2) & (size <= LONGEST) & (inner | long_run | (edge & (size < words.ends - words.starts)))
    found = []
    for i in np.flatnonzero(odd).tolist():
        whole = words.data[words.starts[i]: words.ends[i]] if edge[i] else words.data[starts[i]: ends[i]]
        found.append((i, whole.tobytes().decode("utf-8", "ignore")))
    single = (size == 1) & (some == 1)
    single[size == 1] &= data[starts[size == 1]] < 128
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    row = np.searchsorted(words.bounds, np.arange(len(starts)), side="right")
    for first, last in edges.reshape(-1, 2).tolist():
        cuts = [first, *(i for i in range(first + 1, last) if row[i] != row[i - 1]), last]
        for a, b in zip(cuts, cuts[1:]):
            if 4 <= b - a <= LONGEST:
                found.append((a, data[starts[a:b]].tobytes().decode()))
    return found


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of some data."""
    part = Words.__new__(Words)
    part.data, part.starts, part.ends = data, starts, ends
    return part.hashes()


class Terms:
    """Finds the terms of restored texts: whole words, and their first four, five and six bytes."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters.tolist()
        self.known: dict[str, str] = {}

    def restored(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) >= KNOWN:
                self.known.clear()
            plain = all("a" <= c <= "z" or c in LOOK_ALIKES or ord(c) < 128 for c in word)
            self.known[word] = restore(word, self.letters) if plain else word
        return self.known[word]

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and hashes of the terms of all rows."""
        starts, ends = word_cores(words)
        row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        found = disguised(words, starts, ends)
        plain = [self.restored(w).encode() for _, w in found]
        data = np.concatenate([words.data, np.frombuffer(b"".join(plain), np.uint8)])
        sizes = np.array([len(p) for p in plain], np.int64)
        more = len(words.data) + np.cumsum(sizes) - sizes
        starts, ends = np.concatenate([starts, more]), np.concatenate([ends, more + sizes])
        row = np.concatenate([row, row[[i for i, _ in found]] if found else row[:0]])
        rows, terms = [row], [hash_ranges(data, starts, ends)]
        for n in (4, 5, 6):
            long = ends - starts > n
            rows.append(row[long])
            terms.append(mix(hash_ranges(data, starts[long], starts[long] + n) + np.uint64(n)))
        return np.concatenate(rows), np.concatenate(terms).astype(np.int64)


@dataclass
class ToxicityModel:
    letters: np.ndarray
    terms: np.ndarray  # sorted term hashes
    weights: np.ndarray
    base: float


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27 ** 3, np.int64)
    for batch in batches:
        for _, _, words in word_chunks(batch.column("text")):
            code = np.where((words.data >= 97) & (words.data < 123), words.data.astype(np.int64) - 97, 26)
            code = np.concatenate([[26, 26], code, [26]])
            # after an edge the context is edge, edge, as at the start of a word
            before = np.where(code[1:-1] == 26, 26, code[:-2])
            counts += np.bincount((before * 27 + code[1:-1]) * 27 + code[2:], minlength=27 ** 3)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["trigram", "n"])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on all rows of ``(text, toxic)`` whose ``toxic`` is 0 or 1.

    They are read several times, so they should be stored.
    """
    labelled = labelled.filter("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = np.zeros(27 ** 3)
    for r in labelled.select("text").mapInArrow(_letter_counts, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    letters = train_letters(counts.reshape(27, 27, 27))
    if len(sizes) < 2:
        return ToxicityModel(letters, np.zeros(0, np.int64), np.zeros(0), -4.0 if 1 not in sizes else 4.0)

    def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many toxic and how many other documents each term occurs."""
        finder = Terms(letters)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, _, words in word_chunks(batch.column("text")):
                row, term = finder.of(words)
                order = np.lexsort((row, term))
                row, term = row[order], term[order]
                fresh = np.ones(len(row), bool)
                fresh[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
                names, at = np.unique(term[fresh], return_inverse=True)
                bad = np.bincount(at, weights=toxic[first + row[fresh]], minlength=len(names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(bad.astype(np.int64)), pa.array(np.bincount(at, minlength=len(names)))],
                    ["term", "bad", "n"])

    n_bad, n_all = max(1, sizes.get(1, 0)), max(2, sum(sizes.values()))
    rate = n_bad / n_all
    found = labelled.mapInArrow(term_counts, "term long, bad long, n long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    # A term must point to toxic documents by itself, and more clearly than any of very many terms would by chance.
    precision = F.col("bad") / F.col("n")
    other = F.col("n") - F.col("bad")
    evidence = F.col("bad") * F.ln(precision / rate) + F.when(other > 0, other * F.ln((1 - precision) / (1 - rate))).otherwise(0)
    chosen = (found.filter(precision >= (1 + rate) / 2).withColumn("evidence", evidence).filter(F.col("evidence") >= EVIDENCE)
              .orderBy(F.desc("evidence"), "term").limit(TERMS).collect())
    terms = np.sort(np.array([r["term"] for r in chosen], np.int64))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Terms(letters)
        for batch in batches:
            for first, last, words in word_chunks(batch.column("text")):
                row, at = match(*finder.of(words), terms)
                ends = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, last - first),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(at))], ["toxic", "terms"])

    rows = labelled.mapInArrow(present, "toxic int, terms array<long>").groupBy("toxic", "terms").count().collect()
    rows.sort(key=lambda r: (r["toxic"], r["terms"]))
    weights, base = logistic([r["terms"] for r in rows], np.array([r["toxic"] for r in rows], float),
                             np.array([r["count"] for r in rows], float), len(terms))
    return ToxicityModel(letters, terms, weights, base)


def match(row: np.ndarray, term: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, number of the term) pairs of the known terms, in order."""
    if not len(terms):
        return row[:0], row[:0]
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    hit = terms[at] == term
    pairs = np.unique(row[hit] * len(terms) + at[hit])
    return pairs // len(terms), pairs % len(terms)


def logistic(features: list, target: np.ndarray, count: np.ndarray, size: int, rounds: int = 1500) -> tuple[np.ndarray, float]:
    """Non-negative weights of terms and a constant, by accelerated gradient steps with a quadratic penalty."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.array([t for f in features for t in f], np.int64)
    share = count / count.sum()
    weights = ahead = np.zeros(size + 1)
    weights[-1] = ahead[-1] = math.log(max(1e-3, share @ target) / max(1e-3, 1 - share @ target))
    longest = max((len(f) for f in features), default=0) + 1
    step = 4.0 / longest
    for turn in range(1, rounds + 1):
        score = ahead[-1] + np.bincount(row, weights=ahead[column], minlength=len(features))
        error = share * (1 / (1 + np.exp(-score)) - target)
        slope = np.append(np.bincount(column, weights=error[row], minlength=size), error.sum()) + 1e-5 * np.append(ahead[:-1], 0)
        new = ahead - step * slope
        new[:-1] = np.maximum(new[:-1], 0)
        ahead, weights = new + (turn - 1) / (turn + 2) * (new - weights), new
    return weights[:-1], float(weights[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row.

    The whole text counts.  A null, empty or blank text has no terms and gets the base
    score.  Repeated rows are returned as often as they occur; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Terms(model.letters)
        for batch in batches:
            for first, last, words in word_chunks(batch.column("text")):
                row, at = match(*finder.of(words), model.terms)
                score = model.base + np.bincount(row, weights=model.weights[at], minlength=last - first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first),
                                                  pa.array(1 / (1 + np.exp(-score)))], ["doc_id", "score"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")
