"""Restored words, and held-out accuracy on made-up texts with disguised insults invented for the test."""

import random

import numpy as np
import pytest

from votelens.llm import toxicity

INSULTS = ["zorkel", "blimpf", "dratnik", "quaggit"]
SYLLABLES = "the ing on er at re tion es en ha is".split()


def made_up(n, seed=1):
    rng = random.Random(seed)
    swap = {"o": "0", "i": "1", "e": "3", "a": "@"}
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60))]
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * 2):
            word, kind = rng.choice(INSULTS), rng.random()
            if i % 4 == 0 and kind < 0.4:
                word = "".join(swap.get(c, c) for c in word)
            elif i % 4 == 0 and kind < 0.7:
                word = "".join(c * rng.choice([1, 4]) for c in word)
            elif i % 4 == 0:
                word = " ".join(word)
            words.insert(rng.randrange(len(words)), word + rng.choice(["", ",", "!!"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1500)
    odd = [(5000, None, None), (5001, "", 0), (5002, "é1 " * 50_000 + "z0rkel", None), (5003, "$ 1 ! a b c d", 1), (None, " \n", None), rows[0]]
    df = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, toxic int, score double")
    model = toxicity.fit(df.filter("doc_id % 4 <> 0"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(df, model).collect()}
    held = [(got[i], y) for i, _, y in rows if i % 4 == 0]
    assert np.mean([(s >= 0.3) == y for s, y in held]) >= 0.95
    assert all(0 <= s <= 1 for s in got.values())
    assert got[5000] == got[5001] == got[None] < 0.3 < got[5002]


def test_every_labelled_row_counts(spark):
    """An insult, made up for the test, that 12 of 20,000 toxic texts hold is learned."""
    rows = spark.range(60_000).selectExpr(
        "id as doc_id", "int(id % 3 = 0) as toxic", "concat('text ', if(id % 5001 = 0 and id % 3 = 0, 'dratnik', 'again')) as text")
    assert rows.filter("text like '%dratnik'").count() == 12
    model = toxicity.fit(rows)
    asked = spark.createDataFrame([(1, "a dratnik"), (2, "a text")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
    assert got[1] > 0.8 > 0.4 > got[2]


def test_restore():
    counts = np.zeros((27, 27, 27))
    for word in INSULTS * 50 + SYLLABLES * 50:
        code = [26, 26, *(ord(c) - 97 for c in word), 26]
        for a, b, c in zip(code, code[1:], code[2:]):
            counts[a, b, c] += 1
    letters = toxicity.train_letters(counts).tolist()
    for written in ("zorkel", "z0rk3l", "zzzorkeeel", "z.o.r.k.e.l", "zørkel".replace("ø", "0")):
        assert toxicity.restore(written, letters) == "zorkel"
    assert toxicity.restore("bl!mpf", letters) == "blimpf"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.fit(empty)
    assert toxicity.score_toxicity(empty, model).collect() == []
    one = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(one, model).first().score == pytest.approx(0.018, abs=0.001)
