"""Held-out accuracy on made-up languages, and defined results for odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from votelens.llm.language_codes import codewords, identify

PARTS = {"aa": "the ing on er at", "bb": "ung sch ein der ich", "cc": "ción os que ñ ar", "dd": "eau ent é ou les", "ee": "ij een oo van de",
         "ff": "ка от не сло ли", "gg": "ak yor lar ı den"}
SCHEMA = "doc_id long, text string, lang string, score int, row string"


def made_up(languages, n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(languages)
        words = ["".join(rng.choice(PARTS[lang].split()) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(4, 80))]
        rows.append((i, " ".join(words), lang, 1, "r"))
    return rows


def test_codewords_are_apart():
    for count in (2, 4, 7, 40):
        codes = codewords(count)
        apart = (codes.shape[1] - codes @ codes.T) / 2
        assert apart[~np.eye(count, dtype=bool)].min() >= (2 ** (count - 2) if count < 6 else 3)


def test_held_out_accuracy_and_odd_texts(spark):
    for languages in (["aa", "bb", "cc", "dd"], list(PARTS)):
        rows = made_up(languages, 700)
        odd = [(1000, None, "aa", 1, "r"), (1001, "", None, 1, "r"), (1002, "123 -- ☺", "bb", 1, "r"), (1003, "eau ent " * 50_000, None, 1, "r"), rows[0]]
        df = spark.createDataFrame(rows + odd, SCHEMA)
        got = identify(df, F.col("doc_id") % 5 != 0).collect()
        assert len(got) == len(rows) + 5
        held = [r for r in got if r.row.doc_id % 5 == 0 and r.row.doc_id < 1000]
        assert sum(r.lang_pred == r.row.lang for r in held) >= 0.98 * len(held)
        by_id = {r.row.doc_id: r for r in got}
        assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "dd"]
        assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    assert identify(spark.createDataFrame([], SCHEMA)).collect() == []
    got = identify(spark.createDataFrame([(1, "abc", None, 1, "r")], SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]
    got = identify(spark.createDataFrame([(1, "abc", "aa", 1, "r")], SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("aa", 1.0)]
