"""Ranked search against scores worked out text by text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from votelens.llm import lexical_search
from votelens.llm.lexical_search import index_texts, pack, search_texts, unpack

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def all_scores(docs, items, count):
    counts = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    texts, total = sum(n > 0 for _, _, n in counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    for item, text in items:
        found = []
        for i, c, n in counts:
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * texts // total)))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(found)[:count], 1):
            yield item, rank, None if i == math.inf else i, -score


@pytest.mark.parametrize("shards", [1, 9])
def test_equals_scores_of_all_texts(spark, monkeypatch, shards):
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    rng = random.Random(6)
    words = ["the", "The", "of", "né", "漢字", "x1", "..", "-", "a_b", "\x85q"] + [f"w{int(rng.paretovariate(0.6))}" for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words[:20] if rng.random() < 0.5 else words) for _ in range(n))
    docs = [(i, text(int(rng.paretovariate(0.8)) % 3000)) for i in range(500)]
    docs += [(7, docs[7][1]), (None, docs[9][1]), (None, None), (900, None), (901, ""), (902, "?!"), (903, "the " * 5000)]
    items = [(i, text(rng.randrange(1, 30))) for i in range(20)] + [(20, None), (21, "zzz"), (None, "w1 né"), (-1, "the w2")]
    documents = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, terms int").repartition(shards)
    index = index_texts(documents)
    got = search_texts(index, spark.createDataFrame(items, "item_id long, text string"), count=10).collect()
    key = lambda row: (row[0] is None, row[0], row[1])
    assert sorted(map(tuple, got), key=key) == sorted(all_scores(docs, items, 10), key=key)
    assert index.count() == shards


def test_packed_numbers_and_empty_tables(spark):
    numbers = np.array([0, 1, 127, 128, 300, 1 << 14, 1 << 21, 1 << 28, (1 << 35) - 1])
    assert unpack(pack(numbers)[0]).tolist() == numbers.tolist() and len(unpack(pack(numbers[:0])[0])) == 0
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a word")], "doc_id long, item_id long, text string")
    assert search_texts(index_texts(none), one).collect() == [] == search_texts(index_texts(one), none).collect()
