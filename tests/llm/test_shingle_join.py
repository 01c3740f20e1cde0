"""The shingle join against a comparison of all pairs, on texts made up for the test."""

import random

import numpy as np
import pytest

from votelens.llm.shingle_join import jaccard_groups, shared_shingles


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width
                    else {tuple(words)} if words else set())
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                parent[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return sorted((rows[i][0], len(sets[i]), lowest[find(i)]) for i in range(len(rows)))


def made_up_texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 4, 11, 12, 20, 30, 60, 200]))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(5)):
            text = list(text)
            for _ in range(rng.randrange(1, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    texts += [None, "", " \t\n", "One two THREE", "one  two\tthree", "É two three", "é two three", "x" * 100_000, texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("width, percent, block", [(3, 90, 2048), (5, 80, 7)])
def test_equals_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr("votelens.llm.shingle_join.BLOCK_ROWS", block)
    rows = made_up_texts(width)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, keys string")
    got = sorted(tuple(r) for r in jaccard_groups(docs, width, percent).collect())
    assert got == brute_force(rows, width, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert jaccard_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(3, "a b c d e f g"), (3, "a b c d e f g"), (1, "a b c d e f g"), (None, None)]
    got = jaccard_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (1, 3, 1), (3, 3, 1), (3, 3, 1)]


@pytest.mark.parametrize("piece", [1 << 20, 50, 7])
def test_shingles_that_several_sets_hold(piece):
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64 - 1, 3000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in rng.integers(1, 60, 60)]
    held = np.bincount(np.searchsorted(np.sort(pool), np.concatenate(sets)), minlength=len(pool))
    for found, whole in zip(shared_shingles(sets, piece), sets):
        assert found.tolist() == whole[held[np.searchsorted(np.sort(pool), whole)] > 1].tolist()
