"""Uniform shards and source mixes: exact sizes, targets and repeatable results."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from votelens.llm import queries
from votelens.llm.source_mix import letter_share, mix_sources, word_count
from votelens.llm.uniform_shards import communication_matrix, shuffle_into_shards

SCHEMA = "doc_id long, source string, text string, size long, shard int, part int"


def test_matrix_has_exact_margins_and_expected_law():
    matrix = communication_matrix([7, 0, 13, 100, 3], 4, seed=2)
    assert matrix.sum(axis=1).tolist() == [7, 0, 13, 100, 3]
    assert matrix.sum(axis=0).tolist() == [31, 31, 31, 30]
    draws = np.array([communication_matrix([5, 15], 2, seed)[0, 0] for seed in range(2000)])
    assert abs(draws.mean() - 2.5) < 0.1 and abs(draws.var() - 5 * 0.25 * 15 / 19) < 0.1


def test_shards(spark, monkeypatch):
    monkeypatch.setattr("votelens.llm.uniform_shards.BLOCK_ROWS", 50)
    rows = [(i, "a", "t", i, 1, 2) for i in range(1003)] + [(None, None, None, None, None, None)] * 4 + [(3, "a", "t", 3, 1, 2)] * 3
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = shuffle_into_shards(df, 8).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [126] * 6 + [127] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert collections.Counter(tuple(r.row) for r in got) == collections.Counter(rows)
    again = shuffle_into_shards(df.repartition(3), 8).collect()
    assert collections.Counter(map(repr, got)) == collections.Counter(map(repr, again))
    firsts = [r.row.doc_id for r in got if r.shard == 0 and r.row.doc_id is not None]
    assert abs(np.mean(firsts) - 501) < 120


def test_whole_documents_are_dealt(spark, small_dir, monkeypatch):
    dealt = []
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda *given: dealt.append(shuffle_into_shards(*given)) or dealt[0])
    got = queries.sharded_documents(spark, small_dir)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert dealt[0].schema["row"].dataType.names == documents.columns
    digest = documents.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))))
    assert sorted(map(repr, map(tuple, got.select("doc_id", "text_crc32").collect()))) == sorted(map(repr, map(tuple, digest.collect())))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shuffle_into_shards(empty, 3).collect() == []
    assert mix_sources(empty, F.col("size"), F.lit(1.0)).collect() == []


def expected_targets(sizes, weights, share, most):
    """Cap and share the excess again until no target is too high."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1e-9, sum(weight[s] for s in free))
        high = [s for s in free if level * weight[s] > most * sizes[s]]
        if not high:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in high}


@pytest.mark.parametrize("part_rows", [30, 1000])
def test_mix(spark, monkeypatch, part_rows):
    monkeypatch.setattr("votelens.llm.source_mix.PART_ROWS", part_rows)
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None, "c"]), "t", rng.randrange(40), 1, 2) for i in range(3000)]
    rows += [(9000, "tiny", "t", 5, 1, 2), (9001, "zero", "t", 0, 1, 2), rows[0], rows[0]]
    df = spark.createDataFrame(rows, SCHEMA)
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.2)
    got = mix_sources(df, F.col("size"), good).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * r.copies
        targets[r.row.source] = r.target
        assert 0 <= r.copies <= 2
    expected = expected_targets(sizes, (3, 1, 2), 1.5, 2.0)
    for source, target in targets.items():
        assert target == pytest.approx(expected[source])
        assert abs(taken[source] - target) <= 20
    part = [r for r in got if r.row.source == "a"]
    even = sum(r.copies for r in part if r.row.doc_id % 2 == 0)
    assert even > sum(r.copies for r in part) * 0.52
    again = mix_sources(df.repartition(7), F.col("size"), good).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_measures(spark):
    texts = [(None,), ("",), (" a\x0bb c \n",), ("ab1!",)]
    got = spark.createDataFrame(texts, "text string").select(word_count("text"), letter_share("text")).collect()
    assert [tuple(r) for r in got] == [(0, 0.0), (0, 0.0), (2, 7 / 8), (1, 0.5)]
