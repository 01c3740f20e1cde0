"""Vector links and nearest neighbours against all pairs, on random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from votelens.llm.vector_links import near_duplicates, table_bits
from votelens.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, key string, node int"


def made_up_vectors(n=600, dim=24, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, dim))
    for i in range(0, n // 2, 2):
        base[i + 1] = base[i] + rng.normal(size=dim) * rng.choice([0.0, 0.1, 0.25, 0.4])
    base[:60] = base[0] + rng.normal(size=(60, dim)) * 0.15
    base = base.astype(np.float32)
    return base, (np.arange(n) // 2) % 3


def odd_rows(dim=24):
    bad = [None, [0.0] * dim, [float("nan")] + [1.0] * (dim - 1), [None] + [1.0] * (dim - 1), [float("inf")] * dim, [], [1.0]]
    return [(10_000 + i, v, 1, "k", 1) for i, v in enumerate(bad)]


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("votelens.llm.vector_links.BLOCK_ROWS", 16)
    base, labels = made_up_vectors()
    rows = [(i, v.tolist(), int(g), "k", 1) for i, (v, g) in enumerate(zip(base, labels))]
    rows += [*odd_rows(), (20_000, base[0].tolist(), None, "k", 1), rows[5], rows[5]]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows) - 2
    unit = base.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    counted = sum(got[i].n_links for i in range(len(base)))
    assert 0.95 * links.sum() <= counted <= links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in range(len(base)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 10_000)


@pytest.mark.parametrize("rows", [2_000, 100_000, 3_000_000, 30_000_000])
def test_pairs_meet_however_large_their_label(rows):
    rng = np.random.default_rng(5)
    one, other = rng.normal(size=(2, 10_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    same = (one >= 0) == (0.93 * one + np.sqrt(1 - 0.93 ** 2) * other >= 0)
    met = np.zeros(len(same), bool)
    for table in table_bits(64, rows, 0.93):
        met |= same[:, table].all(axis=1)
    assert met.mean() >= 0.97


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    got = near_duplicates(spark.createDataFrame(odd_rows(), SCHEMA)).collect()
    assert len(got) == 7 and all(r.kept and r.n_links == 0 for r in got)


@pytest.mark.parametrize("count, slice_rows", [(10, 4096), (3, 50)])
def test_nearest_neighbours(spark, monkeypatch, count, slice_rows):
    monkeypatch.setattr("votelens.llm.vector_search.SLICE_ROWS", slice_rows)
    base, _ = made_up_vectors(1500)
    rows = [(i, v.tolist(), 1, "k", 1) for i, v in enumerate(base)] + [*odd_rows(), (10_100, base[7].tolist(), None, "k", 1)]
    df = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = nearest(df, F.col("vec_id") % 100 == 0, count).collect()
    ids, exact = np.append(np.arange(len(base)), 10_100), np.vstack([base, base[7]]).astype(np.float64)
    hits = 0
    for q in [*range(0, 1500, 100), 10_100]:
        far = np.sqrt(((exact - exact[ids == q]) ** 2).sum(axis=1))
        best = [int(ids[i]) for i in np.lexsort((ids, far)) if ids[i] != q][:count]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, count + 1))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        assert all(r.score == pytest.approx(far[ids == r.vec_id][0], abs=1e-12) for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * count * 16


def test_nearest_of_few(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(i, [float(i + 1), 1.0], 1, "k", 1) for i in range(4)] + odd_rows()
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 2.0), (3, 3.0)]
