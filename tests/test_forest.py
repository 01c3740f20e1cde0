"""Forests on small made-up rows."""

import numpy as np
import pytest

from votelens.models import forest


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3)).round(1)
    data = [(i, *map(float, v), int(v[0] + v[1] > 0.8)) for i, v in enumerate(x)]
    return spark.createDataFrame(data, "id long, a double, b double, noise double, y int")


def grow(x, y, counts, mtry=2):
    codes = np.column_stack([np.unique(c, return_inverse=True)[1] for c in x.T])
    return forest.grow_trees(x, codes, y, np.atleast_2d(counts), mtry, np.random.default_rng(1))


def test_a_tree_separates_all_rows_of_its_bag():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 9, (300, 4)).astype(float), rng.integers(0, 2, 300).astype(float)
    _, first = np.unique(x, axis=0, return_index=True)
    x, y = x[first], y[first]
    counts = rng.integers(0, 3, len(y))
    tree = grow(x, y, counts)
    assert (forest.share_of_votes(x, [(1, *tree[:4])]) == y)[counts > 0].all()


def test_trees_grown_together_each_separate_their_own_bag():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(80, 3)), rng.integers(0, 2, 80).astype(float)
    bags = rng.integers(0, 2, (5, 80))
    which, threshold, left, vote, _ = grow(x, y, bags)
    for root, bag in enumerate(bags):
        node = np.full(80, root)
        while left[node].any():
            down = left[node] + (x[np.arange(80), which[node]] > threshold[node])
            node = np.where(left[node] > 0, down, node)
        assert (vote[node] == y)[bag > 0].all()


def test_with_all_inputs_the_first_split_is_the_best_one():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(60, 3)), rng.integers(0, 2, 60).astype(float)
    which, threshold, left, _, _ = grow(x, y, np.ones(60, int), mtry=3)
    gini = lambda part: len(part) * 2 * part.mean() * (1 - part.mean()) if len(part) else 0.0
    cost = lambda f, t: gini(y[x[:, f] <= t]) + gini(y[x[:, f] > t])
    assert left[0] == 1
    assert cost(which[0], threshold[0]) == pytest.approx(min(cost(f, t) for f in range(3) for t in x[:, f]))


def test_rows_that_agree_in_every_input_stay_together():
    which, _, left, vote, _ = grow(np.ones((5, 2)), np.array([1.0, 1, 1, 0, 0]), np.ones(5, int))
    assert len(which) == 1 and left[0] == 0 and vote[0]


def test_balanced_bags_draw_each_class_alike():
    y = np.array([1.0] * 90 + [0.0] * 10)
    bag = forest.draw_bag(y, True, np.random.default_rng(1))
    assert bag[:90].sum() == bag[90:].sum() == 10
    assert forest.draw_bag(y, False, np.random.default_rng(1)).sum() == 100


def test_scores_are_vote_shares_and_do_not_depend_on_partitions(spark, rows, tmp_path):
    model = forest.fit_forest(rows, ["a", "b", "noise"], "y", trees=20, mtry=2, key="id")
    again = forest.fit_forest(rows.repartition(5), ["a", "b", "noise"], "y", trees=20, mtry=2, key="id")
    assert model.trees.equals(again.trees)
    scored = forest.score(model, rows, ["id", "y"]).collect()
    assert all(round(r["prob"] * 20, 9).is_integer() for r in scored)
    assert np.mean([r["pred"] == r["y"] for r in scored]) > 0.97
    shares = dict(forest.importances(model))
    assert sum(shares.values()) == pytest.approx(1) and shares["noise"] < min(shares["a"], shares["b"])
    model.save(spark, str(tmp_path / "forest"))
    loaded = forest.Forest.load(spark, str(tmp_path / "forest"), model.features)
    assert sorted(forest.score(loaded, rows, ["id", "y"]).collect()) == sorted(scored)


def test_a_null_input_is_scored(spark, rows):
    model = forest.fit_forest(rows, ["a", "b"], "y", trees=5, mtry=1, key="id")
    odd = spark.createDataFrame([(1, None, 0.0)], "id long, a double, b double")
    assert 0 <= forest.score(model, odd, ["id"]).first()["prob"] <= 1


def test_shuffling_moves_every_value_of_one_input_only(rows):
    numbered = rows.selectExpr("id", "double(id) a", "double(id) b")
    moved = forest.permutation_rows(numbered, ["a", "b"], ["id"]).collect()
    assert len(moved) == 400
    for name, other in (("a", "b"), ("b", "a")):
        part = [r for r in moved if r["_feature"] == name]
        assert sorted(r[name] for r in part) == [float(i) for i in range(200)]
        assert all(r[name] != r["id"] and r[other] == r["id"] for r in part)


def test_trees_are_the_same_however_many_are_searched_together(monkeypatch):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 5, 300), rng.normal(size=300)]).astype(float)
    y = (x[:, 0] + x[:, 1] + rng.normal(size=300) > 2).astype(float)
    codes = np.column_stack([np.unique(column, return_inverse=True)[1] for column in x.T])
    grown = []
    for rows in (1, 400, 1 << 15):
        monkeypatch.setattr(forest, "CACHED_ROWS", rows)
        rng = np.random.default_rng(5)
        bags = np.array([forest.draw_bag(y, False, rng) for _ in range(6)])
        grown.append(forest.grow_trees(x, codes, y, bags, 2, rng))
    for other in grown[1:]:
        assert all(np.array_equal(a, b) for a, b in zip(grown[0], other))
