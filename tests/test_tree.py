"""Trees of which MLlib grows the first levels only, against trees that it grows as a whole."""

import numpy as np
import pytest

from votelens.models import tree

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 60, (3000, 3)).astype(float)
    label = (x[:, 0] * 0.5 + x[:, 1] + rng.normal(0, 15, 3000) > 45).astype(int)
    return spark.createDataFrame([(*r, y) for r, y in zip(x.tolist(), label.tolist())], "a double, b double, c double, won int").checkpoint()


def test_small_nodes_are_grown_inside_tasks(rows, monkeypatch):
    asked = []

    class Seen(tree.DecisionTreeClassifier):
        def fit(self, data):
            asked.append(self.getMaxDepth())
            return super().fit(data)

    whole = tree.fit_tree(rows, INPUTS, "won", levels=30)
    monkeypatch.setattr(tree, "DecisionTreeClassifier", Seen)
    assert tree.fit_tree(rows, INPUTS, "won").nodes.equals(whole.nodes) and asked == [tree.LEVELS]
    assert whole.nodes["depth"].max() > tree.LEVELS
    assert tree.fit_tree(rows, INPUTS, "won", levels=1).nodes.equals(whole.nodes)


def test_large_nodes_get_more_levels_first(rows):
    whole = tree.fit_tree(rows, INPUTS, "won").nodes
    parts = tree.fit_tree(rows, INPUTS, "won", levels=2, local_rows=1000).nodes
    columns = ["node_id", "parent_id", "depth", "n", "n1", "feature"]
    assert parts[columns].equals(whole[columns])


def test_one_class_in_all_first_leaves(rows):
    """Nearly all rows are of class 1, so MLlib takes its first splits back."""
    few = rows.withColumn("won", ((rows.a != 7) | (rows.b < 45)).cast("int"))
    whole = tree.fit_tree(few, INPUTS, "won").nodes
    parts = tree.fit_tree(few, INPUTS, "won", levels=1, local_rows=100).nodes
    assert len(whole) > 1 and parts["n"].iloc[0] == 3000
    assert set(parts.loc[parts["is_leaf"], "n1"] == 0) == {True, False}


def test_thresholds_by_hand():
    assert tree.thresholds(np.array([3.0, 1.0, 1.0, 2.0, np.nan]), 256).tolist() == [1.5, 2.5]
    assert tree.thresholds(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
