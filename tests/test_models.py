"""Networks, fitted classifiers and cross-validated trees against plain computations."""

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from votelens.models import network, tree
from votelens.models.classifier import Classifier, Inputs
from votelens.models.logit import LogitFit
from votelens.models.pruning import Pruning
from votelens.operators.sums import sum_arrays
from votelens.plans import modeling
from votelens.plans.fits import Fits

TERMS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    """Made-up rows whose label depends on two of three inputs; one validation row lacks an input."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        a, b, c = rng.gamma(2.0), rng.normal(), rng.uniform(1, 2)
        label = int(math.log(a) + b + rng.normal(0, 0.5) > 0)
        rows.append((i, float(a), float(b), float(c), label, "test" if i >= 500 else "valid" if i % 4 == 0 else "train"))
    rows.append((1000, None, 1.0, 1.0, 1, "valid"))
    return spark.createDataFrame(rows, "id long, a double, b double, c double, won int, split string").checkpoint()


@pytest.fixture(scope="module")
def fits(table):
    return Fits(table, TERMS, "won", "id")


def test_no_more_tasks_than_run_at_once(spark, table):
    """Each task of a sum sends a whole array, and each task of a tree's growth counts for every node."""
    cores = spark.sparkContext.defaultParallelism
    spread = table.repartition(5 * cores).checkpoint()
    tasks = []
    with pytest.MonkeyPatch.context() as patch:
        whole = type(spread).mapInArrow
        patch.setattr(type(spread), "mapInArrow", lambda rows, *args: tasks.append(rows.rdd.getNumPartitions()) or whole(rows, *args))
        assert sum_arrays(spread.select("won"), lambda batch: np.array([batch.num_rows]), 1)[0] == 601
    assert tasks == [cores]
    seen = []

    class Seen(tree.DecisionTreeClassifier):
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree, "DecisionTreeClassifier", Seen)
        tree.fit_tree(spread.filter("a is not null"), TERMS, "won")
    assert seen == [cores]


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(50), rng.normal(size=(50, 3))])
    y = (rng.random(50) > 0.5).astype(float)
    weights = rng.normal(size=network.HIDDEN * 5 + 1)
    _, _, gradient = network.loss_and_gradient(weights, x, y)
    for i in range(len(weights)):
        step = np.zeros(len(weights))
        step[i] = 1e-6
        up, down = (network.loss_and_gradient(weights + s, x, y)[1].sum() for s in (step, -step))
        assert abs((up - down) / 2e-6 - gradient[i]) < 1e-4


def test_network_run(spark, fits, tmp_path):
    _, history, _ = fits.network_rounds()
    assert [r.number for r in history] == list(range(1, 41))
    assert all(b.loss <= a.loss for a, b in zip(history, history[1:])) and history[-1].accuracy > 0.85
    for classifier, expected in ((fits.network(), network.best_round(history)), (fits.network(best=False), history[-1])):
        classifier.save(spark, str(tmp_path / str(expected.number)))
        loaded = Classifier.load(spark, str(tmp_path / str(expected.number)))
        scored = {r.id: r for r in loaded.score(fits.valid, ["id", "won"]).collect()}
        assert len(scored) == 126 and scored[1000].prob is None and scored[1000].pred is None
        assert np.mean([(r.pred or 0) == r.won for r in scored.values()]) == pytest.approx(expected.val_accuracy)


def test_inputs_and_scores_by_hand(spark):
    rows = spark.createDataFrame([(2.0, 3.0, "x"), (0.0, 3.0, "y"), (2.0, math.nan, "z")], "a double, b double, name string")
    inputs = Inputs({"a": (2.0, "power"), "b": (0.9, "none")}, {"b": (1.0, 4.0)})
    fit = LogitFit(["a", "b"], np.array([0.5, -1.0, 2.0]), None, 0.0, 0, True, False)
    got = {r.name: r for r in Classifier(fit, inputs, threshold=1 / (1 + math.exp(0.0))).score(rows, ["name"]).collect()}
    assert got["x"].prob == pytest.approx(1 / (1 + math.exp(-(0.5 - 1.5 + 1.0)))) and got["x"].pred == 1
    assert got["y"].prob is None and got["z"].prob is None


def test_regression_solves_its_equations(fits):
    for fit in fits.searched().values():
        rows = fits.transformed.filter("split = 'train'").toPandas()
        x = np.column_stack([np.ones(len(rows)), rows[fit.terms]])
        assert np.abs(x.T @ (rows["won"] - 1 / (1 + np.exp(-x @ fit.coef)))).max() < 1e-5
        assert {"a", "b"} <= set(fit.terms)
    scored = fits.transformed.filter("split = 'valid'").toPandas()
    fit = fits.regression().model
    pred = 1 / (1 + np.exp(-(fit.coef[0] + scored[fit.terms] @ fit.coef[1:]))) > 0.5
    assert min(fits.searches_by_error().values()) == pytest.approx((pred != scored["won"]).mean())


def test_cross_validation_equals_plain_folds(fits, monkeypatch):
    held = []
    grow = tree.fit_tree
    monkeypatch.setattr(tree, "fit_tree", lambda rows, *args: held.append((rows, grow(rows, *args))) or held[-1][1])
    path = fits.grown()[1]
    errors = fits.tree_cross_validation(folds=4)
    folds = [(rows, grown) for rows, grown in held if "fold" in rows.columns]
    everyone = fits.train.select("id", "won", *TERMS)
    plain, sizes = np.zeros(len(path.cp), int), []
    for rows, grown in folds:
        out = everyone.join(rows.select("id"), "id", "left_anti").checkpoint()
        sizes.append(out.count())
        pruning = Pruning(grown.nodes)
        for k in range(len(path.cp)):
            last = k == len(path.cp) - 1
            penalty = math.inf if last else math.sqrt(path.cp[k] * path.cp[k + 1])
            cost = [error + penalty * (size - 1) if size > 1 else error for error, size in zip(pruning.rel_error, pruning.leaves)]
            chosen = max(j for j, c in enumerate(cost) if c <= min(cost) + 1e-12)
            scored = tree.PrunedTree(grown, pruning, chosen).score(out, ["won"])
            plain[k] += scored.filter((F.col("prob") > 0.5).cast("int") != F.col("won")).count()
    assert sum(sizes) == 375 and max(sizes) - min(sizes) <= 1 and errors == plain.tolist()


def test_test_rows_change_no_fit(table, fits):
    """Other labels and inputs of rows that are neither trained nor validated on."""
    test = F.col("split") == "test"
    changed = table.withColumn("won", F.when(test, 1 - F.col("won")).otherwise(F.col("won"))).withColumn(
        "a", F.when(test, 99.0).otherwise(F.col("a")))
    other = Fits(changed, TERMS, "won", "id")
    assert np.allclose(other.regression().model.coef, fits.regression().model.coef)
    assert other.grown()[0].nodes.equals(fits.grown()[0].nodes) and other.pruned() == fits.pruned()
    assert other.tuned(range(2, 4), 50) == fits.tuned(range(2, 4), 50)


def test_repeated_splits_run_together(spark, fits, monkeypatch):
    """Two repeats wait for each other, which they can do only if neither has to end before the other begins."""
    meeting = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(modeling, "county_table", lambda *args: None)
    monkeypatch.setattr(modeling, "county_fits", lambda *args, **kwargs: meeting.wait() >= 0 and fits)
    monkeypatch.setattr(modeling, "LABEL", "won")
    rows = modeling.tree_stability(spark, "unread", runs=2).collect()
    assert [r.run for r in rows] == [1] * 8 + [2] * 8 and [r[1:] for r in rows[:8]] == [r[1:] for r in rows[8:]]
