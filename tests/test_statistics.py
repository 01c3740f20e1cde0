"""Powers, correlations and box statistics against plain computations, with missing and frequent values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from votelens.operators import quantiles, stats
from votelens.operators import transforms as tf


def test_boxcox_powers(spark):
    """The powers that maximise the likelihood, found by trying each on the whole column."""
    rng = np.random.default_rng(4)
    table = pd.DataFrame({"logs": np.exp(rng.normal(size=200)), "squares": rng.normal(9, 1, 200) ** 0.5, "plain": rng.normal(50, 5, 200),
                          "two": rng.integers(1, 3, 200), "zero": rng.integers(0, 9, 200), "small": [1, 2, 3, 4, 10] * 40})
    rows = spark.createDataFrame(table.astype(float)).repartition(3)
    rows = rows.unionByName(rows.limit(1).select(*(F.lit(math.nan).alias(c) for c in table)))
    got = {r["column"]: (r["lambda"], r["transform"]) for r in tf.boxcox_fit(rows, list(table)).collect()}
    grid = [round(-2 + i / 10, 1) for i in range(41)]
    for c in ("logs", "squares", "plain"):
        x = table[c].to_numpy()
        z = lambda p: np.log(x) if p == 0 else (x**p - 1) / p
        best = max(grid, key=lambda p: -len(x) / 2 * math.log(np.var(z(p))) + (p - 1) * np.log(x).sum())
        assert got[c] == (best, "log" if abs(best) < 0.15 else "none" if abs(best - 1) < 0.15 else "power")
    assert got["two"] == got["zero"] == (None, "none") and got["small"] == (-0.1, "log")


def test_correlations_over_pairs_that_are_present(spark):
    rng = np.random.default_rng(7)
    table = pd.DataFrame({"a": rng.normal(1e6, 1, 300), "b": rng.normal(size=300), "same": 0.1})
    table["c"] = table["a"] * 2 + table["b"]
    for c in "abc":
        table.loc[rng.choice(300, 60, replace=False), c] = np.nan
    got = {(r.x, r.y): r.r for r in stats.correlation_matrix(spark.createDataFrame(table).repartition(4), list(table)).collect()}
    expected = table.corr()
    assert len(got) == 16
    for (x, y), r in got.items():
        assert r is None if "same" in (x, y) else r == pytest.approx(expected.loc[x, y], abs=1e-9)


def test_quantiles_of_frequent_values(spark):
    """A constant column and one of mostly zeros; equal values are shuffled as one row with a count."""
    values = {"constant": [5.0] * 3000, "zeros": [0.0] * 2700 + [float(i) for i in range(300)]}
    rows = spark.createDataFrame([(c, v) for c, vs in values.items() for v in vs], "column string, value double").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.9, 0.95, 1.0]
    quantile = quantiles.exact_quantiles(rows, ["column"], "value", probs)
    for r in quantile.collect():
        assert r.q == pytest.approx(np.quantile(values[r["column"]], r.p))


def test_box_statistics_by_hand(spark):
    rows = spark.createDataFrame([(float(v), int(v > 4)) for v in (1, 2, 3, 4, 5, 6, 7, 8, 30)], "x double, won int")
    got = {r.grp: r for r in stats.box_stats(rows, ["x"], "won").collect()}["all"]
    assert (got.n, got.q1, got.median, got.q3, got.lower, got.upper, got.n_outliers) == (9, 3.0, 5.0, 7.0, 1.0, 8.0, 1)
    assert got.notch_lo == pytest.approx(5 - 1.58 * 4 / 3) and got["mean"] == pytest.approx(66 / 9)
