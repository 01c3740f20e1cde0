"""The exploration job: its laws, its stage tables, and rows made up for cases that leave measures undefined."""

import pytest

from votelens.plans import exploration
from votelens.plans.shared import district_table
from votelens.sources.stages import StageStore


def test_report_of_both_grains(spark, small_dir):
    rows = exploration.exploration_report(spark, small_dir).collect()
    assert len(rows) == len({(r.grain, r["column"]) for r in rows}) == 38
    for r in rows:
        assert r.t is None or r.r_label is None or r.t * r.r_label <= 0
        assert r.auc is None or r.auc >= 0.5
        if r.transform == "none":
            assert (r.skewness, r.kurtosis) == (r.skewness_after, r.kurtosis_after)
    table = district_table(spark, small_dir).toPandas()
    for r in (r for r in rows if r.grain == "district"):
        assert r.r_label == pytest.approx(table[r["column"]].corr(table["rep_won"]), abs=1e-9)
    ranked = {(r.stage, r["column"]): r for r in exploration.shape_ranking(spark, small_dir).collect()}
    for r in (r for r in rows if r.grain == "county"):
        assert r.skewness == pytest.approx(ranked["raw", r["column"]].skewness)
        assert r.skewness_after == pytest.approx(ranked["boxcox", r["column"]].skewness)
        assert r.kurtosis_after == pytest.approx(ranked["boxcox", r["column"]].kurtosis)
    store = StageStore(spark, small_dir)
    for grain in ("county", "district"):
        for content in ("profile", "correlations", "boxes", "densities"):
            assert store.read(f"exploration_{grain}_{content}").count() >= 19


def test_undefined_measures_are_null(spark):
    """One area won, the others lost: no variance in one class; then a label with one class only."""
    def screen(labels):
        values = [(float(v), 5.0, won) for v, won in zip((1, 2, 3, 4, 10), labels)]
        table = spark.createDataFrame(values, "x double, same double, won int")
        found = exploration.screen_features(table, exploration.stats.correlation_matrix(table, ["won", "x", "same"]), ["x", "same"], "won")
        return {r["column"]: r for r in found.collect()}

    one = screen([0, 0, 0, 0, 1])
    assert (one["x"].t, one["x"].p_value, one["x"].auc, one["x"].transform) == (None, None, 1.0, "log")
    assert one["x"].skewness == pytest.approx(0.814587, abs=1e-6)
    assert (one["same"].r_label, one["same"].skewness, one["same"].skewness_after) == (None, None, None)
    none = screen([0] * 5)
    assert (none["x"].r_label, none["x"].t, none["x"].p_value, none["x"].auc) == (None, None, None, None)
    flat = screen([0, 0, 1, 1, 1])["same"]
    assert (flat.t, flat.p_value, flat.auc) == (None, None, 0.5)
