"""Exact quantiles and moments against NumPy on rows the test builds, with ties, NULLs and NaN."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from votelens.operators import quantiles as Q
from votelens.operators import stats


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 3000), np.round(rng.normal(size=3000), 1))]
    rows += [(0, None), (1, float("nan")), (2, 5.0), (2, 5.0), (3, 7.0)]
    return rows, spark.createDataFrame(rows, "g int, value double")


def _clean(rows, g):
    return np.array([v for gg, v in rows if gg == g and v is not None and not math.isnan(v)])


def test_exact_quantiles_match_numpy(values):
    rows, df = values
    probs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    long = df.select("g", F.when(F.isnan("value"), None).otherwise(F.col("value")).alias("value"))
    got = {(r["g"], r["p"]): r["q"] for r in Q.exact_quantiles(long, ["g"], "value", probs).collect()}
    assert len(got) == 4 * len(probs)
    for (g, p), q in got.items():
        assert q == pytest.approx(float(np.quantile(_clean(rows, g), p)), abs=1e-12)


def test_count_below_is_a_binary_search(spark):
    bounds = [1.0, 2.0, 2.0, 2.0, 5.0, 9.0, 9.5]
    df = spark.createDataFrame([(v,) for v in [0.5, 1.0, 2.0, 2.5, 9.5, 10.0]], "v double")
    out = df.select("v", Q.count_below(F.array(*[F.lit(b) for b in bounds]), F.col("v"), len(bounds)).alias("c"))
    assert {r["v"]: r["c"] for r in out.collect()} == {0.5: 0, 1.0: 0, 2.0: 1, 2.5: 4, 9.5: 6, 10.0: 7}


def test_moments_match_numpy(values):
    rows, df = values
    long = df.select("g", F.when(F.isnan("value"), None).otherwise(F.col("value")).alias("value"))
    got = {r["g"]: r for r in stats.central_moments(long, ["g"]).collect()}
    for g in range(3):
        x = _clean(rows, g)
        d = x - x.mean()
        sd = x.std(ddof=1)
        assert got[g]["nobs"] == len(x) and got[g]["mean"] == pytest.approx(x.mean())
        assert got[g]["variance"] == pytest.approx(x.var(ddof=1))
        assert got[g]["skewness"] == pytest.approx((d ** 3).mean() / sd ** 3)
        assert got[g]["kurtosis"] == pytest.approx((d ** 4).mean() / x.var(ddof=1) ** 2 - 3)
    # A single value has no spread: no skewness or kurtosis.
    assert got[3]["nobs"] == 1 and got[3]["skewness"] is None


def test_t_distribution_matches_table_values():
    from votelens.operators import distributions as D

    q = D.t_quantile(0.975, np.array([1.0, 10.0, 30.0, 9374.0]))
    assert q == pytest.approx([12.7062047, 2.2281389, 2.0422725, 1.9602171], abs=1e-6)
    p = D.t_two_sided_p(np.array([1.0, 3.5, np.nan]), np.array([1.0, 10.0, 5.0]))
    assert p[0] == pytest.approx(0.5) and p[1] == pytest.approx(0.0057265, abs=1e-6) and np.isnan(p[2])
