"""Area features worked out by hand from made-up cells."""

import pytest

from votelens.operators.features import area_features
from votelens.plans import recipe as R
from votelens.sources.census import survey_repeats


def sorts(df):
    """Steps of the plan that sort rows or gather lists in order to aggregate them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortAggregate") + plan.count("ObjectHashAggregate")


def test_repeats_by_hand(spark):
    """Made-up cells: exact copies, copies whose nulls are swapped, and a single row."""
    cell = lambda geoid, estimate, moe: (geoid, "A", "v", estimate, moe, R.COUNTY, 2018, "ZZ")
    nan = float("nan")
    cells = [cell("1", nan, None), cell("1", nan, None), cell("2", 5.0, None), cell("2", None, 5.0), cell("3", 1.0, 1.0)]
    repeats = survey_repeats(spark.createDataFrame(
        cells, "geoid string, name string, variable string, estimate double, moe double, geography string, year int, state string"))
    assert {(r.geoid, r.copies, r.conflicting) for r in repeats.collect()} == {("1", 2, False), ("2", 2, True)}
    assert sorts(repeats) == 0


def test_every_surveyed_area_has_a_row(spark):
    spec = R.feature_spec(R.COUNTY)
    cell = lambda geoid, variable, value: (geoid, f"{geoid} County, ZZ", variable, value, 1.0, R.COUNTY, R.SURVEY_YEAR, "ZZ")
    cells = [cell("01", "B19013_001", 52_000.0)] * 2 + [cell("01", "B01001_001", 1000.0), cell("02", "X_001", 9.0)]
    survey = spark.createDataFrame(cells, "geoid string, name string, variable string, estimate double, moe double, geography string, year int, state string")
    counts = spark.createDataFrame([("01", R.TOTAL_POP_CELL, 800.0, R.COUNTY, R.COUNTS_YEAR), ("01", R.RURAL_POP_CELL, 200.0, R.COUNTY, R.COUNTS_YEAR)],
                                   "geoid string, variable string, value double, geography string, year int")
    areas = spark.createDataFrame([("01", R.COUNTY, 2_589_988.110336 * 10), ("03", R.COUNTY, 1.0)], "geoid string, geography string, aland double")
    features = area_features(survey, counts, areas, spec, R.COUNTY, R.SURVEY_YEAR, R.COUNTS_YEAR, R.TOTAL_POP_CELL, R.RURAL_POP_CELL)
    got = {r.geoid: r for r in features.collect()}
    assert sorts(features) == 0
    named = area_features(survey, counts, areas, spec, R.COUNTY, R.SURVEY_YEAR, R.COUNTS_YEAR, R.TOTAL_POP_CELL, R.RURAL_POP_CELL, keep_name=True)
    assert {r.geoid: r.name for r in named.collect()} == {"01": "01 County, ZZ", "02": "02 County, ZZ"}
    assert "SortAggregate" not in named._jdf.queryExecution().executedPlan().toString()
    assert set(got) == {"01", "02"}
    assert got["01"].med_HH_inc == 52_000 and got["01"].rural_prop == 0.25 and got["01"].density == pytest.approx(100, rel=1e-4)
    assert all(value is None for name, value in got["02"].asDict().items() if name != "geoid")
