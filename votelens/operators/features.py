"""Area features from the long census extracts, in one shuffle.

The survey cells, the decennial totals and the land area of a geography are
stacked into one long ``(geoid, source, variable, value)`` table and folded
into one row per area by a single conditional aggregation.  Spark runs it as a
partial aggregation before the exchange and a final one after, so the three
inputs meet in one shuffle keyed by area instead of a chain of joins, and the
shuffle carries at most one row per area and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votelens.functions.expressions import nan_to_null, safe_ratio, sq_metres_to_sq_miles
from votelens.operators.aggregates import RatioFeature, ratio_features, spec_cells

_SURVEY, _COUNTS, _AREAS = 1, 2, 3


def area_features(
    survey: DataFrame,
    counts: DataFrame,
    areas: DataFrame,
    spec: Sequence[RatioFeature],
    geography: str,
    survey_year: int,
    counts_year: int,
    total_cell: str,
    rural_cell: str,
    keep_name: bool = False,
) -> DataFrame:
    """One row per area of ``geography`` present in the survey, with the spec's features,
    ``rural_prop`` (rural over total population) and ``density`` (people per square mile).

    A missing, NULL or NaN cell or a zero denominator makes a feature NULL, so an area
    with none of the cells has only NULL features;
    exact repeated rows count once.
    """
    cells = spec_cells(spec)
    geo = F.col("geography") == F.lit(geography)
    in_survey = survey.filter(geo & (F.col("year") == survey_year))
    s = in_survey.select("geoid", "variable", F.col("estimate").alias("value"), F.lit(_SURVEY).alias("src"))
    c = counts.filter(
        geo & (F.col("year") == counts_year) & F.col("variable").isin(total_cell, rural_cell)
    ).select("geoid", "variable", "value", F.lit(_COUNTS).alias("src"))
    a = areas.filter(geo).select("geoid", F.lit("aland").alias("variable"), F.col("aland").alias("value"), F.lit(_AREAS).alias("src"))
    long = s.unionByName(c).unionByName(a)

    # Each value gets the number of its place, so that an area is a fixed row of numbers which is
    # filled in place; exact copies of a cell carry the same value.
    places = [*((_SURVEY, cell, cell) for cell in cells), (_COUNTS, total_cell, "_total"), (_COUNTS, rural_cell, "_rural"),
              (_AREAS, "aland", "_aland")]
    numbered = survey.sparkSession.createDataFrame(
        [(src, variable, i) for i, (src, variable, _) in enumerate(places)], "src int, variable string, place int")
    long = long.join(F.broadcast(numbered), ["src", "variable"], "left")
    wide = long.groupBy("geoid").agg(
        F.max((F.col("src") == _SURVEY).cast("int")).alias("_in_survey"),
        *(F.max(F.when(F.col("place") == i, F.col("value"))).alias(name) for i, (_, _, name) in enumerate(places)),
    ).filter(F.col("_in_survey") == 1)
    if keep_name:
        # Spark would leave out the distinct() before a max(), and sort all cells by area instead.
        names = in_survey.select("geoid", "name").distinct().groupBy(F.col("geoid").alias("_id")).agg(
            F.array_max(F.collect_list("name")).alias("name"))
        wide = wide.join(names, wide["geoid"].eqNullSafe(names["_id"]))

    out = ratio_features(wide, spec, keep=["geoid", *(["name"] if keep_name else []), "_total", "_rural", "_aland"])
    out = out.select(
        "geoid",
        *(["name"] if keep_name else []),
        *[f.name for f in spec],
        safe_ratio("_rural", "_total").alias("rural_prop"),
        safe_ratio(nan_to_null("total_pop"), sq_metres_to_sq_miles(nan_to_null("_aland"))).alias("density"),
    )
    return out
