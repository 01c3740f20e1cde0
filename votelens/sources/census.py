"""Stored census extracts: declared schemas and the reshaping of long extracts.

The survey and decennial extracts are stored long, one row per area and cell.
Wide views are built with one conditional aggregation per area, which runs as
a partial aggregation before the shuffle, so the shuffle carries one row per
area and map task rather than one per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.functions.expressions import sq_metres_to_sq_miles
from votelens.operators.aggregates import pivot_cells

SURVEY_SCHEMA = T.StructType([
    T.StructField("geoid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("moe", T.DoubleType()),
    T.StructField("geography", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("geoid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("geography", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
])

AREAS_SCHEMA = T.StructType([
    T.StructField("geoid", T.StringType()),
    T.StructField("geography", T.StringType()),
    T.StructField("aland", T.DoubleType()),
    T.StructField("awater", T.DoubleType()),
])

STATE_CODES_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
])


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SURVEY_SCHEMA).parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AREAS_SCHEMA).parquet(path)


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_CODES_SCHEMA).parquet(path)


def survey_table(survey: DataFrame, geography: str, year: int, cells: Sequence[str]) -> DataFrame:
    """One row per area with ``<cell>_E`` (estimate) and ``<cell>_M`` (margin) per cell.

    The filters on geography and year reach the Parquet scan.  An area without any of the
    cells has nulls.  Exact repeated rows count once; NaN stays NaN.
    """
    rows = survey.filter((F.col("geography") == geography) & (F.col("year") == year))
    aggs = []
    for c in cells:
        aggs += pivot_cells(rows, [], "variable", "estimate", [c], suffix="_E")
        aggs += pivot_cells(rows, [], "variable", "moe", [c], suffix="_M")
    return rows.groupBy("geoid", "name").agg(*aggs)


def counts_table(counts: DataFrame, year: int, variables: Sequence[str],
                 geography: str | None = None) -> DataFrame:
    """One row per (geography, geoid, name) with one value column per variable, null where it has none."""
    cond = F.col("year") == year
    if geography is not None:
        cond = cond & (F.col("geography") == geography)
    rows = counts.filter(cond)
    return rows.groupBy("geography", "geoid", "name").agg(
        *pivot_cells(rows, [], "variable", "value", variables)
    )


def land_area_sqmi(areas: DataFrame) -> DataFrame:
    """Area code and land area in square miles; water area is not used."""
    return areas.select("geography", "geoid", sq_metres_to_sq_miles("aland").alias("aland_sqmi"))


def state_code_lookup(codes: DataFrame) -> DataFrame:
    """Distinct (state, state_code) pairs of the repeated lookup."""
    return codes.select("state", "state_code").distinct()


def survey_repeats(survey: DataFrame, key: Sequence[str] = ("geography", "geoid", "variable")) -> DataFrame:
    """Keys that appear more than once, with the number of copies and whether they differ.

    Copies differ when a column has both NULL and non-NULL values, or two
    different values; NULL equals NULL and NaN equals NaN.  Each row's other columns
    are folded into one 64-bit hash, so a key travels with three numbers however wide the rows are.
    """
    others = [c for c in survey.columns if c not in key]
    # A null leaves a hash as it was, so which columns are null is hashed too.
    rest = F.xxhash64(*others, *(F.col(c).isNull() for c in others))
    grouped = survey.select(*key, rest.alias("_rest")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.min("_rest").alias("_lo"), F.max("_rest").alias("_hi"))
    return grouped.filter(F.col("copies") > 1).select(*key, "copies", (F.col("_lo") != F.col("_hi")).alias("conflicting"))
