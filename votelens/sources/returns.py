"""The raw House returns feed: declared schema, typing and quarantine.

The feed sends every field as text.  Typing trims each field, maps the null
tokens to NULL and reads the four counts as longs.  A count that is neither a
null token nor a whole number cannot be typed; its row goes to a quarantine
table with the raw values and a reason, instead of failing the job or silently
becoming NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.functions.expressions import null_tokens_to_null, strip, whole_number

TEXT_COLUMNS = ("state", "county", "fipscode", "fipscode2", "office", "district")
COUNT_COLUMNS = ("total_votes", "dem", "rep", "other")
CSV_COUNT_COLUMNS = ("total.votes", "dem", "rep", "other")  # as the original files name them
TIME_COLUMN = "reported_at"
BROKEN_COLUMN = "broken_record"  # only in feeds read from text files

# Text values the feed uses for a missing value, after trimming.
NULL_TOKENS = (".", "NA", "?", "")

RAW_RETURNS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS + COUNT_COLUMNS]
    + [T.StructField(TIME_COLUMN, T.TimestampType())]
)

TYPED_RETURNS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField(TIME_COLUMN, T.TimestampType())]
)

QUARANTINE_SCHEMA = T.StructType(
    list(RAW_RETURNS_SCHEMA.fields) + [T.StructField("reason", T.StringType())]
)


def read_raw_returns(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed stored as Parquet with its declared all-text schema."""
    return spark.read.schema(RAW_RETURNS_SCHEMA).parquet(path)


def read_raw_returns_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed's original layout: a CSV file, or a folder of them, each with a header line.

    The layout has no report time and calls the total ``total.votes``.  All columns are read as text
    under the declared schema; typing is left to :func:`type_returns`, because Spark's ``nullValue``
    accepts a single token only.  Quoted fields may hold commas, doubled quotes, backslashes and line
    breaks, for which a file is read as a whole by one task, so a large feed should come in several files.
    A record with more or fewer fields than the layout is kept as text in ``broken_record``.
    """
    layout = T.StructType([T.StructField(c, T.StringType()) for c in (*TEXT_COLUMNS, *CSV_COUNT_COLUMNS, BROKEN_COLUMN)])
    raw = spark.read.csv(path, layout, header=True, enforceSchema=False, multiLine=True, quote='"', escape='"',
                         mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN_COLUMN, maxCharsPerColumn=-1)
    counts = [F.col(f"`{c}`").alias(name) for c, name in zip(CSV_COUNT_COLUMNS, COUNT_COLUMNS)]
    return raw.select(*TEXT_COLUMNS, *counts, F.lit(None).cast("timestamp").alias(TIME_COLUMN), BROKEN_COLUMN)


def _clean_text(c: str, tokens: Sequence[str]) -> Column:
    return null_tokens_to_null(strip(c), tokens)


def _untyped(c: str, tokens: Sequence[str]) -> Column:
    """TRUE when a count field holds text that is neither a token nor a whole number."""
    text = _clean_text(c, tokens)
    number = text.try_cast("long")
    return text.isNotNull() & (~whole_number(text) | number.isNull())


def _typing_failure(raw: DataFrame, tokens: Sequence[str]) -> Column:
    """Why a row cannot be typed, empty if it can."""
    reasons = [F.when(_untyped(c, tokens), F.lit(f"{c} is not a whole number")) for c in COUNT_COLUMNS]
    if BROKEN_COLUMN in raw.columns:
        reasons.append(F.when(F.col(BROKEN_COLUMN).isNotNull(), F.concat(F.lit("wrong number of fields: "), F.col(BROKEN_COLUMN))))
    return F.concat_ws("; ", *reasons)


def type_returns(raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Typed rows of the feed; rows that fail typing are left out (see :func:`quarantine_returns`)."""
    return raw.filter(_typing_failure(raw, null_tokens) == "").select(
        *[_clean_text(c, null_tokens).alias(c) for c in TEXT_COLUMNS],
        *[_clean_text(c, null_tokens).try_cast("long").alias(c) for c in COUNT_COLUMNS],
        F.col(TIME_COLUMN),
    )


def quarantine_returns(raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Rows of the feed whose counts cannot be typed, with raw values and the reason."""
    reason = _typing_failure(raw, null_tokens)
    return raw.withColumn("reason", reason).filter(F.col("reason") != "").select(
        *[f.name for f in QUARANTINE_SCHEMA.fields]
    )
