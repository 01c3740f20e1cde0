import math

from pyspark.sql import functions as F

from votelens.functions import expressions as X


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([("4",), ("123",), (None,)], "s string")
    got = [r[0] for r in df.select(X.zero_pad("s", 2)).collect()]
    assert got == ["04", "123", None]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.11,), (1.0,), (1.01,)], "x double")
    b, lo, hi = X.right_closed_bins("x", [i / 10 for i in range(11)])
    got = [tuple(r) for r in df.select(b, lo, hi).collect()]
    assert got == [(None, None, None), (1, 0.0, 0.1), (2, 0.1, 0.2), (10, 0.9, 1.0), (None, None, None)]


def test_row_argmax_first_on_tie_and_null(spark):
    df = spark.createDataFrame([(0.5, 0.5, 0.0), (0.2, 0.7, 0.1), (0.1, 0.2, 0.7), (None, 0.3, 0.1)],
                               "a double, b double, c double")
    got = [r[0] for r in df.select(X.row_argmax(["a", "b", "c"], ["A", "B", "C"])).collect()]
    assert got == ["A", "B", "C", None]


def test_safe_ratio_and_missing(spark):
    df = spark.createDataFrame([(1.0, 0.0), (float("nan"), 2.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(X.safe_ratio("a", "b")).collect()]
    assert got == [None, None, 1.5]
    miss = [r[0] for r in df.select(X.is_missing("a")).collect()]
    assert miss == [False, True, False]


def test_hash_rank_value_matches_md5_prefix(spark):
    got = spark.range(1).select(X.hash_rank_value(3245, F.lit(17))).first()[0]
    assert got == 724702709792544430


def test_truncated_int(spark):
    df = spark.createDataFrame([("7.0",), ("12",), ("AL",), (None,)], "s string")
    assert [r[0] for r in df.select(X.truncated_int("s")).collect()] == [7, 12, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2030-11-05 23:30:00+00:00' AS t")
    assert str(df.select(X.utc_date("t")).first()[0]) == "2030-11-05"
    assert not math.isnan(1.0)
