"""Small operators on rows and columns, with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from votelens.operators import aggregates, joins, rows, stats
from votelens.operators import evaluation as ev
from votelens.operators import transforms as tf


@pytest.fixture(scope="module")
def table(spark):
    data = [("a", "01", 1.0, 10, 1), ("a", "02", 2.0, None, 0), ("b", "3", math.nan, 30, 1), (None, "x", 4.0, 40, 0)]
    return spark.createDataFrame(data, "name string, code string, x double, n int, won int")


def values(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_columns_by_role_range_and_place(table):
    assert rows.select_roles(table, "won", ["x"], ["code"]).columns == ["code", "won", "x"]
    assert rows.select_range(table, "code", "n").columns == ["code", "x", "n"] and rows.select_range(table, "n").columns == ["n", "won"]
    assert rows.drop_columns(table, ["x", "n"]).columns == ["name", "code", "won"]
    assert rows.move_after(table, "won", "name").columns == ["name", "won", "code", "x", "n"]
    for wrong in (lambda: rows.select_roles(table, "lost", []), lambda: rows.drop_columns(table, ["lost"])):
        with pytest.raises(ValueError):
            wrong()


def test_complete_rows_and_overrides(table):
    assert values(rows.complete_rows(table).select("code")) == [("01",)]
    assert values(rows.incomplete_rows(table, names_col="missing").select("code", "missing")) == [("02", "n"), ("3", "x"), ("x", "name")]
    assert values(table.select(rows.override_for("n", "name", ["a"], 0))) == [(0,), (0,), (30,), (40,)]


def test_joins_on_codes_and_samples(spark, table):
    right = spark.createDataFrame([("1", "one"), ("003", "three"), ("9", "nine")], "id string, word string")
    assert values(joins.join_on_code(table, right, "code", "id").select("code", "word")) == [("01", "one"), ("3", "three")]
    status = joins.reconcile(table.select("code"), right.withColumnRenamed("id", "code").filter("word = 'nine'"), "code")
    assert values(status.groupBy("_status").count()) == [("left_only", 4), ("right_only", 1)]
    split = table.withColumn("split", F.when(F.col("won") == 1, "train").otherwise("valid"))
    assert values(joins.keep_sampled(split, right.limit(0).withColumnRenamed("id", "code"), ["code"]).select("code")) == [("02",), ("x",)]


def test_class_counts_and_screens(spark):
    data = [(float(v), int(v > 3), "train" if v < 6 else "valid") for v in (1, 2, 3, 4, 5, 6, 7)] + [(None, 0, "train")]
    df = spark.createDataFrame(data, "x double, won int, split string")
    counts = {(r.split, r.won): (r["rows"], r.share) for r in aggregates.class_counts(df, "split", "won").collect()}
    assert counts == {("train", 0): (4, pytest.approx(2 / 3)), ("train", 1): (2, pytest.approx(1 / 3)), ("valid", 1): (2, 1.0)}
    profile = stats.profile_numeric(df, ["x"]).first()
    assert (profile.n_missing, profile.complete_rate, profile["mean"], profile.p0, profile.p50, profile.p100) == (1, 7 / 8, 4.0, 1.0, 4.0, 7.0)
    assert profile.sd == pytest.approx(math.sqrt(28 / 6))
    schema = [tuple(r) for r in stats.describe_schema(df).orderBy("position").collect()]
    assert schema == [(1, "x", "double", 8), (2, "won", "int", 8), (3, "split", "string", 8)]


def test_standardize_and_dummies(spark, table):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (5.0, "valid")], "x double, split string")
    got = [r.x for r in tf.standardize(df, ["x"], F.col("split") == "train").orderBy("x").collect()]
    assert got == pytest.approx([-1 / math.sqrt(2), 1 / math.sqrt(2), 3 / math.sqrt(2)])
    assert values(tf.dummy_encode(table, "name", ["code"])) == [("01", 0), ("02", 0), ("3", 1), ("x", None)]


def test_losses_and_comparison(spark):
    df = spark.createDataFrame([(0.8, 1, "m"), (0.4, 0, "m"), (1.0, 0, "m")], "p double, won int, kind string")
    loss = ev.log_loss(df, "p", "won").first()
    assert loss.loss == pytest.approx(-(math.log(0.8) + math.log(0.6) + math.log(1e-7)) / 3, rel=1e-6) and loss.accuracy == pytest.approx(2 / 3)
    metrics = ev.binary_metrics(df.withColumn("pred", ev.classify("p", 0.5)), "won", "pred", ["kind"])
    table = {r.metric: r.m for r in ev.comparison_table(metrics, "kind", ["m"]).collect()}
    assert table["accuracy"] == 0.667 and table["precision"] == 0.5 and table["sensitivity"] == 1.0
