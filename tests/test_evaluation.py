import math

import pytest
from pyspark.sql import functions as F

from votelens.operators import evaluation as ev
from votelens.operators import sampling

SCORES = [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.3, 0.1]
LABELS = [1, 1, 1, 0, 1, 0, 1, 0]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))],
                                 "id long, score double, y int")


def test_binary_metrics_example(scored):
    preds = scored.withColumn("pred", ev.classify("score", 0.5))
    m = ev.binary_metrics(preds, "y", "pred").first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (4, 1, 1, 2)
    assert m["accuracy"] == pytest.approx(0.75) and m["f1"] == pytest.approx(0.8)
    assert m["specificity"] == pytest.approx(2 / 3) and m["auc_hard"] == pytest.approx(0.733333, abs=1e-6)
    inclusive = ev.binary_metrics(scored.withColumn("pred", ev.classify("score", 0.5, True)), "y", "pred").first()
    assert inclusive["fp"] == 2


def test_roc_auc_best_threshold_and_lift(scored):
    roc = ev.roc_curve(scored, "score", "y")
    aucs = {r["auc"] for r in roc.collect()}
    assert len(aucs) == 1 and aucs.pop() == pytest.approx(0.766667, abs=1e-6)
    pts = sorted((r["threshold"], r["sensitivity"]) for r in roc.collect())
    assert pts[0][0] == -math.inf and pts[-1][0] == math.inf
    sens = [s for _, s in pts]
    assert all(a >= b for a, b in zip(sens, sens[1:]))
    best = ev.best_threshold(roc).first()
    assert best["threshold"] == pytest.approx(0.55)
    lift = [round(r["lift"], 4) for r in ev.lift_curve(scored, "score", "y").orderBy(F.desc("score")).collect()]
    assert lift == [1.6, 1.6, 1.2, 1.28, 1.0667, 1.1429, 1.0]


def test_auc_matches_mllib(spark, scored):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ours = ev.roc_curve(scored, "score", "y").first()["auc"]
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", numBins=0).evaluate(
        scored.withColumn("y", F.col("y").cast("double")))
    assert ours == pytest.approx(mllib, abs=1e-9)


def test_stratified_split_exact_counts_and_partition_free(spark):
    rows = [(k, c) for c, n in enumerate([5, 15, 25, 45]) for k in range(c * 1000, c * 1000 + n)]
    df = spark.createDataFrame(rows, "k long, c int")
    out = sampling.stratified_split(df, ["k"], "c", 0.7, 3245)
    counts = {r["c"]: r["n"] for r in out.filter(F.col("split") == "train").groupBy("c").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 4, 1: 10, 2: 18, 3: 31}
    again = sampling.stratified_split(df.repartition(7).orderBy(F.rand(5)), ["k"], "c", 0.7, 3245)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.select(*out.columns).collect()))
    other = sampling.stratified_split(df, ["k"], "c", 0.7, 1)
    assert sorted(map(tuple, out.collect())) != sorted(map(tuple, other.select(*out.columns).collect()))


def test_three_way_and_downsample(spark):
    df = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(412)], "k long, y int")
    sizes = {r["split"]: r["n"] for r in sampling.three_way_split(df, ["k"], (0.7, 0.15), 42)
             .groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {"train": 288, "valid": 61, "test": 63}
    split = sampling.stratified_split(df, ["k"], "y", 0.7, 3245)
    down = sampling.downsample(split, ["k"], "y", 3245)
    tr = {r["y"]: r["n"] for r in down.filter("split = 'train'").groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert tr[0] == tr[1] == min(tr.values())
    assert down.filter("split = 'valid'").count() == split.filter("split = 'valid'").count()


def test_bootstrap_weights_balanced_in_expectation(spark):
    df = spark.createDataFrame([(k, int(k < 300)) for k in range(1000)], "k long, y int")
    w = sampling.bootstrap_weights(df, ["k"], "y", bags=50, seed=1)
    per = w.groupBy("y").agg((F.sum("weight") / 50).alias("mean")).collect()
    for r in per:
        assert abs(r["mean"] - 300) / 300 < 0.05
    assert w.filter("weight < 0").count() == 0


def test_confusion_matrix_margins(scored):
    cm = ev.confusion_matrix(scored.withColumn("pred", ev.classify("score", 0.5)), "y", "pred")
    cells = {(r["actual"], r["predicted"]): r for r in cm.collect()}
    assert len(cells) == 9
    assert cells[(None, None)]["n"] == 8 and cells[(1, 1)]["n"] == 4
    assert cells[(1, None)]["row_share"] == 1.0
    assert cells[(1, 1)]["col_share"] == pytest.approx(4 / 5)
