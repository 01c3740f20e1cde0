"""Evaluation reports: splits, thresholds, confusion matrices, curves and margin analysis.

The reports run on the county analysis table with its stratified split.  The
rural share stands in for a classifier score, so every curve and metric here is
defined by a plain expression of the data and can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.functions.expressions import abs_margin, complement, right_closed_bins
from votelens.operators import evaluation as ev
from votelens.operators import sampling
from votelens.operators.aggregates import class_counts as class_counts_of
from votelens.plans import recipe as R
from votelens.plans.shared import county_split, county_table, district_three_way_split, stand_in_scores
from votelens.sources.stages import StageStore

LABEL = R.LABEL
VARIANTS = ("rural", "white", "grad")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_split(spark, data_dir).select("fipscode", LABEL, "split")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_three_way_split(spark, data_dir).select("state", "district", "split")


def downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training rows plus all validation rows; the class counts go to a stage."""
    split = county_split(spark, data_dir).select("fipscode", LABEL, "split")
    out = sampling.downsample(split, ["fipscode"], LABEL, R.SPLIT_SEED)
    StageStore(spark, data_dir).write("downsample_class_counts", class_counts_of(out, "split", LABEL))
    return out


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = county_split(spark, data_dir).filter(F.col("split") == "train").select("fipscode", LABEL)
    out = sampling.bootstrap_weights(train, ["fipscode"], LABEL, bags=50, seed=1)
    return out.select("bag", "fipscode", LABEL, "weight")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_counts_of(county_split(spark, data_dir), "split", LABEL).select("split", LABEL, "rows", "share")


def remaining_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    taken = county_split(spark, data_dir).filter(F.col("split") == "train")
    return sampling.remaining_keys(county_table(spark, data_dir), taken, ["fipscode"])


def classify_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = stand_in_scores(spark, data_dir)
    return scores.select("fipscode", "split", LABEL, "score", ev.classify("score", 0.5).alias("pred"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(classify_threshold(spark, data_dir), LABEL, "pred", ["split"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(classify_threshold(spark, data_dir), LABEL, "pred", ["split"])


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tc = ev.threshold_counts(stand_in_scores(spark, data_dir), "score", LABEL, ["split"])
    return tc.select("split", "score", "tp", "fp", "pos", "neg")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(stand_in_scores(spark, data_dir), "score", LABEL, ["split"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_threshold(roc_curve(spark, data_dir), ["split"])


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.lift_curve(stand_in_scores(spark, data_dir), "score", LABEL, ["split"])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.log_loss(stand_in_scores(spark, data_dir), "score", LABEL, ["split"])


def variant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored three ways, stacked with a ``variant`` column."""
    valid = county_split(spark, data_dir).filter(F.col("split") == "valid")
    scores = {"rural": F.col("rural_prop"), "white": F.col("white_prop"), "grad": complement("grad_plus_prop")}
    parts = [valid.select("fipscode", LABEL, F.lit(v).alias("variant"), s.alias("score")) for v, s in scores.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    roc = ev.roc_curve(variant_scores(spark, data_dir), "score", LABEL, ["variant"])
    return roc.select("variant", "threshold", "sensitivity", "specificity", "auc")


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each variant at its tuned threshold; the settings table goes to a stage."""
    scored = variant_scores(spark, data_dir)
    roc = ev.roc_curve(scored, "score", LABEL, ["variant"])
    best = ev.best_threshold(roc, ["variant"]).select("variant", "threshold")
    settings = best.select("variant", "threshold", F.lit("higher score is class 1").alias("direction"))
    StageStore(spark, data_dir).write("comparison_settings", settings)
    preds = scored.join(F.broadcast(best), "variant").withColumn(
        "pred", ev.classify("score", F.col("threshold"), inclusive=True)
    )
    metrics = ev.binary_metrics(preds, LABEL, "pred", ["variant"])
    return ev.comparison_table(metrics, "variant", VARIANTS)


def margin_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with predicted class, error flag, probability, margin and margin bin."""
    valid = county_split(spark, data_dir).filter(F.col("split") == "valid")
    b, lo, hi = right_closed_bins(abs_margin("rep_prop", "dem_prop"), R.MARGIN_BREAKS)
    return valid.select(
        "state", "county", "fipscode", LABEL,
        F.col("rural_prop").alias("prob"),
        ev.classify("rural_prop", 0.5).alias("pred"),
        (ev.classify("rural_prop", 0.5) != F.col(LABEL)).alias("error"),
        abs_margin("rep_prop", "dem_prop").alias("margin"),
        b.alias("bin"), lo.alias("lower"), hi.alias("upper"),
    )


def margin_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = StageStore(spark, data_dir).write("margin_scored", margin_scored(spark, data_dir))
    per_bin = scored.groupBy("bin", "lower", "upper").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(1.0) - F.avg(F.col("error").cast("int"))).alias("correct_rate"),
    )
    total = scored.agg(F.count(F.lit(1)).alias("_all"))
    return per_bin.crossJoin(total).select(
        "bin", "lower", "upper", "rows", (F.col("rows") / F.col("_all")).alias("share"), "correct_rate"
    )
