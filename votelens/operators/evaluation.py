"""Classifier evaluation on any scored table, optionally per group (split, variant, model...).

Curves need the rows in score order.  A window over a whole group would put
that group in one task, so ordered sums use :func:`running_totals_desc`:
score buckets from approximate quantiles, per-bucket totals, bucket offsets
broadcast back, and windows only within (group, bucket).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votelens.functions.expressions import col_
from votelens.operators.joins import broadcast_if_small
from votelens.operators.quantiles import count_below

METRICS = ("accuracy", "misc", "f1", "sensitivity", "specificity", "precision", "auc_hard")


def classify(score: str | Column, threshold: float | Column, inclusive: bool = False) -> Column:
    """0/1 prediction: 1 when score > threshold (>= when inclusive); NULL score gives NULL."""
    s = col_(score)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return ((s >= t) if inclusive else (s > t)).cast("int")


def confusion_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN and TN per group, in one aggregation."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, misclassification, F1, sensitivity, specificity, precision and hard-label AUC."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    acc = _ratio(tp + tn, tp + fp + fn + tn)
    sens = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    return counts.select(
        "*",
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("misc"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        _ratio(tp, tp + fp).alias("precision"),
        ((sens + spec) / 2).alias("auc_hard"),
    )


def binary_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    return metrics_from_counts(confusion_counts(df, label, pred, by))


def error_rate(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(F.avg((F.col(label) != F.col(pred)).cast("int")).alias("error"))


def confusion_matrix(df: DataFrame, label: str, pred: str, by: Sequence[str] = (),
                     levels: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts of actual by predicted with margin totals (NULL level), and overall, row and column shares.

    Empty cells read 0; a share is NULL where its divisor is 0.
    """
    spark = df.sparkSession
    rows = df.filter(F.col(label).isNotNull() & F.col(pred).isNotNull())
    cube = rows.cube(*by, label, pred).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(c).alias(f"_g_{c}") for c in by]
    )
    for c in by:
        cube = cube.filter(F.col(f"_g_{c}") == 0).drop(f"_g_{c}")
    cube = cube.withColumnsRenamed({label: "actual", pred: "predicted"})
    lv = list(levels) + [None]
    grid = spark.createDataFrame([(a, b) for a in lv for b in lv], "actual int, predicted int")
    groups = rows.select(*by).distinct() if by else None
    if groups is not None:
        grid = groups.crossJoin(F.broadcast(grid))
    full = grid.join(cube, [*[grid[c].eqNullSafe(cube[c]) for c in by],
                            grid["actual"].eqNullSafe(cube["actual"]),
                            grid["predicted"].eqNullSafe(cube["predicted"])], "left")
    full = full.select(*[grid[c] for c in by], grid["actual"], grid["predicted"],
                       F.coalesce(cube["n"], F.lit(0)).alias("n"))
    g = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum(F.when(F.col("actual").isNull() & F.col("predicted").isNull(), F.col("n"))).over(g)
    row_total = F.sum(F.when(F.col("predicted").isNull(), F.col("n"))).over(Window.partitionBy(*by, "actual"))
    col_total = F.sum(F.when(F.col("actual").isNull(), F.col("n"))).over(Window.partitionBy(*by, "predicted"))
    return full.select(
        *by, "actual", "predicted", "n",
        _ratio(F.col("n"), total).alias("overall_share"),
        _ratio(F.col("n"), row_total).alias("row_share"),
        _ratio(F.col("n"), col_total).alias("col_share"),
    )


def running_totals_desc(df: DataFrame, order: str, values: Sequence[str], by: Sequence[str] = (),
                        buckets: int = 256) -> DataFrame:
    """Running sums of ``values`` over rows with ``order`` at or above each row's, highest first,
    plus ``_next`` (the next lower ``order`` value in the group, NULL at the bottom).

    ``order`` must be unique within a group (aggregate to distinct values first).
    Work is spread over (group, bucket) windows; only per-bucket totals and
    bounds, at most ``groups * buckets`` rows, are broadcast.
    """
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*by).agg(F.percentile_approx(order, probs, 10 * buckets).alias("_bounds"))
    rows = df.join(broadcast_if_small(bounds, 1_000_000), by, "inner") if by else df.crossJoin(
        F.broadcast(bounds))
    rows = rows.withColumn("_bk", count_below(F.col("_bounds"), F.col(order), buckets - 1)).drop("_bounds")
    totals = rows.groupBy(*by, "_bk").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in values], F.max(order).alias("_bmax")
    )
    above = Window.partitionBy(*by).orderBy(F.desc("_bk")).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*by).orderBy(F.desc("_bk"))
    totals = totals.select(
        *by, "_bk",
        *[F.coalesce(F.sum(f"_t_{v}").over(above), F.lit(0)).alias(f"_o_{v}") for v in values],
        F.lead("_bmax").over(lower).alias("_below_max"),
    )
    joined = rows.join(broadcast_if_small(totals, 2_000_000), [*by, "_bk"], "inner")
    w = Window.partitionBy(*by, "_bk").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*by, "_bk").orderBy(F.desc(order))
    out = joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.sum(v).over(w)).alias(f"cum_{v}") for v in values],
        F.coalesce(F.lead(order).over(nxt), F.col("_below_max")).alias("_next"),
    )
    return out


def threshold_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score: TP and FP at ``score >= s``, with the group's positives and negatives."""
    by = list(by)
    rows = df.filter(F.col(score).isNotNull() & ~F.isnan(score))
    per_score = rows.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q")
    )
    cum = running_totals_desc(per_score, "score", ["_p", "_q"], by)
    totals = per_score.groupBy(*by).agg(F.sum("_p").alias("pos"), F.sum("_q").alias("neg"))
    cum = cum.join(broadcast_if_small(totals, 1_000_000), by, "inner") if by else cum.crossJoin(
        F.broadcast(totals))
    return cum.select(
        *by, "score",
        F.col("cum__p").alias("tp"), F.col("cum__q").alias("fp"), "pos", "neg",
        F.col("_p").alias("pos_at"), F.col("_q").alias("neg_at"), F.col("_next").alias("next_score"),
    )


def auc_from_counts(tc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """P(score of a positive > score of a negative) + half P(equal), from threshold counts."""
    above = F.col("tp") - F.col("pos_at")
    return tc.groupBy(*by).agg(
        _ratio(F.sum(F.col("neg_at") * (above + F.col("pos_at") * 0.5)),
               F.first("pos") * F.first("neg")).alias("auc")
    )


def roc_curve(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Sensitivity and specificity at -inf, each midpoint of adjacent distinct scores, and +inf,
    with class 1 when score > threshold; the AUC on every row."""
    by = list(by)
    tc = threshold_counts(df, score, label, by)
    mids = tc.select(
        *by,
        F.coalesce((F.col("score") + F.col("next_score")) / 2, F.lit(-math.inf)).alias("threshold"),
        _ratio(F.col("tp"), F.col("pos")).alias("sensitivity"),
        (F.lit(1.0) - _ratio(F.col("fp"), F.col("neg"))).alias("specificity"),
    )
    groups = tc.select(*by).distinct() if by else tc.limit(1).select()
    top = groups.select(*by, F.lit(math.inf).alias("threshold"), F.lit(0.0).alias("sensitivity"),
                        F.lit(1.0).alias("specificity"))
    curve = mids.unionByName(top)
    auc = auc_from_counts(tc, by)
    return curve.join(auc, by, "inner") if by else curve.crossJoin(auc)


def best_threshold(roc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The finite threshold nearest the top-left corner; ties go to the lowest threshold."""
    dist = (F.lit(1.0) - F.col("sensitivity")) ** 2 + (F.lit(1.0) - F.col("specificity")) ** 2
    finite = roc.filter(F.abs(F.col("threshold")) != F.lit(math.inf)).withColumn("distance", dist)
    best = finite.groupBy(*by).agg(
        F.min_by(F.struct("threshold", "sensitivity", "specificity", "distance"),
                 F.struct("distance", "threshold")).alias("_b")
    )
    return best.select(*by, "_b.threshold", "_b.sensitivity", "_b.specificity", "_b.distance")


def lift_curve(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Lift against the rate of positive predictions, at each distinct score."""
    tc = threshold_counts(df, score, label, by)
    rpp = _ratio(F.col("tp") + F.col("fp"), F.col("pos") + F.col("neg"))
    return tc.select(*by, "score", rpp.alias("rpp"),
                     F.try_divide(_ratio(F.col("tp"), F.col("pos")), rpp).alias("lift"))


def log_loss(df: DataFrame, score: str, label: str, by: Sequence[str] = (), eps: float = 1e-7,
             cutoff: float = 0.5) -> DataFrame:
    """Mean cross-entropy of clipped probabilities, and accuracy at ``score > cutoff``."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    ce = -(y * F.log(p) + (F.lit(1) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ce).alias("loss"),
        F.avg(((F.col(score) > cutoff).cast("int") == y).cast("int")).alias("accuracy"),
    )


def metrics_long(metrics: DataFrame, ids: Sequence[str], names: Sequence[str] = METRICS) -> DataFrame:
    """One row per (ids..., metric) with its value."""
    return metrics.unpivot(list(ids), list(names), "metric", "value")


def comparison_table(metrics: DataFrame, variant: str, variants: Sequence[str], digits: int = 3,
                     names: Sequence[str] = METRICS) -> DataFrame:
    """Metric rows by variant columns, rounded half to even."""
    long = metrics_long(metrics.select(variant, *names), [variant], names)
    wide = long.groupBy("metric").pivot(variant, list(variants)).agg(F.first("value"))
    return wide.select("metric", *[F.bround(F.col(v), digits).alias(v) for v in variants])
