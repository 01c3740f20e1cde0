"""Descriptive statistics and feature screening, all features in one pass where possible.

Wide statistics are computed on a long ``(column, value)`` stack: one grouped
aggregation serves every feature, the stack is folded by partial aggregation
before the shuffle, and the generated code stays small however many features
there are.  Results are small long-format DataFrames, one row per feature (or
feature and group).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.functions.expressions import nan_to_null
from votelens.operators import distributions as D
from votelens.operators.evaluation import auc_from_counts, threshold_counts
from votelens.operators.quantiles import quantile_columns, to_long
from votelens.operators.sums import matrix, sum_arrays


def describe_schema(df: DataFrame) -> DataFrame:
    """Each column's 1-based position, name and simple type, with the table's row count."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = spark.createDataFrame(fields, "position int, column string, spark_type string")
    return schema.crossJoin(df.agg(F.count(F.lit(1)).alias("rows")))


def rank_by(df: DataFrame, value: str, name_col: str = "column", out: str = "rank", descending: bool = True,
            by: Sequence[str] = ()) -> DataFrame:
    """Rank rows of a small per-feature table; ties by name ascending."""
    order = (F.desc_nulls_last(value) if descending else F.asc_nulls_last(value))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order, F.asc(name_col))
    return df.withColumn(out, F.row_number().over(w))


def profile_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing count, complete rate, mean, sample sd and the five quartile points per column."""
    long = to_long(df, cols)
    basic = long.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )
    qs = quantile_columns(long, ["column"], "value",
                          {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0})
    return basic.join(qs, "column", "left").select(
        "column", "n_missing", (F.lit(1.0) - F.col("n_missing") / F.col("_rows")).alias("complete_rate"),
        "mean", "sd", "p0", "p25", "p50", "p75", "p100",
    )


def profile_categorical(df: DataFrame, cols: Sequence[str], top: int = 4) -> DataFrame:
    """Missing, distinct, empty, length range and the most frequent values of text columns."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    basic = long.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_if(F.trim(F.col("value")) == "").alias("n_empty"),
        F.min(F.char_length("value")).alias("min_len"),
        F.max(F.char_length("value")).alias("max_len"),
    )
    freq = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    ranked = freq.withColumn("_r", F.row_number().over(w))
    tops = ranked.filter(F.col("_r") <= top).groupBy("column").agg(
        F.array_sort(F.collect_list(F.struct("_r", F.concat_ws(": ", "value", F.col("n").cast("string")).alias("t"))))
        .alias("_tops")
    ).select("column", F.array_join(F.transform("_tops", lambda s: s["t"]), ", ").alias("top_counts"))
    uniq = freq.groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
    return basic.join(uniq, "column", "left").join(tops, "column", "left").select(
        "column", "n_missing", F.coalesce("n_unique", F.lit(0)).alias("n_unique"), "n_empty",
        F.col("min_len").cast("int"), F.col("max_len").cast("int"), "top_counts",
    )


def central_moments(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """n, sum, mean, sample variance, and skewness and kurtosis standardised by the sample sd.

    Two passes: the mean first, then the central sums, which stays accurate
    for values far from zero.
    """
    by = list(by)
    vals = long.filter(F.col(value).isNotNull())
    first = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("nobs"), F.sum(value).alias("sum"),
                                  F.avg(value).alias("mean"))
    joined = vals.join(F.broadcast(first.select(*by, "mean")), by, "inner") if by else vals.crossJoin(
        F.broadcast(first.select("mean")))
    d = F.col(value) - F.col("mean")
    second = joined.groupBy(*by).agg(F.sum(d * d).alias("_m2"), F.sum(d * d * d).alias("_m3"),
                                     F.sum(d * d * d * d).alias("_m4"))
    out = first.join(second, by, "inner") if by else first.crossJoin(second)
    n = F.col("nobs").cast("double")
    var = F.try_divide(F.col("_m2"), n - 1)
    s = F.sqrt(var)
    skew = F.try_divide(F.col("_m3") / n, s * s * s)
    kurt = F.try_divide(F.col("_m4") / n, var * var) - 3
    zero = (F.col("_m2") <= 0) | var.isNull()
    return out.select(
        *by, "nobs", "sum", "mean", var.alias("variance"), s.alias("stdev"),
        F.when(zero, None).otherwise(nan_to_null(skew)).alias("skewness"),
        F.when(zero, None).otherwise(nan_to_null(kurt)).alias("kurtosis"),
    )


def moment_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, range, quartiles, sum, mean with standard error and 95% limits, variance, skewness, kurtosis."""
    long = to_long(df, cols)
    nas = long.groupBy("column").agg(F.count_if(F.col("value").isNull()).alias("nas"),
                                     F.min("value").alias("minimum"), F.max("value").alias("maximum"))
    mom = central_moments(long, ["column"])
    qs = quantile_columns(long, ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    base = nas.join(mom, "column", "left").join(qs, "column", "left")
    base = base.withColumn("se_mean", F.col("stdev") / F.sqrt(F.col("nobs")))

    def limits(batches):
        for pdf in batches:
            t = D.t_quantile(0.975, pdf["nobs"].to_numpy(dtype=float) - 1)
            pdf["lcl_mean"] = pdf["mean"] - t * pdf["se_mean"]
            pdf["ucl_mean"] = pdf["mean"] + t * pdf["se_mean"]
            yield pdf

    schema = T.StructType(base.schema.fields + [T.StructField("lcl_mean", T.DoubleType()),
                                                T.StructField("ucl_mean", T.DoubleType())])
    done = base.mapInPandas(limits, schema)
    return done.select(
        "column", F.coalesce("nobs", F.lit(0)).alias("nobs"), "nas", "minimum", "maximum", "q1", "median", "q3",
        "sum", "mean", "se_mean", "lcl_mean", "ucl_mean", "variance", "stdev", "skewness", "kurtosis",
    )


def welch_screen(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Two-sample Welch t-test of each column between label 0 and label 1, ranked by p-value."""
    long = to_long(df, cols, ids=[label]).filter(F.col("value").isNotNull())
    g = long.groupBy("column").agg(
        *[f(F.when(F.col(label) == k, F.col("value"))).alias(f"{n}{k}")
          for k in (0, 1) for n, f in (("mean", F.avg), ("var", F.var_samp), ("n", F.count))]
    )
    a = F.col("var0") / F.col("n0")
    b = F.col("var1") / F.col("n1")
    g = g.select(
        "column", "mean0", "mean1",
        F.try_divide(F.col("mean0") - F.col("mean1"), F.sqrt(a + b)).alias("t"),
        F.try_divide((a + b) * (a + b), a * a / (F.col("n0") - 1) + b * b / (F.col("n1") - 1)).alias("df"),
    )

    def pvalues(batches):
        for pdf in batches:
            p = D.t_two_sided_p(pdf["t"].to_numpy(dtype=float), pdf["df"].to_numpy(dtype=float))
            pdf["p_value"] = np.where(np.isnan(p), None, p)
            yield pdf

    schema = T.StructType(g.schema.fields + [T.StructField("p_value", T.DoubleType())])
    done = g.mapInPandas(pvalues, schema)
    return rank_by(done, "p_value", descending=False)


def auc_screen(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """AUC of each column alone as a score of ``label`` (ties count half), as max(A, 1 - A), ranked."""
    long = to_long(df, cols, ids=[label]).filter(F.col("value").isNotNull())
    tc = threshold_counts(long, "value", label, ["column"])
    auc = auc_from_counts(tc, ["column"]).select("column", F.greatest("auc", 1 - F.col("auc")).alias("auc"))
    return rank_by(auc, "auc")


def binned_auc_screen(df: DataFrame, cols: Sequence[str], label: str, bins: int = 4096) -> DataFrame:
    """Approximate single-feature AUC from equal-width bins of each column, for very large inputs.

    Rows are folded into (column, bin) class counts by one partial aggregation;
    ties within a bin count one half, so the error is bounded by the mass of
    label pairs that share a bin.
    """
    long = to_long(df, cols, ids=[label]).filter(F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = long.join(F.broadcast(rng), "column").withColumn(
        "score", F.when(width > 0, F.least(F.floor((F.col("value") - F.col("_lo")) / width), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("double")
    )
    tc = threshold_counts(binned, "score", label, ["column"])
    auc = auc_from_counts(tc, ["column"]).select("column", F.greatest("auc", 1 - F.col("auc")).alias("auc"))
    return rank_by(auc, "auc")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) of every column in one aggregation."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    probs = sorted(probs)
    agg = long.groupBy("column").agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select("column", F.inline(pairs))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values are present.

    Tasks add up blocks of products, first of presence and values for the means, then of the centred
    values, so no row is copied for its pairs.  A constant column gives NULL.
    """
    cols, size = list(cols), len(cols)
    rows = df.select(*(nan_to_null(c).alias(c) for c in cols))

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch, cols)
        return np.concatenate([np.isfinite(x).sum(axis=0), np.nansum(x, axis=0)])

    present, sums = np.split(sum_arrays(rows, totals, 2 * size), 2)
    means = sums / np.maximum(present, 1)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch, cols) - means
        there = np.isfinite(x).astype(float)
        x = np.nan_to_num(x)
        return np.concatenate([block.ravel() for block in (there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x)])

    n, own, squares, both = sum_arrays(rows, products, 4 * size * size).reshape(4, size, size)
    n = np.maximum(n, 1)  # own[i, j] sums column i over the rows where column j is present
    spread = squares - own * own / n
    spread = np.where(spread > 1e-9 * squares, spread, 0)
    scale = np.sqrt(spread * spread.T)
    r = np.clip((both - own * own.T / n) / np.where(scale > 0, scale, np.inf), -1, 1)
    pairs = [(x, y, float(r[i, j]) if scale[i, j] > 0 else None) for i, x in enumerate(cols) for j, y in enumerate(cols)]
    return df.sparkSession.createDataFrame(pairs, "x string, y string, r double")


def correlation_order(corr: DataFrame, anchor: str) -> DataFrame:
    """Variables ordered by their signed correlation with ``anchor`` (the anchor first)."""
    rows = corr.filter(F.col("x") == anchor).select(F.col("y").alias("variable"), F.col("r").alias("r_label"))
    first = F.when(F.col("variable") == anchor, 0).otherwise(1)
    w = Window.partitionBy().orderBy(first, F.desc_nulls_last("r_label"), "variable")
    return rows.withColumn("position", F.row_number().over(w))


def with_groups(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Long ``(column, grp, value)`` rows: every value once under 'all' and once under its label."""
    long = to_long(df, cols, ids=[label]).filter(F.col("value").isNotNull())
    return long.select("column", F.explode(F.array(F.lit("all"), F.col(label).cast("string"))).alias("grp"),
                       "value").filter(F.col("grp").isNotNull())


def box_stats(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Quartiles, whiskers, outlier count, notch and mean per column, overall and per class."""
    long = with_groups(df, cols, label)
    by = ["column", "grp"]
    qs = quantile_columns(long, by, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*by, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"),
                       (F.col("q3") + 1.5 * iqr).alias("_uf"))
    inside = (F.col("value") >= F.col("_lf")) & (F.col("value") <= F.col("_uf"))
    agg = long.join(F.broadcast(fences), by).groupBy(*by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("value"))).alias("lower"),
        F.max(F.when(inside, F.col("value"))).alias("upper"),
        F.count_if(~inside).alias("n_outliers"),
        F.avg("value").alias("mean"),
    )
    half = 1.58 * (F.col("q3") - F.col("q1")) / F.sqrt(F.col("n"))
    return agg.select(*by, "n", "q1", "median", "q3", "lower", "upper", "n_outliers",
                      (F.col("median") - half).alias("notch_lo"), (F.col("median") + half).alias("notch_hi"),
                      "mean")


def _kernel_sums(points: int):
    """Per column and group the sum of all values' kernels at every grid point, for the rows of a task."""
    def run(batches):
        sums: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            for key, part in pdf.groupby(["column", "grp"], dropna=False):
                grid = part["_lo"].iloc[0] + np.arange(points) * part["_step"].iloc[0]
                for at in range(0, len(part), 1024):
                    values = part["value"].to_numpy()[at: at + 1024, None]
                    kernels = np.exp(-(((grid - values) / part["bandwidth"].iloc[0]) ** 2) / 2).sum(axis=0)
                    sums[key] = sums.get(key, 0.0) + kernels
        for (column, grp), total in sums.items():
            yield pd.DataFrame({"column": column, "grp": grp, "_i": np.arange(points, dtype=np.int32), "_k": total})
    return run


def density_curve(df: DataFrame, cols: Sequence[str], label: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from each group's minimum to maximum.

    The bandwidth is ``0.9 * min(sd, iqr / 1.34) * n^-0.2``.  Every value adds to every
    grid point; tasks sum their own rows first, so only grid-sized sums are shuffled.
    """
    long = with_groups(df, cols, label)
    by = ["column", "grp"]
    qs = quantile_columns(long, by, "value", {"_q1": 0.25, "_q3": 0.75})
    basic = long.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_sd"),
                                  F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    spread = F.least(F.col("_sd"), (F.col("_q3") - F.col("_q1")) / 1.34)
    params = basic.join(qs, by).select(
        *by, "_n", "_lo", "_hi",
        (0.9 * spread * F.pow(F.col("_n").cast("double"), -0.2)).alias("bandwidth"),
        ((F.col("_hi") - F.col("_lo")) / (points - 1)).alias("_step"),
    )
    rows = long.join(F.broadcast(params), by)
    h, step = F.col("bandwidth"), F.col("_step")
    near = rows.filter((h > 0) & (step > 0)).select(*by, F.col("value").cast("double"), "bandwidth", F.col("_lo").cast("double"), "_step")
    schema = T.StructType([*near.select(*by).schema.fields, T.StructField("_i", T.IntegerType()), T.StructField("_k", T.DoubleType())])
    sums = near.mapInPandas(_kernel_sums(points), schema).groupBy(*by, "_i").agg(F.sum("_k").alias("_k"))
    grid = params.select(*by, "_n", "_lo", "_step", "bandwidth",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i"))
    out = grid.join(sums, [*by, "_i"], "left")
    norm = F.col("_n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return out.select(
        *by, (F.col("_i") + 1).alias("i"), (F.col("_lo") + F.col("_i") * F.col("_step")).alias("x"),
        F.try_divide(F.coalesce(F.col("_k"), F.lit(0.0)), norm).alias("density"), "bandwidth",
    )

