"""Exact interpolated quantiles without holding a group's values in one task.

The quantile at ``p`` of ``n`` values is ``v[lo] + f * (v[hi] - v[lo])`` with
``lo = floor((n-1)p)``, ``hi = ceil((n-1)p)`` and ``f`` the fraction (linear
interpolation between order statistics, zero-based).

Selection works in three steps:

1. approximate bucket bounds per group (``percentile_approx``), and the rows'
   counts per (group, bucket) with each bucket's starting rank;
2. the buckets holding the wanted ranks;
3. exact ranks only for those buckets, by a running sum over their distinct
   values and counts, partitioned by (group, bucket).

Every step is a partial-then-final aggregation or a window over one bucket,
so no task ever holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votelens.functions.expressions import nan_to_null


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column",
            value: str = "value") -> DataFrame:
    """Stack numeric columns into ``(ids..., column, value)`` rows; NaN becomes NULL."""
    stacked = df.select(*ids, *[nan_to_null(c).alias(c) for c in cols])
    return stacked.unpivot(list(ids), list(cols), name, value)


def count_below(bounds: Column, v: Column, length: int) -> Column:
    """How many entries of the ascending array ``bounds`` (``length`` entries) are below ``v``.

    A binary search: about log2(length) steps per row instead of one comparison
    per entry.
    """
    steps = []
    step = 1
    while step <= length:
        steps.insert(0, step)
        step *= 2

    def advance(pos: Column, jump: Column) -> Column:
        nxt = pos + jump
        take = (nxt <= F.lit(length)) & (F.element_at(bounds, F.least(nxt, F.lit(length))) < v)
        return F.when(take, nxt).otherwise(pos)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), advance)


def exact_quantiles(long: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    buckets: int = 1024) -> DataFrame:
    """One row per (by..., p) with the interpolated quantile ``q`` of the non-NULL values."""
    by = list(by)
    vals = long.filter(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    qs = [i / buckets for i in range(1, buckets)]
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", qs, 4 * buckets).alias("_bounds")
    )
    bucketed = vals.join(F.broadcast(stats.select(*by, "_bounds")), by, "inner") if by else \
        vals.crossJoin(F.broadcast(stats.select("_bounds")))
    bucketed = bucketed.withColumn("_bk", count_below(F.col("_bounds"), F.col("_v"), buckets - 1)).drop("_bounds")
    counts = bucketed.groupBy(*by, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    before = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))

    probs_df = long.sparkSession.createDataFrame([(float(p),) for p in probs], "p double")
    targets = stats.select(*by, "_n").crossJoin(F.broadcast(probs_df)).withColumn(
        "_pos", (F.col("_n") - 1) * F.col("p")
    ).select(
        *by, "p", "_pos",
        F.floor("_pos").cast("long").alias("_lo"), F.ceil("_pos").cast("long").alias("_hi"),
    )
    ranks = targets.select(*by, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
    ranks = ranks.distinct()
    where = ranks.join(counts, by, "inner").filter(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_c"))
    ).select(*by, "_bk", "_rank")
    needed = where.select(*by, "_bk").distinct()
    # Equal values are folded before they are shuffled, so a frequent one is a single row with a count.
    folded = bucketed.join(F.broadcast(needed), [*by, "_bk"], "left_semi").groupBy(*by, "_bk", "_v").agg(
        F.count(F.lit(1)).alias("_times"))
    w = Window.partitionBy(*by, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = folded.join(F.broadcast(counts.select(*by, "_bk", "_start")), [*by, "_bk"]).withColumn(
        "_end", F.col("_start") + F.sum("_times").over(w))
    holds = (F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_times"))
    picked = ranked.join(F.broadcast(where), [*by, "_bk"]).filter(holds).select(*by, "_rank", "_v")
    # Both order statistics of every p from one join: a group has at most 2 * len(probs) picked rows.
    picked = picked.select(*[F.col(c).alias(f"_pk{i}") for i, c in enumerate(by)], "_rank", "_v")
    hit = (F.col("_rank") == F.col("_lo")) | (F.col("_rank") == F.col("_hi"))
    cond = [F.col(c) == F.col(f"_pk{i}") for i, c in enumerate(by)]
    both = targets.join(picked, cond, "inner").filter(hit) if by else targets.join(picked, hit, "inner")
    out = both.groupBy(*by, "p", "_pos", "_lo", "_hi").agg(
        F.max(F.when(F.col("_rank") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_rank") == F.col("_hi"), F.col("_v"))).alias("_vhi"),
    )
    frac = F.col("_pos") - F.col("_lo")
    return out.select(*by, "p", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("q"))


def quantile_columns(long: DataFrame, by: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles as named columns, one row per group: ``probs`` maps column names to p."""
    q = exact_quantiles(long, by, value, sorted(set(probs.values())))
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in probs.items()]
    )
