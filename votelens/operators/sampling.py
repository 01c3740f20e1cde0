"""Reproducible exact-count sampling by seeded key hashes.

Every row gets a rank key: the first 15 hex digits of ``md5("<salt><seed>:<key>")``
then the key itself.  Within a stratum, rows are ordered by that rank key and
the first ``cut`` rows get the first label, and so on.  The result depends on
the seed and the keys only, never on partitioning or row order, and the counts
are exact (unlike ``randomSplit`` or ``sampleBy``).

A global order within a stratum would put a whole class in one task.
Instead the hash range is cut into fixed buckets: one small aggregation counts
rows per (stratum, bucket), a window over those few counts gives each bucket's
starting rank, and the rank within a bucket comes from a window partitioned by
(stratum, bucket).  Hash buckets are uniform, so the work spreads evenly over
tasks whatever the class sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votelens.functions.expressions import hash_rank_value, hash_unit
from votelens.operators.joins import broadcast_if_small

HASH_BITS = 60

# cuts(n, m) -> cumulative cut positions, where n is the stratum's row count
# and m the smallest stratum's row count.
CutRule = Callable[[Column, Column], Sequence[Column]]


def rank_assign(
    df: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    seed: int,
    cuts: CutRule,
    labels: Sequence[str],
    out: str = "split",
    salt: str = "",
    bucket_bits: int = 12,
) -> DataFrame:
    """Label each row by its hash rank within its stratum.

    A row of rank ``r`` (0-based) gets ``labels[i]`` where ``i`` is the number
    of cut positions at or below ``r``.
    """
    if len(labels) < 1:
        raise ValueError("need at least one label")
    strata = list(strata)
    rows = df.withColumn("_h", hash_rank_value(seed, *keys, salt=salt)).withColumn(
        "_b", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits).cast("int")
    )
    counts = rows.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    by_stratum = Window.partitionBy(*strata) if strata else Window.partitionBy()
    before = by_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_start", F.coalesce(F.sum("_nb").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_nb").over(by_stratum)
    )
    everyone = Window.partitionBy()
    counts = counts.withColumn("_m", F.min("_n").over(everyone)).select(
        *strata, "_b", "_start", *[c.alias(f"_cut{i}") for i, c in enumerate(cuts(F.col("_n"), F.col("_m")))]
    )
    n_cuts = len(labels) - 1
    counts = broadcast_if_small(counts, 2_000_000)
    joined = rows.join(counts, [*strata, "_b"], "inner")
    within = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    rank = F.col("_start") + F.row_number().over(within) - 1
    position = F.lit(0)
    for i in range(n_cuts):
        position = position + (rank >= F.col(f"_cut{i}")).cast("int")
    label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
    out_df = joined.withColumn(out, F.element_at(label_map, position))
    return out_df.drop("_h", "_b", "_start", *[f"_cut{i}" for i in range(n_cuts)])


def stratified_split(df: DataFrame, key: Sequence[str], label: str, ratio: float, seed: int,
                     labels: Sequence[str] = ("train", "valid"), out: str = "split") -> DataFrame:
    """Exactly ``round_half_even(ratio * n)`` rows of each class get the first label."""
    return rank_assign(
        df, key, [label], seed, lambda n, m: [F.bround(F.lit(ratio) * n, 0)], labels, out=out,
    )


def three_way_split(df: DataFrame, key: Sequence[str], ratios: tuple[float, float], seed: int,
                    labels: Sequence[str] = ("train", "valid", "test"), out: str = "split") -> DataFrame:
    """Unstratified: ``floor(r1 n)`` rows, then ``floor(r2 n)``, then the rest."""
    r1, r2 = ratios

    def cuts(n: Column, m: Column) -> list[Column]:
        first = F.floor(F.lit(r1) * n)
        return [first, first + F.floor(F.lit(r2) * n)]

    return rank_assign(df, key, [], seed, cuts, labels, out=out)


def downsample(df: DataFrame, key: Sequence[str], label: str, seed: int, split: str = "split",
               train: str = "train") -> DataFrame:
    """Cut every class of the ``train`` rows to the smallest class's count; other rows pass through."""
    training = df.filter(F.col(split) == train)
    kept = rank_assign(
        training.drop(split), key, [label], seed, lambda n, m: [m], ["keep", "drop"], out="_keep",
        salt="downsample:",
    ).filter(F.col("_keep") == "keep").drop("_keep").withColumn(split, F.lit(train))
    return kept.select(*df.columns).unionByName(df.filter(F.col(split) != train))


def poisson_weight(u: Column, rate: Column, max_count: int = 30) -> Column:
    """Inverse Poisson CDF: the draw count of a bootstrap row from a uniform ``u`` and a rate.

    Counts the k in 0..max_count-1 with ``u >= P(X <= k)``; one ``aggregate``
    over a short sequence keeps the expression small.
    """
    first = F.exp(-rate)
    init = F.struct(first.alias("term"), first.alias("cdf"), F.lit(0).alias("n"))

    def step(acc: Column, k: Column) -> Column:
        term = acc["term"] * rate / k.cast("double")
        return F.struct(
            term.alias("term"),
            (acc["cdf"] + term).alias("cdf"),
            (acc["n"] + (u >= acc["cdf"]).cast("int")).alias("n"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(max_count)), init, step, lambda acc: acc["n"])


def bootstrap_weights(df: DataFrame, key: Sequence[str], label: str, bags: int, seed: int,
                      balanced: bool = True) -> DataFrame:
    """One row per (bag, row) with a Poisson draw count.

    With ``balanced`` each class draws at rate ``minority / class size``, so
    every bag takes the minority count from each class in expectation; else
    every row draws at rate 1 (a plain bootstrap).  Weights depend only on
    seed, bag and key.  A weight of 0 marks the row out of bag.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_rate", F.min("_n").over(Window.partitionBy()) / F.col("_n") if balanced
                             else F.lit(1.0))
    rows = df.join(broadcast_if_small(sizes.select(label, "_rate"), 100_000), label)
    bagged = rows.withColumn("bag", F.explode(F.sequence(F.lit(1), F.lit(bags))))
    u = hash_unit(seed, F.col("bag"), *key, salt="bag:")
    return bagged.withColumn("weight", poisson_weight(u, F.col("_rate"))).drop("_rate")


def remaining_keys(df: DataFrame, taken: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct keys of ``df`` not among ``taken``."""
    return df.select(*key).join(taken.select(*key), list(key), "left_anti").distinct()
