"""Join operators with explicit, checked strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unhinted, and Spark's adaptive execution chooses the join from measured
    sizes instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_on_code(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Join on differently named code columns, both read as long integers; the right key is dropped."""
    l2 = left.withColumn("_jk", F.col(left_key).try_cast("long"))
    r2 = right.withColumn("_jk", F.col(right_key).try_cast("long")).drop(right_key)
    return l2.join(r2, "_jk", how).drop("_jk")


def reconcile(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Full join that records where each key came from in ``_status``:
    ``both``, ``left_only`` or ``right_only``."""
    on = [on] if isinstance(on, str) else list(on)
    l2 = left.withColumn("_in_left", F.lit(True))
    r2 = right.withColumn("_in_right", F.lit(True))
    joined = l2.join(r2, on, "full")
    status = (
        F.when(F.col("_in_left") & F.col("_in_right"), F.lit("both"))
        .when(F.col("_in_left"), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return joined.withColumn("_status", status).drop("_in_left", "_in_right")


def keep_sampled(df: DataFrame, sample: DataFrame, key: Sequence[str], split: str = "split",
                 keep_split: str = "valid") -> DataFrame:
    """Rows of ``df`` whose key is in ``sample``, plus all rows of ``keep_split``."""
    kept = df.filter(F.col(split) != keep_split).join(sample.select(*key), list(key), "left_semi")
    return kept.unionByName(df.filter(F.col(split) == keep_split))
