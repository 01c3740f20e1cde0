"""Grouped aggregations: shares, winners, conditional-sum features, counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votelens.functions.expressions import nan_to_null, recode, row_argmax, row_sum


def group_shares(df: DataFrame, keys: Sequence[str | Column], parts: Mapping[str, str], total: str) -> DataFrame:
    """Per group, each part's sum over the total's sum (a ratio of sums, not a mean of ratios).

    ``parts`` maps output names to part columns.  A zero or NULL total gives NULL.
    """
    sums = {name: F.sum(c).alias(f"_s_{name}") for name, c in parts.items()}
    agg = df.groupBy(*keys).agg(*sums.values(), F.sum(total).alias("_s_total"))
    key_names = [k if isinstance(k, str) else agg.columns[i] for i, k in enumerate(keys)]
    return agg.select(
        *key_names,
        *[F.try_divide(F.col(f"_s_{name}").cast("double"), F.col("_s_total").cast("double")).alias(name)
          for name in parts],
    )


def label_winner(
    df: DataFrame,
    shares: Sequence[str],
    names: Sequence[str],
    positive: str,
    winner_col: str = "party_winner",
    label_col: str = "rep_won",
) -> DataFrame:
    """Name the largest share (first on a tie) and add a 0/1 label for ``positive``."""
    winner = row_argmax(shares, names)
    return df.withColumn(winner_col, winner).withColumn(
        label_col, (F.col(winner_col) == F.lit(positive)).cast("int")
    )


def observed_levels(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Values of ``col`` present, with their 1-based position in the declared level order."""
    position = recode(col, {v: i + 1 for i, v in enumerate(levels)})
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).select(
        col, position.cast("int").alias("position"), "rows"
    )


def share_of_total(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each value over the sum of the column, within ``by`` groups (on aggregated rows)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, F.try_divide(F.col(col).cast("double"), F.sum(col).over(w).cast("double")))


def class_counts(df: DataFrame, split: str, label: str) -> DataFrame:
    """Rows per (split, label) and their share of the split."""
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(counts, "rows", by=[split])


def cross_tab(df: DataFrame, row: str, col: str, levels: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Counts of ``row`` by ``col`` on the full level grid; empty cells read 0."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in levels for b in levels], [row, col])
    counts = df.groupBy(*by, row, col).agg(F.count(F.lit(1)).alias("n"))
    if by:
        groups = counts.select(*by).distinct()
        grid = groups.crossJoin(F.broadcast(grid))
    return grid.join(counts, [*by, row, col], "left").fillna(0, ["n"])


@dataclass(frozen=True)
class RatioFeature:
    """A feature: the sum of its cells over a denominator.

    ``denominator`` is another feature's name, a raw cell id, or ``None`` for 1.
    """

    name: str
    cells: tuple[str, ...]
    denominator: str | None = None


def cell_ids(table: str, numbers: Sequence[int]) -> tuple[str, ...]:
    """Cell ids ``<table>_<nnn>`` for cell numbers."""
    return tuple(f"{table}_{n:03d}" for n in numbers)


def spec_cells(spec: Sequence[RatioFeature]) -> list[str]:
    """Every cell a specification reads, in first-use order."""
    names = {f.name for f in spec}
    seen: dict[str, None] = {}
    for f in spec:
        for c in f.cells:
            seen.setdefault(c, None)
        if f.denominator and f.denominator not in names:
            seen.setdefault(f.denominator, None)
    return list(seen)


def pivot_cells(df: DataFrame, keys: Sequence[str], var_col: str, value_col: str, cells: Sequence[str],
                suffix: str = "") -> list[Column]:
    """Aggregate expressions that pick each cell's value per group.

    Exact repeated rows carry the same value, so ``max`` over the copies is
    that value (NULL when all are NULL, NaN when all are NaN) and no separate
    de-duplication shuffle is needed.
    """
    return [F.max(F.when(F.col(var_col) == F.lit(c), F.col(value_col))).alias(f"{c}{suffix}") for c in cells]


def ratio_features(df: DataFrame, spec: Sequence[RatioFeature], keep: Sequence[str] = ()) -> DataFrame:
    """Features over a row of pivoted cells (see :func:`pivot_cells`), plus the ``keep`` columns.

    A missing or NaN cell, or a zero denominator, makes the feature NULL.  The
    numerators are computed in one projection and the ratios in the next, so
    a numerator used as a denominator is referenced by name, not repeated.
    """
    names = {f.name for f in spec}
    raw_dens = sorted({f.denominator for f in spec if f.denominator and f.denominator not in names})
    nums = df.select(
        *keep,
        *[nan_to_null(F.col(d)).alias(f"_den_{d}") for d in raw_dens],
        *[nan_to_null(row_sum([nan_to_null(F.col(c)) for c in f.cells])).alias(f"_num_{f.name}") for f in spec],
    )
    out = []
    for f in spec:
        num = F.col(f"_num_{f.name}")
        if f.denominator is None:
            out.append(num.alias(f.name))
        else:
            den = F.col(f"_num_{f.denominator}") if f.denominator in names else F.col(f"_den_{f.denominator}")
            out.append(nan_to_null(F.try_divide(num, den)).alias(f.name))
    return nums.select(*keep, *out)
