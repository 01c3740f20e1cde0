"""Fitted column transforms: Box-Cox powers, standardisation and dummy coding.

Fitting aggregates; applying is a projection of built-in expressions, so a
fitted transform adds no shuffle to the plans that use it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votelens.functions.expressions import nan_to_null
from votelens.operators.sums import matrix, sum_arrays

# The Box-Cox power grid: -2.0, -1.9, ..., 2.0.
LAMBDA_STEPS = 41


def boxcox_fit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the power on the grid that maximises the Box-Cox profile log-likelihood.

    The criterion is ``-n/2 ln(var_pop(z)) + (lambda - 1) sum(ln x)`` with
    ``z = (x^lambda - 1)/lambda`` (``ln x`` at 0); ties go to the smaller power.
    A column with a value at or below 0, or fewer than 3 distinct values, gets
    no power and transform ``none``.  Tasks add up the values of all columns and
    powers, once for the means of ``z`` and once for its variances.
    """
    cols = list(cols)
    rows = df.select(*(nan_to_null(c).alias(c) for c in cols))
    found = rows.agg(*(f(c).alias(f"{name}_{c}") for c in cols for name, f in (("lo", F.min), ("hi", F.max)))).first()
    bounds = {c: (found[f"lo_{c}"], found[f"hi_{c}"]) for c in cols if (found[f"lo_{c}"] or 0) > 0}
    powers = np.round(-2.0 + 0.1 * np.arange(LAMBDA_STEPS), 1)
    size = LAMBDA_STEPS + 3

    def transformed(batch: pa.RecordBatch, c: str) -> tuple[np.ndarray, np.ndarray]:
        x = matrix(batch, [c])[:, 0]
        x = x[np.isfinite(x)]
        return x, np.column_stack([np.log(x) if p == 0 else (x ** p - 1) / p for p in powers])

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        parts = []
        for c, (lo, hi) in bounds.items():
            x, z = transformed(batch, c)
            parts.append([len(x), np.log(x).sum(), ((x > lo) & (x < hi)).sum(), *z.sum(axis=0)])
        return np.concatenate(parts)

    best: dict[str, float] = {}
    if bounds:
        first = dict(zip(bounds, sum_arrays(rows, sums, size * len(bounds)).reshape(-1, size)))
        means = {c: part[3:] / part[0] for c, part in first.items()}
        squares = sum_arrays(rows, lambda batch: np.concatenate(
            [((transformed(batch, c)[1] - means[c]) ** 2).sum(axis=0) for c in means]), LAMBDA_STEPS * len(means))
        for (c, (n, logs, middle, *_)), spread in zip(first.items(), squares.reshape(-1, LAMBDA_STEPS)):
            if middle:
                best[c] = float(powers[np.argmax(-n / 2 * np.log(spread / n) + (powers - 1) * logs)])
    kind = lambda p: "log" if abs(p) < 0.15 else "none" if abs(p - 1) < 0.15 else "power"  # the grid has steps of 0.1
    return df.sparkSession.createDataFrame([(c, best.get(c), kind(best[c]) if c in best else "none") for c in cols],
                                           "column string, lambda double, transform string")


def boxcox_expression(c: str, lam: float | None, transform: str) -> Column:
    x = nan_to_null(c)
    if transform == "log":
        return F.when(x > 0, F.log(x)).alias(c)
    if transform == "power" and lam is not None:
        return F.when(x > 0, (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)).alias(c)
    return F.col(c).alias(c)


def boxcox_apply(df: DataFrame, powers: DataFrame) -> DataFrame:
    """Apply fitted powers: ``ln x`` for log, ``(x^lambda - 1)/lambda`` for power; a value
    at or below 0 in a transformed column becomes NULL; other columns pass through.

    The fitted table has one row per column, so it is read to the driver and
    turned into column expressions.
    """
    fitted = {r["column"]: (r["lambda"], r["transform"]) for r in powers.collect()}
    return df.select(*[boxcox_expression(c, *fitted[c]) if c in fitted else F.col(c) for c in df.columns])


def standardize(df: DataFrame, cols: Sequence[str], fit_on: Column | None = None) -> DataFrame:
    """Centre and scale columns by the mean and sample sd of the rows where ``fit_on`` holds.

    The means and sds form one row, joined back by a broadcast cross join; a
    zero sd gives NULL.
    """
    rows = df if fit_on is None else df.filter(fit_on)
    stats = rows.agg(*[F.avg(nan_to_null(c)).alias(f"_mu_{c}") for c in cols],
                     *[F.stddev_samp(nan_to_null(c)).alias(f"_sd_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    out = [F.try_divide(nan_to_null(c) - F.col(f"_mu_{c}"), F.when(F.col(f"_sd_{c}") != 0, F.col(f"_sd_{c}")))
           .alias(c) if c in cols else F.col(c) for c in df.columns]
    return joined.select(*out)


def dummy_encode(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Full-rank 0/1 indicators ``<col>_<level>`` for every level but the first in code-point order.

    The level list (one row per distinct value) is read to the driver to name
    the columns; a NULL input gives NULL indicators.
    """
    levels = sorted((r[0] for r in df.select(col).distinct().collect() if r[0] is not None),
                    key=lambda s: [ord(ch) for ch in s])
    x = F.col(col)
    return df.select(*keep, *[F.when(x.isNull(), None).otherwise((x == F.lit(v)).cast("int")).alias(f"{col}_{v}")
                              for v in levels[1:]])
