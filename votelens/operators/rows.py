"""Row-level operators: keyed upserts, conditional patches, completeness filters, column roles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.functions.expressions import any_missing, col_, missing_names


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; table has {df.columns}")


def select_roles(df: DataFrame, target: str, inputs: Sequence[str], key: Sequence[str] = ()) -> DataFrame:
    """Key, target and inputs, in that order; an unknown name is an error."""
    cols = list(key) + [target] + list(inputs)
    _check_columns(df, cols)
    return df.select(*cols)


def select_range(df: DataFrame, first: str, last: str | None = None) -> DataFrame:
    """A run of adjacent columns from ``first`` to ``last`` (or to the end)."""
    cols = df.columns
    _check_columns(df, [first] + ([last] if last else []))
    i = cols.index(first)
    j = cols.index(last) if last else len(cols) - 1
    return df.select(*cols[i : j + 1])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on names the table does not have (Spark ignores them)."""
    _check_columns(df, cols)
    return df.drop(*cols)


def move_after(df: DataFrame, col: str, anchor: str) -> DataFrame:
    _check_columns(df, [col, anchor])
    rest = [c for c in df.columns if c != col]
    i = rest.index(anchor)
    return df.select(*rest[: i + 1], col, *rest[i + 1 :])


def patch_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``cond`` holds; every right side sees the old values."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def numeric_flags(df: DataFrame, cols: Sequence[str] | None = None) -> list[tuple[str, bool]]:
    """``(name, is_floating)`` for the columns; NaN is only tested on float columns."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = list(cols) if cols is not None else df.columns
    return [(c, isinstance(types[c], (T.DoubleType, T.FloatType))) for c in cols]


def complete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL and no NaN in the given columns (all by default)."""
    return df.filter(~any_missing(numeric_flags(df, cols)))


def incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None, names_col: str | None = None) -> DataFrame:
    """Rows with a NULL or NaN in any of the columns, optionally naming those columns."""
    flags = numeric_flags(df, cols)
    out = df.filter(any_missing(flags))
    if names_col:
        out = out.withColumn(names_col, missing_names(flags))
    return out


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order``, then by the remaining columns.

    NULL sorts lowest.  The choice depends only on the set of rows, so it is the
    same for any row order, any batching of the input and any number of
    re-applications: ``latest(latest(a) ∪ b) == latest(a ∪ b)``.  Spark runs it
    as one partial-then-final aggregation on the key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in list(order) + rest])
        .select(*df.columns)
    )


def override_for(c: str | Column, key: str | Column, members: Sequence, value) -> Column:
    """``value`` where ``key`` is one of ``members``, else the column."""
    return F.when(col_(key).isin(*members), F.lit(value)).otherwise(col_(c))
