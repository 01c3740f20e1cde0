"""Valid vectors of an embedding column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector is usable and has the table's most frequent length, and that length (0: none)."""
    valid = df.filter(usable(vector))
    dim = valid.agg(F.mode(F.size(vector), True)).first()[0] or 0
    return valid.filter(F.size(vector) == dim), dim


def spread_sample(df: DataFrame, columns: list[str], key: str, rows: int) -> list:
    """At most ``rows`` rows, the same ones in every run, whatever the partitioning."""
    return df.select(*columns).orderBy(F.xxhash64(F.lit("sample"), key), key).limit(rows).collect()


def matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A list column of equally long vectors as a double-precision matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
