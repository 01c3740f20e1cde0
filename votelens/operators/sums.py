"""Sums of arrays that every task computes from its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votelens.operators.shipping import ship_package

ship_package()


def sum_arrays(rows: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all record batches of ``rows`` of an array of fixed ``size``.

    Each task adds up its own batches; Spark adds up the tasks, place by place, so the driver
    receives one array however many tasks there are.  Since each task sends an array, there are no more
    tasks than run at once.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += compute(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    places = rows.mapInArrow(run, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    sums = places.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return total


def matrix(batch: pa.RecordBatch, columns: Iterable[str]) -> np.ndarray:
    """Columns of a batch as a matrix of doubles; nulls become NaN."""
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
