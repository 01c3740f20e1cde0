"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to a cell of a grid over a few random projections.  A query
does not only look into its own cell: it visits perturbed cells in the order in which
they are likely to hold its neighbours, until the chance to have found one is high
enough.  Candidates of all tables are ranked by their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from votelens.llm.components import key_runs
from votelens.llm.vectors import matrix, spread_sample, usable_vectors
from votelens.sources.stages import checkpoint_root

SAMPLE_ROWS = 4000  # vectors that the grid and the usual neighbour distance are estimated from
TABLES, PROJECTIONS, CUTS = 3, 8, 1  # a grid has CUTS + 1 cells along each projection
FOUND = 0.65  # chance to find a neighbour in one table; all tables together miss about one in twenty
SLICE_ROWS = 4096


class Grids:
    """Random projections, and the cuts that part the sample evenly along each."""

    def __init__(self, sample: np.ndarray, count: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(TABLES, sample.shape[1], PROJECTIONS))
        shares = np.arange(1, CUTS + 1) / (CUTS + 1)
        self.cuts = np.array([np.quantile(sample @ lines, shares, axis=0) for lines in self.lines])
        # Where neighbours lie on a projection, given the query: neighbours of outlying vectors lie further
        # in.  In a sample they are no nearer than in the whole table, so this errs on the safe side.
        asked = sample[:200]
        far = ((asked[:, None] - sample[None]) ** 2).sum(axis=2)
        near = np.argsort(far, axis=1)[:, 1: count + 1]
        self.middle = (sample @ self.lines).mean(axis=1)
        own = (asked @ self.lines - self.middle[:, None])[:, :, None]
        others = np.take(sample @ self.lines, near, axis=1) - self.middle[:, None, None]
        self.pull = float((own * others).sum() / max(1e-12, (own ** 2 + 0 * others).sum()))
        self.spread = max(1e-12, float(np.sqrt(np.mean((others - self.pull * own) ** 2)))) if near.size else 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of every vector in every table."""
        place = (CUTS + 1) ** np.arange(PROJECTIONS)
        return np.column_stack([((vectors @ lines)[:, None] > cuts[None]).sum(axis=1) @ place
                                for lines, cuts in zip(self.lines, self.cuts)])

    def probes(self, vector: np.ndarray, table: int) -> np.ndarray:
        """Cells by falling chance to hold a neighbour, as far as needed.

        On each projection neighbours are normally distributed around a point between
        the query and the middle; a cell's chance is the product over projections.  The
        query's own cell comes first.
        """
        at = vector @ self.lines[table]
        expected = self.middle[table] + self.pull * (at - self.middle[table])
        edge = (self.cuts[table] - expected) / (self.spread * math.sqrt(2))
        below = np.vstack([np.zeros(PROJECTIONS), 0.5 * (1 + np.vectorize(math.erf)(edge)), np.ones(PROJECTIONS)])
        share = np.diff(below, axis=0)
        chance = np.ones(1)
        for p in range(PROJECTIONS):  # cell numbers count up along the first projection first
            chance = (share[:, p][:, None] * chance[None]).ravel()
        own = int((at[None] > self.cuts[table]).sum(axis=0) @ (CUTS + 1) ** np.arange(PROJECTIONS))
        order = np.argsort(-chance, kind="stable")
        order = np.concatenate([[own], order[order != own]])
        return order[: int(np.searchsorted(np.cumsum(chance[order]), FOUND)) + 1]


def _best(ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the nearest distinct ids, ties to the smaller id."""
    order = np.lexsort((ids, score))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:count]]


def _search(dim: int, count: int):
    """Rank the candidates of each cell for its queries; a task keeps only a query's best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for cell in key_runs(batches, ["table", "cell", "slice"]):
            asking = cell.column("asks").to_numpy()
            if asking.all() or not asking.any():
                continue
            ids, vectors = cell.column("vec_id").to_numpy(), matrix(cell.column("vector"), dim)
            rows, row_ids = vectors[~asking], ids[~asking]
            lengths = (rows ** 2).sum(axis=1)
            for q, query in zip(ids[asking].tolist(), vectors[asking]):
                rough = lengths - 2 * (rows @ query)
                near = np.flatnonzero(rough <= np.partition(rough, min(count, len(rough) - 1))[min(count, len(rough) - 1)] + 1e-9 * (1 + query @ query))
                near = near[row_ids[near] != q]
                score = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
                if q in best:
                    near_ids, score = np.append(best[q][0], row_ids[near]), np.append(best[q][1], score)
                else:
                    near_ids = row_ids[near]
                keep = _best(near_ids, score, count)
                best[q] = near_ids[keep], score[keep]
        for q, (ids, score) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(score)],
                                             ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, asks: Column, count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the nearest others of every row that satisfies ``asks``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Null and zero vectors, those with null or non-finite components and those of an
    unusual length take no part, nor do rows without an id.  Repeated rows count once.
    A query for which the probed cells hold too few candidates is compared with every
    row instead, so each gets ``count`` neighbours if there are as many.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"),
                          F.coalesce(asks, F.lit(False)).alias("asks")).filter("vec_id is not null")
    valid, dim = usable_vectors(rows, "vector")
    if not dim:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.distinct()
    grids = Grids(np.array([r[0] for r in spread_sample(valid, ["vector"], "vec_id", SAMPLE_ROWS)], np.float64), count)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[int(c)] for c in grids.cells(matrix(batch.column("vector"), dim)).ravel()]
            yield with_cells(batch, [found[i: i + TABLES] for i in range(0, len(found), TABLES)])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_cells(batch, [[grids.probes(v, t).tolist() for t in range(TABLES)] for v in matrix(batch.column("vector"), dim)])

    def with_cells(batch: pa.RecordBatch, lists: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.list_(pa.int64())))], [*batch.schema.names, "cells"])

    schema = T.StructType([*valid.schema.fields, T.StructField("cells", T.ArrayType(T.ArrayType(T.LongType())))])
    spread = lambda df: (df.select("vec_id", "vector", "asks", F.posexplode("cells").alias("table", "list"))
                         .select("vec_id", "vector", "asks", "table", F.explode("list").alias("cell")))
    placed = spread(valid.withColumn("asks", F.lit(False)).distinct().mapInArrow(cells, schema))
    asked = spread(valid.filter("asks").mapInArrow(probes, schema))

    # A crowded cell is searched in slices; its queries visit all of them.
    crowded = placed.groupBy("table", "cell").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
    placed = placed.join(crowded, ["table", "cell"]).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices"))).drop("slices")
    asked = asked.join(crowded, ["table", "cell"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    keys = ["table", "cell", "slice"]
    result = "query_id long, vec_id long, score double"
    found = (placed.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_search(dim, count), result).distinct().checkpoint())

    enough = found.groupBy("query_id").count().filter(F.col("count") >= count)
    short = valid.filter("asks").join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.limit(1).count():
        found = found.unionByName(compare_all(valid, short, dim, count))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def compare_all(rows: DataFrame, queries: DataFrame, dim: int, count: int) -> DataFrame:
    """Every query against all rows: blocks of queries visit slices of the rows."""
    slices = -(-rows.count() // SLICE_ROWS)
    blocks = -(-queries.count() // SLICE_ROWS)
    placed = (rows.select("vec_id", "vector", F.lit(False).alias("asks")).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
              .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.select("vec_id", "vector", F.lit(True).alias("asks")).withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    keys = ["table", "cell", "slice"]
    both = placed.withColumn("cell", F.col("cell").cast("long")).unionByName(asked).withColumn("table", F.lit(0))
    return both.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search(dim, count), "query_id long, vec_id long, score double")
