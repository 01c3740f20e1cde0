"""A uniformly random deal of rows into shards of exact sizes, in two local shuffles.

Rows fall into blocks.  How many rows each block sends to each shard is drawn first,
from the law that a full random shuffle would follow: block by block, a multivariate
hypergeometric draw from the places still free.  A random order inside a block then
decides which rows go where, and a random order inside a shard decides their places.
No step sorts more than a small part of the rows in one task.

All random orders come from hashes of the rows, so a rerun gives the same deal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 1000
MOST_BLOCKS = 1 << 16  # bounds the count matrix; blocks grow beyond it


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each block to each shard; shard totals differ by one at most."""
    total = sum(block_rows)
    free = np.full(shards, total // shards)
    free[: total % shards] += 1
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for block, rows in enumerate(block_rows):
        left, places = rows, int(free.sum())
        for shard in range(shards):  # one hypergeometric draw per shard, given the draws before it
            places -= int(free[shard])
            drawn = int(rng.hypergeometric(free[shard], places, left)) if left and places + free[shard] else 0
            matrix[block, shard] = drawn
            left -= drawn
        free -= matrix[block]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``row`` (all columns of the input row), ``shard`` and ``slot`` for every row.

    Shards hold equally many rows, give or take one, and slots number a shard's rows
    from 0 without gaps.  Rows may hold nulls, and repeated rows are dealt one by one.
    With fewer rows than shards some shards stay empty.
    """
    spark = rows.sparkSession
    if shards < 1:
        raise ValueError("there must be at least one shard")
    order = lambda use: F.xxhash64(F.lit(seed), F.lit(use), "row")
    blocks = min(MOST_BLOCKS, max(1, -(-rows.count() // BLOCK_ROWS)))
    placed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row")).withColumn(
        "block", F.pmod(order("block"), F.lit(blocks)))
    counts = {r["block"]: r["count"] for r in placed.groupBy("block").count().collect()}
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed)
    bounds = spark.createDataFrame(list(enumerate(np.cumsum(matrix, axis=1).tolist())), "block long, bounds array<long>")

    in_block = F.row_number().over(Window.partitionBy("block").orderBy(order("leave"), "row"))
    dealt = (placed.withColumn("rank", in_block).join(bounds, "block")
             .withColumn("shard", F.size(F.filter("bounds", lambda b: b < F.col("rank"))))
             .select("row", "shard").withColumn("part", F.pmod(order("part"), F.lit(-(-blocks // shards) * 2))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "part").count()
               .withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    in_part = F.row_number().over(Window.partitionBy("shard", "part").orderBy(order("arrive"), "row"))
    return (dealt.withColumn("rank", in_part).join(offsets, ["shard", "part"])
            .select("row", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot")))
