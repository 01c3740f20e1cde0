"""Connected components of large graphs, and all-against-all work of large groups in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votelens.sources.stages import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge table ``(a, b)`` that is not itself a root.

    ``root`` is the smallest node of the component.  Large-star and small-star
    steps alternate until the edges are stars around their roots; both only take
    minima per node and join them back, so a node with very many neighbours is
    never gathered in one task.  Every round is checkpointed to shared storage.
    """
    checkpoint_root(edges.sparkSession)

    def settled(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """``a`` looks at its neighbours ``b``; they are tied to the smallest of them and ``a``."""
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        joined = pairs.join(lowest, "a")
        if large:
            return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        return tied.filter("a <> b")

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    pairs = pairs.distinct().checkpoint()
    before = settled(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = star(star(both, True).distinct(), False).distinct().checkpoint()
        after = settled(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def in_blocks(rows: DataFrame, keys: Sequence[str], identity: str, block_rows: int) -> DataFrame:
    """Deal every group of ``keys`` into blocks such that any two of its rows meet in a block.

    A group of up to ``block_rows`` rows is one block.  A larger one is cut into
    slices by a hash of ``identity``, and every pair of slices makes a block
    ``(left, right)``; ``slice`` tells which of the two a row is of.  Rows alone
    in their group are left out.
    """
    sizes = (rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1")
             .withColumn("_slices", F.ceil(F.col("_n") / F.lit(block_rows)).cast("int")).drop("_n"))
    dealt = rows.join(sizes, list(keys)).withColumn(
        "slice", F.pmod(F.xxhash64(F.lit("slice"), identity), F.col("_slices")).cast("int"))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
            .withColumn("left", F.least("slice", "_other")).withColumn("right", F.greatest("slice", "_other"))
            .drop("_slices", "_other"))


def key_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``keys``, one table each."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        row_keys = list(zip(*columns))
        begin = 0
        for i in range(1, batch.num_rows + 1):
            if i < batch.num_rows and row_keys[i] == row_keys[begin]:
                continue
            if held and held_key != row_keys[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held_key = row_keys[begin]
            held.append(batch.slice(begin, i - begin))
            begin = i
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over 0..n-1; the smallest member is the root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
