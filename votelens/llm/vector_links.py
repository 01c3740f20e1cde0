"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns vectors into balanced binary codes.
The code's bits are dealt into tables; vectors that agree in all bits of a table
meet there, and are then compared by the cosine of their original vectors.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.llm.components import connected_components, in_blocks, key_runs
from votelens.llm.vectors import matrix, spread_sample, usable_vectors
from votelens.sources.stages import checkpoint_root

SAMPLE_ROWS = 10_000  # vectors that the rotation is learned from
BUCKET_ROWS = 32  # unrelated vectors that may share a table entry
BLOCK_ROWS = 1024


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are binary codes with the least quantisation error.

    Principal axes are rotated so that the projected vectors lie close to the
    corners of a cube: codes and rotation are fitted in turn.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    projected = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(axes), len(axes))))
    for _ in range(rounds):
        corners = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ corners)
        rotation = left @ right
    return mean, axes @ rotation


def table_count(dim: int, bits: int, cosine: float, recall: float) -> int:
    """How many tables of random code bits let a pair at the cosine limit meet with probability ``recall``.

    Tables share the code's bits, so a pair whose codes differ much tends to miss all of
    them.  The chance is therefore taken for each number of differing bits by itself.
    """
    differ = math.acos(cosine) / math.pi
    apart = np.arange(dim - bits + 1)  # pairs that differ in more bits never agree in a whole table
    weight = np.array([math.comb(dim, d) * differ ** d * (1 - differ) ** (dim - d) for d in apart.tolist()])
    miss = np.array([1 - math.comb(dim - d, bits) / math.comb(dim, bits) for d in apart.tolist()])
    most = 1
    while weight @ (1 - miss ** most) < min(recall, weight.sum() - 1e-3):
        most *= 2
    return bisect.bisect_left(range(most + 1), True, lo=1, key=lambda n: weight @ (1 - miss ** n) >= min(recall, weight.sum() - 1e-3))


def table_bits(dim: int, rows: int, cosine: float, recall: float = 0.98, seed: int = 11) -> np.ndarray:
    """The code bits of each table, one row per table.

    A table has enough bits to leave few unrelated vectors together, and there are
    enough tables for a pair at the cosine limit to agree in one of them with
    probability ``recall``.  Bits are used up in random order before any is reused.
    """
    bits = min(dim, max(6, math.ceil(math.log2(max(1.0, rows / BUCKET_ROWS)))))
    tables = table_count(dim, bits, cosine, recall)
    rng = np.random.default_rng(seed)
    dealt = np.concatenate([rng.permutation(dim)[: dim // bits * bits].reshape(-1, bits)
                            for _ in range(math.ceil(tables / (dim // bits)))])
    return dealt[:tables]


def _encode(mean: np.ndarray, projection: np.ndarray, tables: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = (matrix(batch.column("vector"), len(mean)) - mean) @ projection >= 0
            weights = 1 << np.arange(tables.shape[1], dtype=np.int64)
            keys = code[:, tables] @ weights
            ends = np.arange(len(code) + 1, dtype=np.int32) * len(tables)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                [*batch.schema.names, "keys"])
    return run


def _compare(dim: int, cosine: float):
    """Per vector of a block its links there, and the smallest id that they lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, ["label", "table", "key", "left", "right"]):
            vectors = matrix(block.column("vector"), dim)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            ids = block.column("vec_id").to_numpy()
            linked = (vectors @ vectors.T >= cosine) & (ids[:, None] != ids)
            if block.column("left")[0].as_py() != block.column("right")[0].as_py():
                side = block.column("slice").to_numpy()
                linked &= side[:, None] != side
            if not linked.any():
                continue
            table = block.column("table")[0].as_py()
            keys = matrix(block.column("keys"), len(block.column("keys")[0]))
            lowest = ids.copy()
            while True:
                reached = np.minimum(lowest, np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1))
                if (reached == lowest).all():
                    break
                lowest = reached
            for earlier in range(table):  # a pair counts in the first table where it meets
                linked &= keys[:, None, earlier] != keys[None, :, earlier]
            some = (lowest != ids) | linked.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(lowest[some]), pa.array(linked.sum(axis=1)[some])], ["a", "b", "n"])
    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link when their labels are equal and not null and their cosine reaches
    the limit.  Null and zero vectors, vectors with null or non-finite components
    and those of an unusual length link with nothing.  Repeated rows count as one
    vector and are returned as often as they occur; rows that share an id count as
    one vector too, with the links of all.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"),
                          F.col(label_column).alias("label"))
    valid, dim = usable_vectors(rows.filter("label is not null and vec_id is not null"), "vector")
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if not dim:
        return alone
    valid = valid.distinct()
    sample = np.array([r[0] for r in spread_sample(valid, ["vector"], "vec_id", SAMPLE_ROWS)], dtype=np.float64)
    largest = valid.groupBy("label").count().agg(F.max("count")).first()[0]
    mean, projection = learn_rotation(sample)
    tables = table_bits(dim, largest, cosine)
    schema = T.StructType([*valid.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])
    coded = valid.mapInArrow(_encode(mean, projection, tables), schema).checkpoint()

    entries = coded.select("*", F.posexplode("keys").alias("table", "key"))
    keys = ["label", "table", "key"]
    blocks = in_blocks(entries, keys, "vec_id", BLOCK_ROWS)
    keys += ["left", "right"]
    found = (blocks.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_compare(dim, cosine), "a long, b long, n long").checkpoint())
    degrees = found.groupBy("a").agg(F.sum("n").alias("n_links")).withColumnRenamed("a", "node")
    roots = connected_components(found.select("a", "b"))
    linked = degrees.join(roots, "node", "left")
    component = F.coalesce("root", "vec_id")
    return (rows.select("vec_id").join(linked, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
