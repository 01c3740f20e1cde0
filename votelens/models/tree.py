"""Classification trees: growth, a node table, scores of pruned trees.

Spark MLlib's distributed ``DecisionTreeClassifier`` (Gini, binary splits on binned thresholds) grows the
first levels, where nodes are few and large.  It counts every bin of every input even for nodes of a few
rows, so the rows of each node further down are dealt to one task, which grows all that is below it by the
same rules.  Nodes too large for a task get more levels from MLlib first.  Splits of nodes under
``min_split`` rows and splits that do not lower the training error are collapsed afterwards.

While a tree grows, the root is node 1 and the children of node ``i`` are ``2 * i`` and ``2 * i + 1``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.models.pruning import Pruning
from votelens.operators.shipping import ship_package
from votelens.operators.sums import matrix
from votelens.sources.stages import checkpoint_root

LEVELS = 5  # that MLlib grows at a time
LOCAL_ROWS = 1_000_000  # a node of no more rows is grown to its leaves by one task
TASK_ROWS = 20_000  # rows that such a task gets on average
SAMPLE_ROWS = 1 << 16  # rows from which the bins of the inputs are found, as many as MLlib takes
NODES = "node long, n long, n1 long, input int, threshold double"

ship_package()


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


@dataclass
class GrownTree:
    features: list[str]
    nodes: pd.DataFrame        # node_id, parent_id, depth, is_leaf, n, n1, feature, threshold, left, right


def fit_tree(train: DataFrame, features: list[str], label: str, seed: int = 1, max_depth: int = 30,
             min_leaf: int = 7, min_split: int = 20, max_bins: int = 256, levels: int = LEVELS,
             local_rows: int = LOCAL_ROWS) -> GrownTree:
    spark = train.sparkSession
    # Every partition sends counts for every node, input and bin, so no more of them than tasks that run at once.
    data = assemble(train, features).withColumn("_label", F.col(label).cast("double")).coalesce(
        spark.sparkContext.defaultParallelism).select(*features, "features", "_label")
    found, edges = [], None
    waiting = [(data, 1, levels)]
    while waiting:
        rows, root, deep = waiting.pop()
        deep = min(deep, max_depth + 1 - root.bit_length())
        model = DecisionTreeClassifier(featuresCol="features", labelCol="_label", impurity="gini", maxDepth=deep, seed=seed,
                                       minInstancesPerNode=min_leaf, maxBins=max_bins, leafCol="_leaf").fit(rows)
        top = _first_nodes(model, spark, root)
        leaves = top[top["input"] < 0]
        growing = ((leaves["n"] >= 2 * min_leaf) & (leaves["n1"] > 0) & (leaves["n1"] < leaves["n"])
                   & (leaves["node"] < 1 << max_depth)).to_numpy()
        large = growing & (leaves["n"] > local_rows).to_numpy()
        if large.any() and len(top) == 1:
            # MLlib takes splits back below which all leaves predict the same, so it may have to go further down
            growing[:] = large[:] = False
            if deep < max_depth + 1 - root.bit_length():
                waiting.append((rows, root, 2 * deep))
                continue
        scored = model.transform(rows.select(*features, "features", "_label"))
        for leaf in np.flatnonzero(large).tolist():
            waiting.append((scored.filter(F.col("_leaf") == leaf).select(*rows.columns), int(leaves["node"].iloc[leaf]), levels))
        small = growing & ~large
        found.append(top[~top["node"].isin(leaves["node"][growing])])
        if small.any():
            edges = edges or bin_edges(data, features, int(top["n"].iloc[0]), max_bins, seed)
            nodes = np.where(small, leaves["node"], 0)
            count = int(leaves["n"][small].sum())
            found.append(_grow_small(scored, features, edges, nodes, count, min_leaf, max_depth))
    return GrownTree(features, node_table(pd.concat(found), features, min_split))


def _first_nodes(model, spark, root: int) -> pd.DataFrame:
    """The nodes that MLlib grew below ``root``, read from the model's saved data, in the order of their paths."""
    path = f"{checkpoint_root(spark)}/votelens-models/tree-{uuid.uuid4().hex}"
    model.write().save(path)
    saved = spark.read.parquet(f"{path}/data").select(
        "id", "impurityStats", "leftChild", "rightChild", "split.featureIndex", "split.leftCategoriesOrThreshold").collect()
    node_of, found = {0: root}, []
    for r in sorted(saved, key=lambda r: r["id"]):
        node, stats, leaf = node_of[r["id"]], r["impurityStats"], r["leftChild"] < 0
        if not leaf:
            node_of[r["leftChild"]], node_of[r["rightChild"]] = 2 * node, 2 * node + 1
        found.append((node, int(sum(stats)), int(stats[1]) if len(stats) > 1 else 0, -1 if leaf else r["featureIndex"],
                      np.nan if leaf else r["leftCategoriesOrThreshold"][0]))
    return pd.DataFrame(found, columns=["node", "n", "n1", "input", "threshold"])


def bin_edges(data: DataFrame, features: Sequence[str], count: int, max_bins: int, seed: int) -> list[np.ndarray]:
    """Thresholds for each input between about equally many rows, found in a bounded sample as MLlib does."""
    if count > SAMPLE_ROWS:
        data = data.sample(SAMPLE_ROWS / count, seed)
    sample = data.select(*features).toArrow()
    return [thresholds(sample.column(f).to_numpy().astype(float), min(max_bins, count)) for f in features]


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` middles between neighbouring values, those nearest to equal shares of the rows."""
    kinds, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middles = (kinds[:-1] + kinds[1:]) / 2
    if len(middles) < bins:
        return middles
    stride = len(values) / bins
    found, target = [], stride
    upto = np.cumsum(counts).tolist()
    for i in range(len(middles)):
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            found.append(i)
            target += stride
    return middles[found]


def _grow_small(scored: DataFrame, features: Sequence[str], edges: list[np.ndarray], node_of_leaf: np.ndarray, count: int,
                min_leaf: int, max_depth: int) -> pd.DataFrame:
    """All nodes from those in ``node_of_leaf`` down; rows of leaves without one are left out."""
    inputs = len(features)
    code = np.uint8 if max(map(len, edges)) < 256 else np.int32

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = node_of_leaf[batch.column("_leaf").to_numpy().astype(int)]
            keep = node > 0
            x = matrix(batch, features)[keep]
            codes = np.column_stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(code)
            bins = pa.FixedSizeBinaryArray.from_buffers(pa.binary(codes.itemsize * inputs), len(codes), [None, pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(batch.column("_label").to_numpy()[keep].astype(np.int32)),
                                              bins.cast(pa.binary())], ["node", "y", "bins"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("node").to_numpy(), b.column("y").to_numpy(),
                  np.frombuffer(b"".join(b.column("bins").to_pylist()), code).reshape(-1, inputs).T) for b in batches if b.num_rows]
        if parts:
            node, y, bins = (np.concatenate(part, axis=-1) for part in zip(*parts))
            nodes, at = np.unique(node, return_inverse=True)
            node, n, n1, which, cut = grow_below(nodes, at, y, bins, min_leaf, max_depth)
            threshold = [edges[i][c] if i >= 0 else np.nan for i, c in zip(which.tolist(), cut.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(n), pa.array(n1), pa.array(which.astype(np.int32)),
                                              pa.array(threshold, pa.float64())], ["node", "n", "n1", "input", "threshold"])

    rows = scored.select("_leaf", "_label", *features).mapInArrow(binned, "node long, y int, bins binary")
    return rows.repartition(max(1, count // TASK_ROWS), "node").mapInArrow(grow, NODES).toPandas()


def _gini(n: np.ndarray, n1: np.ndarray) -> np.ndarray:
    zeros, ones = (n - n1) / n, n1 / n
    return 1.0 - zeros * zeros - ones * ones


def grow_below(node: np.ndarray, at: np.ndarray, y: np.ndarray, bins: np.ndarray, min_leaf: int, max_depth: int) -> tuple[np.ndarray, ...]:
    """Each node from the given ones down with its rows, those of class 1, and the input and last left bin of its split.

    Row ``i`` of class ``y[i]`` lies in ``node[at[i]]``, and ``bins`` has a line per input.  All nodes are grown
    together, level by level.  A split has the highest Gini gain; ties go to the first input and lowest bin.
    """
    bits = int(bins.max(initial=0)).bit_length()
    found = []
    while len(node):
        n, n1 = np.bincount(at, minlength=len(node)), np.bincount(at, y, len(node)).astype(np.int64)
        best, which, cut = np.zeros(len(node)), np.full(len(node), -1), np.zeros(len(node), np.int64)
        able = (n >= 2 * min_leaf) & (n1 > 0) & (n1 < n) & (node < 1 << max_depth)
        stay = able[at]
        at, y, bins = at[stay], y[stay], bins[:, stay]
        impurity = _gini(n, n1)
        before, before1 = (np.cumsum(sums * able) - sums * able for sums in (n, n1))
        base = (at << bits + 1 | y).astype(np.int32 if len(node) < 1 << 30 - bits else np.int64)
        for i, line in enumerate(bins if len(at) else []):
            key = base | line.astype(base.dtype) << 1
            key.sort()
            place = key >> 1
            edge = np.flatnonzero(place[1:] != place[:-1])
            own = place[edge] >> bits
            left = edge + 1 - before[own]
            right = n[own] - left
            fit = (left >= min_leaf) & (right >= min_leaf)
            edge, own, left, right = edge[fit], own[fit], left[fit], right[fit]
            if not len(edge):
                continue
            left1 = np.cumsum(key & 1)[edge] - before1[own]
            gain = impurity[own] - left / n[own] * _gini(left, left1) - right / n[own] * _gini(right, n1[own] - left1)
            first = np.flatnonzero(np.diff(own, prepend=-1))
            top = np.repeat(np.maximum.reduceat(gain, first), np.diff(first, append=len(own)))
            hits = np.flatnonzero(gain == top)
            hits = hits[np.flatnonzero(np.diff(own[hits], prepend=-1))]
            hits = hits[gain[hits] > best[own[hits]]]
            best[own[hits]], which[own[hits]], cut[own[hits]] = gain[hits], i, place[edge[hits]] & (1 << bits) - 1
        found.append((node, n, n1, which, cut))
        split = which >= 0
        stay = split[at]
        at, y, bins = at[stay], y[stay], bins[:, stay]
        at = 2 * (np.cumsum(split) - 1)[at] + (bins[which[at], np.arange(len(at))] > cut[at])
        node = (2 * node[split][:, None] + [0, 1]).ravel()
    return tuple(np.concatenate(column) for column in zip(*found))


def node_table(grown: pd.DataFrame, features: Sequence[str], min_split: int = 20) -> pd.DataFrame:
    """The nodes of a tree, numbered from the root and from left to right, without small and useless splits."""
    node = grown["node"].to_numpy()
    depth = np.floor(np.log2(node)).astype(int)
    order = np.lexsort((depth, node << int(depth.max()) - depth))
    grown, node, depth = grown.iloc[order], node[order], depth[order]
    n, n1 = (grown[c].to_numpy(float) for c in ("n", "n1"))
    by_node = np.argsort(node)
    find = lambda wanted: by_node[np.minimum(np.searchsorted(node, wanted, sorter=by_node), len(node) - 1)]
    leaf = grown["input"].to_numpy() < 0
    left, right, parent = find(2 * node), find(2 * node + 1), find(node // 2)
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]

    def kept() -> np.ndarray:
        """Nodes that have no leaf above them."""
        there = np.ones(len(node), bool)
        for level in levels[1:]:
            there[level] = there[parent[level]] & ~leaf[parent[level]]
        return there

    # Leaves that predict the same are no nodes of their own, so they get no number.
    for level in reversed(levels):
        inner = level[~leaf[level]]
        a, b = left[inner], right[inner]
        leaf[inner] = leaf[a] & leaf[b] & ((2 * n1[a] > n[a]) == (2 * n1[b] > n[b]))
    number = np.cumsum(kept()) - 1
    leaf |= n < min_split
    own = np.minimum(n1, n - n1)
    error = own.copy()
    for level in reversed(levels):
        inner = level[~leaf[level]]
        error[inner] = error[left[inner]] + error[right[inner]]
        leaf[inner] = error[inner] >= own[inner]
    at = np.flatnonzero(kept())
    inner = ~leaf[at]
    names = np.array([*features, None], object)
    return pd.DataFrame({
        "node_id": number[at], "parent_id": np.where(depth[at] > 0, number[parent[at]], np.nan), "depth": depth[at], "is_leaf": ~inner,
        "n": n[at], "n1": n1[at], "feature": names[np.where(inner, grown["input"].to_numpy()[at], -1)],
        "threshold": np.where(inner, grown["threshold"].to_numpy()[at], np.nan),
        "left": np.where(inner, number[left[at]], np.nan), "right": np.where(inner, number[right[at]], np.nan)})


def _with_leaf(tree: GrownTree, rows: DataFrame, keep: Sequence[str], values: np.ndarray, name: str) -> DataFrame:
    """``keep`` columns, and in ``name`` the value of the node where each row ends; a missing input counts as the highest value."""
    nodes = tree.nodes
    place = lambda column: np.searchsorted(nodes["node_id"], nodes[column].fillna(0))
    which = np.array([-1 if f is None else tree.features.index(f) for f in nodes["feature"]])
    shared = rows.sparkSession.sparkContext.broadcast((which, nodes["threshold"].to_numpy(float), place("left"), place("right"), values))
    rows = rows.select(*keep, F.array(*(F.col(f).cast("double") for f in tree.features)).alias("_inputs"))
    width = len(tree.features)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        which, threshold, left, right, values = shared.value
        for batch in batches:
            x = batch.column("_inputs").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            at = np.zeros(len(x), np.int64)
            moving = np.flatnonzero(which[at] >= 0)
            while len(moving):
                here = at[moving]
                at[moving] = np.where(x[moving, which[here]] <= threshold[here], left[here], right[here])
                moving = moving[which[at[moving]] >= 0]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values[at])], [*batch.schema.names[:-1], name])

    return rows.mapInArrow(route, T.StructType([*rows.schema.fields[:-1], T.StructField(name, T.DoubleType())]))


def leaf_counts(tree: GrownTree, rows: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows of class 0 and of class 1 at each node of the table, counted at the full tree's leaves."""
    scored = _with_leaf(tree, rows, [label], np.arange(len(tree.nodes), dtype=float), "_leaf")
    found = np.zeros((2, len(tree.nodes)))
    for r in scored.groupBy("_leaf", label).agg(F.count(F.lit(1)).alias("rows")).collect():
        found[int(r[label]), int(r["_leaf"])] = r["rows"]
    return found[0], found[1]


@dataclass
class PrunedTree:
    """A subtree of a grown tree, which scores a row by the share of class 1 in its leaf."""

    grown: GrownTree
    pruning: Pruning
    k: int

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns and ``prob``; the table of nodes, as large as the tree, is sent to the tasks."""
        return _with_leaf(self.grown, rows, keep, self.pruning.share[self.pruning.leaf_above(self.k)], "prob")
