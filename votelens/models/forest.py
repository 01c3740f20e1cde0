"""Random forests of fully grown trees: fitting, tuning by validation F1, balanced bags, importance.

Trees are independent of each other, so Spark deals them over its tasks.  Every task gets the
training rows, of which there are at most ``FIT_ROWS`` (a hash sample of a larger table), and grows
each of its trees until the leaves are pure.  Scoring runs over all rows of a table, however many:
the finished trees, whose size follows from that bound, are sent to the tasks, and a row's
probability is the share of trees that vote for class 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.functions.expressions import hash_rank_value, hash_unit
from votelens.operators import evaluation as ev

FIT_ROWS = 50_000  # labelled rows that a forest is fitted on, at most about so many
TOGETHER = 16  # trees that are grown at a time
CACHED_ROWS = 1 << 15  # about so many rows are searched for splits at a time, so that they stay in a processor's cache
SHUFFLE_ROWS = 1000  # rows that trade values with each other when an input is shuffled

TREES = "first int, roots int, input array<int>, threshold array<double>, left array<int>, vote array<int>, decrease array<double>"


@dataclass
class Forest:
    """``trees`` has a row per few trees, whose nodes are numbered together; the first ``roots`` nodes
    are where the trees start.  Node ``i`` sends rows with ``input[i] <= threshold[i]`` to node
    ``left[i]`` and others to the one after it; a leaf has ``left`` 0 and a ``vote``.
    ``decrease`` is the Gini impurity taken away by the splits on each input."""

    features: list[str]
    trees: pa.Table

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.trees, TREES).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> Forest:
        return cls(list(features), spark.read.parquet(path).toArrow())


def draw_bag(y: np.ndarray, balanced: bool, rng: np.random.Generator) -> np.ndarray:
    """How often each row is drawn: as many draws as rows, or from each class as many as the smallest has."""
    if not balanced:
        return np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y))
    classes = [np.flatnonzero(y == c) for c in np.unique(y)]
    size = min(map(len, classes))
    return np.bincount(np.concatenate([rng.choice(c, size) for c in classes]), minlength=len(y))


def grow_trees(x: np.ndarray, codes: np.ndarray, y: np.ndarray, bags: np.ndarray, mtry: int,
               rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Grow a tree for each of ``bags`` level by level, all nodes of a level at once.

    ``codes`` holds the ranks of the values in ``x``, a bag how often each row is drawn.  Each node takes the best
    split among ``mtry`` random inputs, and goes on to further inputs while it has found none.
    A node stays a leaf if it is pure or its rows agree in every input.

    A row travels as one number made of its node, the rank of its value, its draws and its class, so sorting these
    numbers puts all that a split is judged by in order.  A split between two values of rows of one and the same class
    is never the best one, so it is not judged.
    """
    inputs = x.shape[1]
    bits = int(codes.max(initial=0)).bit_length()
    values = np.zeros((inputs, 1 << bits))
    values[np.arange(inputs), codes] = x
    ranks = codes.astype(np.int32).ravel()
    node, rows = np.nonzero(bags)
    drawn = bags[node, rows].astype(np.int64) << 1 | (y[rows] > 0)
    rows *= inputs  # where a row's ranks begin
    tail = int(drawn.max(initial=0)).bit_length()
    nodes = made = len(bags)
    first_row, first_node = np.searchsorted(node, np.arange(nodes + 1)), np.arange(nodes + 1)  # of each tree
    kept_before = lambda kept, at: np.concatenate([[0], np.cumsum(kept)])[at]
    levels = []
    decrease = np.zeros(inputs)
    while nodes:
        weight = drawn >> 1
        total, positive = np.bincount(node, weight, nodes), np.bincount(node, weight * (drawn & 1), nodes)
        mixed = (positive > 0) & (positive < total)
        order = np.ascontiguousarray(rng.random((nodes, inputs)).argsort(axis=1).T)
        best, which = np.full(nodes, -np.inf), np.zeros(nodes, np.int64)
        low, high = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)  # ranks on either side of the split
        split = mixed[node]
        rows, node, drawn, first_row = rows[split], node[split], drawn[split], kept_before(split, first_row)
        parts = [0]  # trees that are searched together
        for tree in range(1, len(bags) + 1):
            if first_row[tree] - first_row[parts[-1]] >= CACHED_ROWS or tree == len(bags):
                parts.append(tree)
        for turn in range(inputs):
            searching = mixed if turn < mtry else mixed & (best == -np.inf)
            if not searching.any():
                break
            before, before_ones = (np.cumsum(sums * searching) - sums * searching for sums in (total, positive))
            for tree, end in zip(parts, parts[1:]):
                part = slice(first_row[tree], first_row[end])
                own, row, draws = node[part], rows[part], drawn[part]
                if turn >= mtry:
                    at = searching[own]
                    own, row, draws = own[at], row[at], draws[at]
                if len(own) < 2:
                    continue
                key = ((own << bits | ranks[row + order[turn][own]]) << tail) | draws
                key.sort()
                place = key >> tail
                change = place[1:] ^ place[:-1]
                tied = np.concatenate([[False], change == 0, [False]])
                judged = (change > 0) & (change < 1 << bits) & (((key[1:] ^ key[:-1]) & 1 > 0) | tied[:-2] | tied[2:])
                edge = np.flatnonzero(judged)
                if not len(edge):
                    continue
                own = place[edge] >> bits
                weight = (key & (1 << tail) - 1) >> 1
                sums = np.cumsum(weight | (weight * (key & 1)) << 32)[edge]  # draws, and above them those of class 1
                start = first_node[tree]
                left = (sums & (1 << 32) - 1) - (before[own] - before[start])
                left_ones = (sums >> 32) - (before_ones[own] - before_ones[start])
                right, right_ones = total[own] - left, positive[own] - left_ones
                score = ((left_ones ** 2 + (left - left_ones) ** 2) / left
                         + (right_ones ** 2 + (right - right_ones) ** 2) / right)
                first = np.flatnonzero(np.diff(own, prepend=-1))
                top = np.repeat(np.maximum.reduceat(score, first), np.diff(first, append=len(own)))
                hits = np.flatnonzero(score == top)
                hits = hits[np.flatnonzero(np.diff(own[hits], prepend=-1))]
                hits = hits[score[hits] > best[own[hits]]]
                found = own[hits]
                best[found], which[found] = score[hits], order[turn][found]
                low[found], high[found] = (place[edge[hits] + side] & (1 << bits) - 1 for side in (0, 1))

        split = best > -np.inf
        a, b = values[which, low], values[which, high]
        middle = a + (b - a) / 2
        threshold = np.where((a < middle) & (middle < b), middle, a)
        place = np.cumsum(split) - 1
        levels.append((which, np.where(split, threshold, 0.0), np.where(split, made + 2 * place, 0), 2 * positive > total))
        impurity = best[split] - (positive[split] ** 2 + (total - positive)[split] ** 2) / total[split]
        decrease += np.bincount(which[split], impurity, inputs)
        stay = split[node]
        rows, node, drawn, first_row = rows[stay], node[stay], drawn[stay], kept_before(stay, first_row)
        first_node = 2 * kept_before(split, first_node)
        node = 2 * place[node] + (ranks[rows + which[node]] > low[node])
        nodes = 2 * int(split.sum())
        made += nodes
    return *(np.concatenate(column) for column in zip(*levels)), decrease


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 500, mtry: int = 4, seed: int = 1,
               key: str = "fipscode", balanced: bool = False, fit_rows: int = FIT_ROWS) -> Forest:
    """A forest for a 0/1 ``label``; rows without a label are left out, a null input counts as the highest value.

    Every tree draws its own bag with replacement, with ``balanced`` equally many rows of each class.
    The result depends on the seed and the rows, not on their order or partitions.
    """
    spark = train.sparkSession
    labelled = train.filter(F.col(label).isNotNull())
    count = labelled.count()
    if not count:
        raise ValueError("a forest needs labelled rows")
    if count > fit_rows:
        labelled = labelled.filter(hash_unit("forest", key) < fit_rows / count)
    table = labelled.select(key, F.col(label).cast("double").alias("_label"),
                            *(F.col(f).cast("double") for f in features)).toArrow().sort_by(key)
    x = np.column_stack([table.column(f).to_numpy().astype(float) for f in features])
    codes = np.column_stack([np.unique(column, return_inverse=True)[1] for column in x.T])
    shared = spark.sparkContext.broadcast((x, codes, table.column("_label").to_numpy()))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, codes, y = shared.value
        for batch in batches:
            for first in batch.column("id").to_pylist():
                rng = np.random.default_rng([seed, first])
                bags = np.array([draw_bag(y, balanced, rng) for _ in range(first, min(first + TOGETHER, trees))])
                grown = grow_trees(x, codes, y, bags, mtry, rng)
                arrays = [pa.array([a], pa.list_(kind)) for a, kind in zip(
                    (grown[0], grown[1], grown[2], grown[3].astype(int), grown[4]),
                    (pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), pa.array([len(bags)], pa.int32()), *arrays],
                                                 ["first", "roots", "input", "threshold", "left", "vote", "decrease"])

    firsts = spark.range(0, trees, TOGETHER, min(-(-trees // TOGETHER), spark.sparkContext.defaultParallelism))
    return Forest(list(features), firsts.mapInArrow(grow, TREES).toArrow().sort_by("first"))


def share_of_votes(x: np.ndarray, trees: Sequence[tuple[np.ndarray, ...]]) -> np.ndarray:
    """For each row of ``x`` the share of trees voting for class 1, from ``(roots, input, threshold, left, vote)``."""
    votes = np.zeros(len(x))
    for roots, which, threshold, left, vote in trees:
        for root in range(roots):
            node = np.full(len(x), root)
            moving = np.flatnonzero(left[node])
            while len(moving):
                here = node[moving]
                node[moving] = left[here] + ~(x[moving, which[here]] <= threshold[here])
                moving = moving[left[node[moving]] > 0]
            votes += vote[node]
    return votes / sum(t[0] for t in trees)


def score(model: Forest, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns with ``prob``, the share of trees voting for class 1, and ``pred`` at prob > 0.5."""
    nodes = [[a.values.to_numpy() for a in model.trees.column(c)] for c in ("input", "threshold", "left", "vote")]
    shared = df.sparkSession.sparkContext.broadcast(list(zip(model.trees.column("roots").to_pylist(), *nodes)))
    columns = [F.col(c) for c in keep]
    rows = df.select(*columns, F.array(*(F.col(f).cast("double") for f in model.features)).alias("_inputs"))
    width = len(model.features)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("_inputs").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(share_of_votes(x, shared.value))],
                                             [*batch.schema.names[:-1], "prob"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("prob", T.DoubleType())])
    return rows.mapInArrow(vote, schema).withColumn("pred", ev.classify("prob", 0.5))


def tune_mtry(train: DataFrame, valid: DataFrame, features: Sequence[str], label: str, grid: Sequence[int],
              trees: int = 500, seed: int = 1, parallel: int = 3, key: str = "fipscode") -> tuple[list[tuple[int, float]], int]:
    """Validation F1 per mtry and the best mtry, the smallest among equals; fits run concurrently."""
    def one(mtry: int) -> tuple[int, float]:
        scored = score(fit_forest(train, features, label, trees, mtry, seed, key), valid, [label])
        return mtry, ev.binary_metrics(scored, label, "pred").first()["f1"] or 0.0

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(one, grid))
    return results, max(results, key=lambda x: (x[1], -x[0]))[0]


def permutation_rows(valid: DataFrame, features: Sequence[str], key: Sequence[str], seed: int = 7) -> DataFrame:
    """Validation rows once per feature (``_feature``), with that feature's values moved to other rows.

    Rows are dealt by a hash into groups of about ``SHUFFLE_ROWS``; within a group each row takes the
    value of the next one in hash order, and the last that of the first.  The number of groups
    follows the number of rows, so a group is neither large nor a single row.
    """
    groups = max(1, valid.count() // SHUFFLE_ROWS)
    rows = valid.withColumn("_h", hash_rank_value(seed, *key, salt="perm:"))
    rows = rows.withColumn("_group", F.pmod("_h", F.lit(groups)))
    order = Window.partitionBy("_group").orderBy("_h", *key)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*features)
    rows = rows.withColumn("_next", F.coalesce(F.lead(values).over(order), F.first(values).over(whole)))
    rows = rows.withColumn("_feature", F.explode(F.array(*map(F.lit, features))))
    moved = {f: F.when(F.col("_feature") == f, F.col("_next")[f]).otherwise(F.col(f)) for f in features}
    return rows.withColumns(moved).drop("_h", "_group", "_next")


def importances(model: Forest) -> list[tuple[str, float]]:
    """Gini decrease by input over all trees, as shares of the whole."""
    total = np.sum([a.values.to_numpy() for a in model.trees.column("decrease")], axis=0)
    return list(zip(model.features, (total / max(total.sum(), 1e-300)).tolist()))
