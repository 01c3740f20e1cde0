"""Cost-complexity pruning of a grown tree.

The subtrees of a tree are nested: each step undoes the splits that lower the training error least per
leaf they add, until only the root is left.  All that has to be known about them is at which step a
node's split is undone and at which step the node disappears.  A sum over the leaves of every subtree,
such as its validation error, then follows from one pass over the nodes.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Choice:
    """A subtree, its number of leaves, and how good it is on validation rows."""

    k: int
    leaves: int
    score: float
    threshold: float | None = None


class Pruning:
    """The nested subtrees of a node table, numbered from 0, the full tree, to the root alone.

    ``undone[i]`` is the first subtree in which node ``i`` is a leaf, ``gone[i]`` the first without it.
    """

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes
        place = {node: i for i, node in enumerate(nodes["node_id"])}
        at = lambda column: np.array([-1 if pd.isna(v) else place[int(v)] for v in nodes[column]], np.int64)
        self.parent, self.left, self.right = at("parent_id"), at("left"), at("right")
        self.n, self.n1 = (nodes[c].to_numpy(dtype=float) for c in ("n", "n1"))
        self.depth = nodes["depth"].to_numpy()
        self.levels = [np.flatnonzero(self.depth == d) for d in range(self.depth.max() + 1)]
        self.share = self.n1 / self.n
        self.error = np.minimum(self.n1, self.n - self.n1)
        self.root_error = float(self.error[self.levels[0][0]])
        self.undone, self.cp = self._undo_splits()
        self.gone = np.full(len(nodes), len(self.cp))
        for level in self.levels[1:]:
            above = self.parent[level]
            self.gone[level] = np.minimum(self.gone[above], self.undone[above])
        self.leaves = self.sums_over_leaves(np.ones(len(nodes))).astype(int)
        errors = self.sums_over_leaves(self.error)
        self.rel_error = errors / self.root_error if self.root_error else np.zeros(len(errors))

    def totals(self, at_leaves: np.ndarray) -> np.ndarray:
        """For each node the sum of what is given at the full tree's leaves below it."""
        sums = at_leaves.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def _undo_splits(self) -> tuple[np.ndarray, np.ndarray]:
        is_leaf = self.left < 0
        leaves, below = self.totals(is_leaf), self.totals(np.where(is_leaf, self.error, 0))
        undone = np.where(is_leaf, 0, -1)
        removed = np.zeros(len(undone), bool)

        def link(i: int) -> float:  # training error that the splits below a node save for each leaf they add
            more = (leaves[i] - 1) * self.root_error
            return (self.error[i] - below[i]) / more if more > 0 else 0.0

        heap = [(link(i), i) for i in np.flatnonzero(~is_leaf).tolist()]
        heapq.heapify(heap)
        cp = [0.0]
        weakest = None
        while heap:
            was, i = heapq.heappop(heap)
            if removed[i]:
                continue
            now = link(i)  # it may have grown, as splits further down were undone
            if now > was:
                heapq.heappush(heap, (now, i))
                continue
            if weakest is None or now > weakest + 1e-12 * max(1.0, weakest):
                weakest = now
                cp.append(now)
            undone[i] = len(cp) - 1
            under = [self.left[i], self.right[i]]
            while under:
                j = under.pop()
                if not removed[j]:
                    removed[j] = True
                    under += [self.left[j], self.right[j]] if undone[j] < 0 else []
                    undone[j] = undone[j] if undone[j] >= 0 else len(cp) - 1
            fewer, more = leaves[i] - 1, self.error[i] - below[i]
            while i >= 0:
                leaves[i] -= fewer
                below[i] += more
                i = self.parent[i]
        return undone, np.array(cp)

    def sums_over_leaves(self, values: np.ndarray) -> np.ndarray:
        """For each subtree the sum over its leaves of a value that each node has as a leaf."""
        change = np.zeros(len(self.cp) + 1)
        stays = self.undone < self.gone
        np.add.at(change, self.undone[stays], values[stays])
        np.subtract.at(change, self.gone[stays], values[stays])
        return np.cumsum(change)[:-1]

    def leaves_of(self, k: int) -> np.ndarray:
        return np.flatnonzero((self.undone <= k) & (k < self.gone))

    def splits_of(self, k: int) -> np.ndarray:
        return np.flatnonzero((self.undone > k) & (k < self.gone))

    def leaf_above(self, k: int) -> np.ndarray:
        """For each node the leaf of subtree ``k`` that it is or lies below."""
        owner = np.arange(len(self.parent))
        for level in self.levels[1:]:
            owner[level] = np.where(self.gone[level] <= k, owner[self.parent[level]], level)
        return owner

    def subtree_for(self, penalty: float) -> int:
        """The smallest subtree that minimises relative error plus ``penalty`` for each split."""
        return int(np.flatnonzero(self.cp <= penalty * (1 + 1e-12))[-1])

    def importance(self, k: int) -> dict[str, float]:
        """Gini impurity that the splits of subtree ``k`` take away, by input."""
        impurity = 2 * self.n1 * (1 - self.share)
        splits = self.splits_of(k)
        less = impurity[splits] - impurity[self.left[splits]] - impurity[self.right[splits]]
        return pd.Series(less).groupby(self.nodes["feature"].to_numpy()[splits]).sum().to_dict()

    def errors(self, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Wrong predictions of each subtree for rows counted by class at the full tree's leaves."""
        return self.sums_over_leaves(np.where(self.share > 0.5, self.totals(zeros), self.totals(ones)))

    def by_error(self, zeros: np.ndarray, ones: np.ndarray) -> Choice:
        """The subtree with the lowest share of wrong validation rows, the smallest among equals."""
        errors = self.errors(zeros, ones)
        k = int(np.flatnonzero(errors == errors.min())[-1])
        return Choice(k, int(self.leaves[k]), float(errors[k] / max((zeros + ones).sum(), 1)))

    def by_f1(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[list[Choice], Choice]:
        """Validation F1 of each subtree at its own tuned threshold, and the best, the smallest among equals."""
        zeros, ones = self.totals(zeros), self.totals(ones)
        found = []
        for k, size in enumerate(self.leaves):
            leaves = self.leaves_of(k)
            leaves = leaves[zeros[leaves] + ones[leaves] > 0]
            scores, group = np.unique(self.share[leaves], return_inverse=True)
            no, yes = np.bincount(group, zeros[leaves], len(scores)), np.bincount(group, ones[leaves], len(scores))
            found.append(Choice(k, int(size), *tuned_f1(scores, no, yes)))
        return found, max(found, key=lambda c: (c.score, -c.leaves))


def tuned_f1(scores: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> tuple[float, float | None]:
    """F1 and the threshold nearest the top-left corner of the ROC curve, from class counts by ascending score."""
    if len(scores) < 2 or not zeros.sum() or not ones.sum():
        return 0.0, None
    hits, alarms = np.cumsum(ones[::-1])[::-1][1:], np.cumsum(zeros[::-1])[::-1][1:]  # at or above each score but the lowest
    distance = (1 - hits / ones.sum()) ** 2 + (alarms / zeros.sum()) ** 2
    at = int(np.argmin(distance))
    threshold = float((scores[at] + scores[at + 1]) / 2)
    return float(2 * hits[at] / (hits[at] + alarms[at] + ones.sum())), threshold
