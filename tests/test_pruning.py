"""Pruning against a plain search through all subtrees, and on a tree of 100,000 nodes."""

import random
import time

import numpy as np
import pandas as pd

from votelens.models.pruning import Pruning, tuned_f1


def grown(rng, most, depth=0, nodes=None, parent=None):
    """A random node table in which every split lowers the training error."""
    nodes = [] if nodes is None else nodes
    me = len(nodes)
    nodes.append(dict(node_id=me, parent_id=parent, depth=depth, left=None, right=None, feature=None))
    if len(nodes) < most and depth < 25 and (depth < 2 or rng.random() < 0.8):
        for side in ("left", "right"):
            nodes[me][side] = len(nodes)
            grown(rng, most, depth + 1, nodes, me)
        nodes[me]["feature"] = rng.choice("abc")
        children = [nodes[nodes[me][side]] for side in ("left", "right")]
        nodes[me] |= {c: sum(child[c] for child in children) for c in ("n", "n1")}
    else:
        n = rng.randrange(7, 40)
        nodes[me] |= {"n": n, "n1": rng.choice([0, 1, n - 1, n, n // 3])}
    return nodes


def plain_path(nodes):
    """Undo the weakest splits step by step, looking through the whole tree each time."""
    error = [min(r["n1"], r["n"] - r["n1"]) for r in nodes]
    undone = set()
    leaves = lambda i: [i] if i in undone or nodes[i]["left"] is None else leaves(nodes[i]["left"]) + leaves(nodes[i]["right"])
    inner = lambda i: [] if i in undone or nodes[i]["left"] is None else [i, *inner(nodes[i]["left"]), *inner(nodes[i]["right"])]
    path = [(0.0, sorted(leaves(0)))]
    while inner(0):
        link = {i: (error[i] - sum(error[j] for j in leaves(i))) / ((len(leaves(i)) - 1) * error[0]) for i in inner(0)}
        lowest = min(link.values())
        undone |= {i for i, g in link.items() if g <= lowest + 1e-12}
        path.append((lowest, sorted(leaves(0))))
    return path


def test_equals_plain_path():
    rng = random.Random(2)
    compared = 0
    for _ in range(600):
        nodes = grown(rng, 40)
        path = plain_path(nodes) if min(nodes[0]["n1"], nodes[0]["n"] - nodes[0]["n1"]) else []
        if any(b[0] <= a[0] for a, b in zip(path, path[1:])):
            continue  # a split that saves nothing, which a grown tree never has
        pruning = Pruning(pd.DataFrame(nodes))
        if not path:
            continue
        compared += 1
        assert np.allclose(pruning.cp, [cp for cp, _ in path])
        zeros, ones = ([rng.randrange(5) if r["left"] is None else 0 for r in nodes] for _ in range(2))
        wrong = pruning.errors(np.array(zeros), np.array(ones))
        for k, (_, leaves) in enumerate(path):
            assert pruning.leaves_of(k).tolist() == leaves and pruning.leaves[k] == len(leaves)
            owner = pruning.leaf_above(k)
            errors = 0
            for i, r in enumerate(nodes):
                if r["left"] is None:
                    at = i
                    while at not in leaves:
                        at = nodes[at]["parent_id"]
                    assert owner[i] == at
                    errors += zeros[i] if nodes[at]["n1"] / nodes[at]["n"] > 0.5 else ones[i]
            assert wrong[k] == errors
    assert compared > 30


def test_large_tree_takes_seconds():
    """A tree of 2**17 - 1 nodes whose leaves are pure and of changing size."""
    size, rng = 2**17 - 1, np.random.default_rng(1)
    n, n1 = np.zeros(size), np.zeros(size)
    n[size // 2:] = rng.integers(7, 1000, size - size // 2)
    n1[size // 2:] = n[size // 2:] * (np.arange(size - size // 2) % 2)
    for i in range(size // 2 - 1, -1, -1):
        n[i], n1[i] = n[2 * i + 1] + n[2 * i + 2], n1[2 * i + 1] + n1[2 * i + 2]
    i = np.arange(size)
    inner = i < size // 2
    nodes = pd.DataFrame({
        "node_id": i, "parent_id": np.where(i > 0, (i - 1) // 2, np.nan), "depth": np.log2(i + 1).astype(int), "n": n, "n1": n1,
        "left": np.where(inner, 2 * i + 1, np.nan), "right": np.where(inner, 2 * i + 2, np.nan), "feature": np.where(inner, "a", None)})
    began = time.time()
    pruning = Pruning(nodes)
    assert time.time() - began < 30
    assert pruning.leaves[0] == size // 2 + 1 and pruning.leaves[-1] == 1 and (np.diff(pruning.rel_error) > 0).all()


def test_tuned_threshold():
    """Scores .9 .8 .7 .7 .6 .5 .3 .1 of classes 1 1 1 0 1 0 1 0."""
    scores = np.array([0.1, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9])
    f1, threshold = tuned_f1(scores, np.array([1, 0, 1, 0, 1, 0, 0]), np.array([0, 1, 0, 1, 1, 1, 1]))
    assert abs(threshold - 0.55) < 1e-12 and abs(f1 - 0.8) < 1e-12
    assert tuned_f1(scores[:1], np.array([1]), np.array([1])) == (0.0, None)
