"""A small feed-forward network trained by distributed L-BFGS.

One hidden layer of tanh units feeds a sigmoid output.  A training round is one step of the optimiser,
whose memory of earlier steps lasts through the whole run.  The round reads the rows once: every task
adds up loss, gradient and right predictions for several step lengths at a time, Spark sums them, and
the best length is taken.  Only arrays as large as the network reach the driver.  Scoring is a built-in
expression of the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votelens.operators.sums import matrix, sum_arrays

HIDDEN = 4
STEPS = (1.0, 0.3, 0.1, 0.01, 2.0)  # lengths tried in each round, as multiples of the proposed step
MEMORY = 10  # earlier steps from which the optimiser estimates the curvature
CLIP = 1e-7  # probabilities are kept away from 0 and 1 by so much in the loss


@dataclass
class Network:
    """``weights`` holds for each hidden unit a bias and a weight per term, then those of the output."""

    terms: list[str]
    weights: np.ndarray

    def probability(self, column: Callable[[str], Column] = F.col) -> Column:
        """The network as an expression; ``column`` gives that of each term."""
        inner, outer = layers(self.weights, len(self.terms))
        total = F.lit(float(outer[0]))
        for unit, weight in zip(inner, outer[1:]):
            signal = F.lit(float(unit[0]))
            for term, w in zip(self.terms, unit[1:]):
                signal = signal + F.lit(float(w)) * column(term)
            total = total + F.lit(float(weight)) * F.tanh(signal)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


@dataclass
class Round:
    """The weights after a round, with loss and accuracy on training and on validation rows."""

    number: int
    weights: np.ndarray
    loss: float | None
    accuracy: float | None
    val_loss: float | None
    val_accuracy: float | None


def layers(weights: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    return weights[: HIDDEN * (terms + 1)].reshape(HIDDEN, terms + 1), weights[HIDDEN * (terms + 1):]


def loss_and_gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's probability and loss, and the gradient of the summed loss; ``x`` begins with a column of ones."""
    inner, outer = layers(weights, x.shape[1] - 1)
    hidden = np.column_stack([np.ones(len(x)), np.tanh(x @ inner.T)])
    p = 1 / (1 + np.exp(-np.clip(hidden @ outer, -700, 700)))
    off = p - y
    back = off[:, None] * outer[1:] * (1 - hidden[:, 1:] ** 2)
    loss = -np.log(np.clip(np.where(y > 0.5, p, 1 - p), CLIP, 1 - CLIP))
    return p, loss, np.concatenate([(back.T @ x).ravel(), off @ hidden])


def _evaluate(terms: Sequence[str], label: str, candidates: Sequence[np.ndarray]):
    """Per candidate: the gradient, then rows, loss and right predictions on training and validation rows.

    A row without all inputs has no loss and is predicted 0.
    """
    def run(batch: pa.RecordBatch) -> np.ndarray:
        x, y, train = matrix(batch, terms), matrix(batch, [label])[:, 0], matrix(batch, ["_train"])[:, 0] > 0
        whole = np.isfinite(x).all(axis=1)
        x = np.column_stack([np.ones(whole.sum()), x[whole]])
        parts = []
        for weights in candidates:
            right = y < 0.5
            p, loss, _ = loss_and_gradient(weights, x, y[whole])
            right[whole] = (p > 0.5) == (y[whole] > 0.5)
            parts.append(loss_and_gradient(weights, x[train[whole]], y[whole & train])[2])
            parts += [[(whole & of).sum(), loss[of[whole]].sum(), of.sum(), right[of].sum()] for of in (train, ~train)]
        return np.concatenate(parts)
    return run


def direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Minus the gradient times the inverse curvature that ``steps``, pairs of moves and gradient changes, show."""
    d, used = -gradient, []
    for move, change in reversed(steps):
        share = move @ d / (move @ change)
        used.append(share)
        d = d - share * change
    if steps:
        move, change = steps[-1]
        d = d * (move @ change) / (change @ change)
    for (move, change), share in zip(steps, reversed(used)):
        d = d + (share - change @ d / (move @ change)) * move
    return d


def train_network(rows: DataFrame, terms: Sequence[str], label: str, rounds: int = 40, seed: int = 1,
                  split: str = "split") -> list[Round]:
    """Train on the rows of split ``train`` and report every round on them and on those of ``valid``.

    ``rows`` should be stored, since each round reads them, and their ``terms`` standardised.
    """
    terms = list(terms)
    data = rows.filter(F.col(split).isin("train", "valid") & F.col(label).isNotNull()).select(
        *terms, F.col(label).cast("double").alias(label), (F.col(split) == "train").cast("int").alias("_train"))
    size = HIDDEN * (len(terms) + 2) + 1

    def evaluate(candidates: Sequence[np.ndarray]) -> list[tuple[float, np.ndarray, list]]:
        found = []
        for part in sum_arrays(data, _evaluate(terms, label, candidates), (size + 8) * len(candidates)).reshape(-1, size + 8):
            counts = part[size:].reshape(2, 4)
            measures = [float(a / b) if b else None for n, loss, every, right in counts for a, b in ((loss, n), (right, every))]
            found.append((measures[0] if measures[0] is not None else np.inf, part[:size] / max(counts[0, 0], 1), measures))
        return found

    weights = np.random.default_rng(seed).normal(0, 1 / np.sqrt(len(terms) + 1), size)
    (loss, gradient, measures), = evaluate([weights])
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    history = []
    for number in range(1, rounds + 1):
        proposed = direction(gradient, steps)
        candidates = [weights + length * proposed for length in STEPS]
        best = min(zip(evaluate(candidates), candidates), key=lambda found: found[0][0])
        if best[0][0] < loss:
            (loss, changed, measures), moved = best
            if (moved - weights) @ (changed - gradient) > 1e-12:
                steps = [*steps, (moved - weights, changed - gradient)][-MEMORY:]
            weights, gradient = moved, changed
        else:
            steps = []  # start again from the gradient alone
        history.append(Round(number, weights, *measures))
    return history


def best_round(history: Sequence[Round]) -> Round:
    """The round with the highest validation accuracy, the earliest among equals."""
    return max(history, key=lambda r: (r.val_accuracy or 0.0, -r.number))
