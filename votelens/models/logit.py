"""Binomial logistic regression by distributed IRLS, with BIC term searches.

A search step has many candidate models (the current terms plus or minus one
feature).  They are fitted together: every Newton iteration is one pass over
the cached training rows, in which each partition computes, for every
candidate, its partial ``X'WX``, score vector ``X'(y - mu)`` and deviance with
NumPy on Arrow batches.  Spark sums those partials, and only the summed,
model-sized matrices reach the driver for the Newton update.
Scoring is a built-in Spark expression of the fitted coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votelens.operators.sums import matrix, sum_arrays

INTERCEPT = "(Intercept)"
SEARCH_GAIN = 1e-6  # deviance to which candidates of a search are fitted; the last model is fitted fully


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray                      # intercept first
    cov: np.ndarray | None
    deviance: float
    iterations: int
    converged: bool
    separated: bool
    n: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.terms) + 1

    def bic(self) -> float:
        return self.deviance + math.log(self.n) * self.k

    def aic(self) -> float:
        return self.deviance + 2 * self.k

    def probability(self, column: Callable[[str], Column] = F.col) -> Column:
        """The model as an expression; ``column`` gives that of each term."""
        eta = F.lit(float(self.coef[0]))
        for t, b in zip(self.terms, self.coef[1:]):
            eta = eta + F.lit(float(b)) * column(t)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _partials(features: list[str], label: str, models: list[tuple[list[int], np.ndarray]]):
    """For every candidate model ``X'WX``, the score vector, the deviance and the row count of a batch, end to end."""

    def run(batch: pa.RecordBatch) -> np.ndarray:
        x_all, y = matrix(batch, features), matrix(batch, [label])[:, 0]
        whole = np.isfinite(x_all).all(axis=1) & np.isfinite(y)
        x_all, y = np.column_stack([np.ones(whole.sum()), x_all[whole]]), y[whole]
        parts = []
        for idx, beta in models:
            x = x_all[:, [0, *(i + 1 for i in idx)]]
            mu = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -700, 700)))
            h = (x * (mu * (1 - mu))[:, None]).T @ x
            ll = np.log(np.maximum(np.where(y > 0.5, mu, 1 - mu), 1e-300))
            parts += [h.ravel(), x.T @ (y - mu), [-2.0 * ll.sum(), len(y)]]
        return np.concatenate(parts)

    return run


def fit_many(train: DataFrame, features: Sequence[str], label: str, candidates: Sequence[Sequence[str]],
             start: Sequence[np.ndarray | None] | None = None, max_iter: int = 50,
             tol: float = 1e-10, gain: float = 0.0) -> list[LogitFit]:
    """Fit several logistic models (each a subset of ``features``) on the same rows by IRLS.

    Rows with a missing value are left out.  ``train`` should be cached or checkpointed; every
    iteration reads it once.  A model is also done once its next step is expected to lower the deviance
    by less than ``gain``; it still takes that step.
    """
    features = list(features)
    pos_of = {f: i for i, f in enumerate(features)}
    cands = [list(c) for c in candidates]
    betas = [np.asarray(s, dtype=float) if s is not None else np.zeros(len(c) + 1)
             for c, s in zip(cands, start or [None] * len(cands))]
    warm = [bool(np.any(b)) for b in betas]
    done = [False] * len(cands)
    settled = [False] * len(cands)
    last_dev = [math.inf] * len(cands)
    accepted = [b.copy() for b in betas]
    halvings = [0] * len(cands)
    iters = [0] * len(cands)
    covs: list[np.ndarray | None] = [None] * len(cands)
    n_rows = [0] * len(cands)
    rows = train.select(*features, F.col(label).cast("double").alias(label))
    for _ in range(max_iter + 30):
        active = [i for i in range(len(cands)) if not done[i]]
        if not active:
            break
        models = [([pos_of[f] for f in cands[i]], betas[i]) for i in active]
        sizes = [(len(cands[i]) + 1) * (len(cands[i]) + 2) + 2 for i in active]
        sums = sum_arrays(rows, _partials(features, label, models), sum(sizes))
        for i, vec in zip(active, np.split(sums, np.cumsum(sizes)[:-1])):
            p = len(cands[i]) + 1
            h = vec[: p * p].reshape(p, p)
            g = vec[p * p: p * p + p]
            dev, n = vec[-2], vec[-1]
            n_rows[i] = int(n) if np.isfinite(n) else 0
            iters[i] += 1
            # Step halving, as in the usual IRLS: a step that raises the deviance
            # (or overflows) is halved back towards the last accepted point.
            if not np.isfinite(dev) or not np.all(np.isfinite(h)) or dev > last_dev[i] + 1e-9 * (abs(dev) + 1):
                if warm[i]:  # the given start was too far off to be of use
                    warm[i], last_dev[i] = False, math.inf
                    betas[i] = accepted[i] = np.zeros(p)
                    continue
                halvings[i] += 1
                if halvings[i] > 30 or iters[i] > max_iter + 30:
                    betas[i] = accepted[i]
                    done[i] = True
                else:
                    betas[i] = (betas[i] + accepted[i]) / 2
                continue
            halvings[i] = 0
            try:
                inv = np.linalg.inv(h)
            except np.linalg.LinAlgError:
                inv = np.linalg.pinv(h)
            covs[i] = inv
            converged = abs(dev - last_dev[i]) / (abs(dev) + 0.1) < tol
            accepted[i] = betas[i].copy()
            if dev < 2 * math.log(2):  # every row is on its side of one half, so the deviance can be brought to 0
                last_dev[i], done[i] = 0.0, True
                continue
            last_dev[i] = dev
            settled[i] = bool(converged)
            with np.errstate(over="ignore", invalid="ignore"):
                step = inv @ g if np.all(np.isfinite(inv)) else np.full(len(g), np.nan)
            if converged or iters[i] >= max_iter or not np.all(np.isfinite(step)):
                done[i] = True
                continue
            betas[i] = betas[i] + step
            if abs(g @ step) < gain:
                done[i] = settled[i] = True
    fits = []
    for i, c in enumerate(cands):
        separated = bool(np.max(np.abs(betas[i])) > 1e3) or last_dev[i] < 1e-6
        fits.append(LogitFit(c, betas[i], covs[i], float(last_dev[i]), iters[i], settled[i], separated, n_rows[i]))
    return fits


def coefficient_table(fit: LogitFit, null_deviance: float) -> pd.DataFrame:
    """Estimates, standard errors, z, two-sided normal p-values and fit statistics, one row per term."""
    se = np.sqrt(np.clip(np.diag(fit.cov), 0, None)) if fit.cov is not None else np.full(fit.k, np.nan)
    z = fit.coef / se
    p = np.array([math.erfc(abs(v) / math.sqrt(2)) if np.isfinite(v) else np.nan for v in z])
    return pd.DataFrame({
        "term": [INTERCEPT] + fit.terms,
        "estimate": fit.coef, "std_error": se, "z": z, "p_value": p,
        "deviance": fit.deviance, "null_deviance": null_deviance, "aic": fit.aic(),
        "separated": fit.separated,
    })


@dataclass
class SearchStep:
    step: int
    move: str
    bic: float
    terms: list[str]


def bic_search(train: DataFrame, features: Sequence[str], label: str, direction: str) -> tuple[list[SearchStep], LogitFit]:
    """Greedy BIC search: ``both`` and ``forward`` start from the intercept-only model,
    ``backward`` from all features.  Each step takes the single best move (ties to the
    earlier feature in table order) and the search stops when no move lowers BIC."""
    features = list(features)
    current = [] if direction in ("both", "forward") else list(features)
    fit = fit_many(train, features, label, [current])[0]
    steps = [SearchStep(0, "start", fit.bic(), list(current))]
    while True:  # ends by itself, since every step lowers BIC
        moves: list[tuple[str, list[str], np.ndarray]] = []
        if direction in ("both", "forward"):
            for f in features:
                if f not in current:
                    terms = [t for t in features if t in current or t == f]
                    start = np.concatenate([[fit.coef[0]], [fit.coef[1 + current.index(t)] if t in current else 0.0
                                                            for t in terms]])
                    moves.append(("+" + f, terms, start))
        if direction in ("both", "backward"):
            for f in current:
                terms = [t for t in current if t != f]
                start = np.concatenate([[fit.coef[0]], [fit.coef[1 + current.index(t)] for t in terms]])
                moves.append(("-" + f, terms, start))
        if not moves:
            break
        fits = fit_many(train, features, label, [m[1] for m in moves], [m[2] for m in moves], gain=SEARCH_GAIN)
        order = {f: i for i, f in enumerate(features)}
        best = min(range(len(moves)), key=lambda i: (fits[i].bic(), order[moves[i][0][1:]]))
        if not fits[best].bic() < steps[-1].bic:
            break
        fit = fits[best]
        current = moves[best][1]
        steps.append(SearchStep(len(steps), moves[best][0], fit.bic(), list(current)))
    return steps, fit_many(train, features, label, [current], [fit.coef])[0]


def null_deviance(train: DataFrame, label: str) -> float:
    r = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("k")).first()
    n, k = r["n"], r["k"]
    if n == 0 or k in (0, n):
        return 0.0
    p = k / n
    return -2.0 * (k * math.log(p) + (n - k) * math.log(1 - p))
