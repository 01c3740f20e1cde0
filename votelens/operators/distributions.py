"""Student's t distribution, vectorised with NumPy, for finishing tests on aggregated rows.

Spark SQL has no t distribution.  These functions run on the few aggregated
rows of a screening report (one per feature), inside ``mapInPandas``.

With ``t = sqrt(df) / tan(angle)`` the tail beyond ``t`` is the integral of
``sin(angle) ** (df - 1)`` from 0 to that angle, up to a constant.  It is summed over points
that crowd at both ends of the interval, where the integrand may be steep.
"""

from __future__ import annotations

import math

import numpy as np

_STEPS = np.linspace(-3.4, 3.4, 273)
_SHARE = 1 / (1 + np.exp(-np.pi * np.sinh(_STEPS)))  # how far along the interval each point lies
_WEIGHT = np.pi * np.cosh(_STEPS) * _SHARE / (1 + np.exp(np.pi * np.sinh(_STEPS))) * (_STEPS[1] - _STEPS[0])


def _two_tails(angle: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Mass of both tails beyond ``sqrt(df) / tan(angle)``."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    scale = log_gamma((df + 1) / 2) - log_gamma(df / 2) - math.log(math.pi) / 2
    height = np.log(np.sin(angle[..., None] * _SHARE)) * (df[..., None] - 1) + scale[..., None]
    return np.minimum(1.0, 2 * angle * (np.exp(height) @ _WEIGHT))


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom (NaN where undefined)."""
    t, df = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(t, df))
    known = np.isfinite(t) & np.isfinite(df) & (df > 0)
    df = np.where(known, df, 1.0)
    angle = np.arctan2(np.sqrt(df), np.abs(np.where(known, t, 0.0)))
    return np.where(known, _two_tails(angle, df), np.nan)


def t_quantile(prob: float, df) -> np.ndarray:
    """Quantile of Student's t for ``prob`` > 0.5 (NaN where undefined), by halving the range of angles."""
    df = np.asarray(df, dtype=float)
    known = np.isfinite(df) & (df > 0)
    safe = np.where(known, df, 1.0)
    angle, step = np.zeros_like(safe), np.pi / 2
    for _ in range(54):
        step /= 2
        angle = np.where(_two_tails(angle + step, safe) <= 2 * (1 - prob), angle + step, angle)
    return np.where(known, np.sqrt(safe) / np.tan(angle + step / 2), np.nan)
