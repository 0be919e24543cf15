"""Quantiles of Student's t distribution, for confidence bands.

A fit needs one quantile, computed once on the driver from its number of
degrees of freedom. With t = sqrt(df) tan(a), the probability between 0 and t
is a constant times the integral of cos(a) to the power df - 1, which
Simpson's rule gives; the quantile is found by bisection. From a million degrees
of freedom on, the normal quantile with its first correction term is as good.
"""

from __future__ import annotations

import math
from statistics import NormalDist

PANELS = 2_000
NEARLY_NORMAL = 1e6


def t_cdf(t: float, df: float) -> float:
    """P(T <= t) for Student's t with ``df`` degrees of freedom."""
    end = math.atan(abs(t) / math.sqrt(df))
    step = end / PANELS
    weights = (1 if i in (0, PANELS) else 4 if i % 2 else 2 for i in range(PANELS + 1))
    area = sum(w * math.cos(i * step) ** (df - 1) for i, w in enumerate(weights)) * step / 3
    constant = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    return 0.5 + math.copysign(constant * area, t)


def t_quantile(p: float, df: float) -> float:
    """The ``p`` quantile of Student's t with ``df`` degrees of freedom."""
    if not 0.0 < p < 1.0 or df <= 0:
        raise ValueError("need 0 < p < 1 and df > 0")
    if p < 0.5:
        return -t_quantile(1.0 - p, df)
    if df >= NEARLY_NORMAL:
        z = NormalDist().inv_cdf(p)
        return z + (z**3 + z) / (4 * df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(60):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-12 * max(1.0, hi):
            break
    return (lo + hi) / 2.0
