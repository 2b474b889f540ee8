"""Quantiles of Student's t distribution.

Spark SQL has no t quantile, and the confidence bands of linear trends need
one per fitted line.  For few degrees of freedom the distribution function is
a finite trigonometric sum, inverted by bisection; for many, the quantile is a
series around the normal one, whose error shrinks with the fifth power of the
degrees of freedom.  Both agree to about 1e-12 where they meet.
"""

from __future__ import annotations

import math
from statistics import NormalDist

# Degrees of freedom from which the series is exact to double precision for common confidence levels.
MANY = 1000


def t_cdf(t: float, df: int) -> float:
    """P(T <= t) for a whole number of degrees of freedom."""
    angle = math.atan2(t, math.sqrt(df))
    sine, cosine = math.sin(angle), math.cos(angle)
    odd = df % 2
    term = cosine if odd else 1.0
    total = term if df > 1 else 0.0
    for k in range(2 + odd, df, 2):
        term *= (k - 1) / k * cosine * cosine
        total += term
    inside = (angle + sine * total) * 2 / math.pi if odd else sine * total
    return 0.5 + 0.5 * inside


def _series(p: float, df: float) -> float:
    z = NormalDist().inv_cdf(p)
    s = z * z
    terms = [
        z * (s + 1) / 4,
        z * ((5 * s + 16) * s + 3) / 96,
        z * (((3 * s + 19) * s + 17) * s - 15) / 384,
        z * ((((79 * s + 776) * s + 1482) * s - 1920) * s - 945) / 92160,
    ]
    return z + sum(term / df**k for k, term in enumerate(terms, 1))


def t_quantile(p: float, df: float) -> float | None:
    """The p-quantile of Student's t with ``df`` (whole) degrees of freedom (None when df < 1)."""
    if df is None or df < 1 or not (0.0 < p < 1.0):
        return None
    if df >= MANY:
        return _series(p, df)
    if p < 0.5:
        return -t_quantile(1.0 - p, df)
    low, high = 0.0, 1.0
    while t_cdf(high, int(df)) < p:
        low, high = high, high * 2
    while high - low > 1e-14 * max(1.0, high):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if t_cdf(middle, int(df)) < p else (low, middle)
    return (low + high) / 2
