"""Standardised precipitation index kernel: gamma CDF with a zero mass, then the normal quantile.

The per-cell, per-calendar-month gamma fit is aggregated by Spark (mean and mean log of positive
totals, share of zeros) and Thom's estimator turns it into shape and scale. Only the final transform,
which needs the regularised incomplete gamma function, runs here in Arrow batches.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from statloom.runtime import ship_by_value

ship_by_value(__name__)

_EPS = 1e-12
_NORMAL = NormalDist()


def lower_gamma_regularized(a: float, x: float) -> float:
    """P(a, x) by its series for x < a + 1, else by the continued fraction of Q(a, x).

    NaN if neither converges within 500 terms.
    """
    if x <= 0:
        return 0.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(500):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        else:
            return math.nan
        return total * math.exp(-x + a * math.log(x) - gln)
    b = x + 1 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for n in range(1, 500):
        an = -n * (n - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    else:
        return math.nan
    return 1.0 - math.exp(-x + a * math.log(x) - gln) * h


def spi_value(x: float, shape: float, scale: float, zero_share: float) -> float | None:
    """The normal quantile of the probability of ``x``, kept within one in a million of 0 and 1."""
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (x, shape, scale, zero_share)):
        return None
    if shape <= 0 or scale <= 0:
        return None
    h = zero_share + (1 - zero_share) * lower_gamma_regularized(shape, x / scale) if x > 0 else zero_share
    if math.isnan(h):
        return None
    h = min(max(h, 1e-6), 1 - 1e-6)
    return _NORMAL.inv_cdf(h)


@F.pandas_udf(DoubleType())
def spi(x: pd.Series, shape: pd.Series, scale: pd.Series, zero_share: pd.Series) -> pd.Series:
    values = [
        spi_value(a, b, c, d)
        for a, b, c, d in zip(x.to_numpy(float), shape.to_numpy(float), scale.to_numpy(float), zero_share.to_numpy(float))
    ]
    return pd.Series(np.array([np.nan if v is None else v for v in values], dtype=float))
