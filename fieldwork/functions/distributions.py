"""Tail probabilities of the t, chi-square and normal distributions.

They turn a handful of aggregated test statistics into p-values, so they are
plain Python on scalars (regularized incomplete beta and gamma functions by
continued fractions and series), wrapped as Arrow-batched pandas UDFs to be
applied to small result DataFrames on the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def gammainc_upper(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER + 1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper(x: float, df: float) -> float:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom."""
    if x is None or df is None or math.isnan(x) or df <= 0:
        return float("nan")
    return gammainc_upper(df / 2.0, x / 2.0)


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal variable."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _lift(fn, *series: pd.Series) -> pd.Series:
    out = [
        None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else fn(*vals)
        for vals in zip(*[s.astype("float64").tolist() for s in series])
    ]
    return pd.Series(out, dtype="float64").replace({np.nan: None})


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _lift(t_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def _chi2_upper_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _lift(chi2_upper, x, df)


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided t-test p-value column."""
    return _t_two_sided_udf(t.cast("double"), df.cast("double"))


def chi2_p_value(x: Column, df: Column) -> Column:
    """Upper-tail chi-square p-value column."""
    return _chi2_upper_udf(x.cast("double"), df.cast("double"))


def normal_p_value(z: Column) -> Column:
    """Two-sided normal p-value column: erfc(|z| / sqrt 2)."""
    return _normal_two_sided_udf(z.cast("double"))


@F.pandas_udf(T.DoubleType())
def _normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _lift(normal_two_sided, z)
