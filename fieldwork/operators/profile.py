"""Profile-likelihood confidence intervals for a logistic model.

For a coefficient j and a value b, the profile deviance D_j(b) is the least
deviance over all other coefficients with coefficient j held at b. A bound of
the level-L interval is a b with D_j(b) - D_min = q, the chi-square(1)
quantile of L.

D_j is convex with its minimum at the estimate. On either side it therefore
either crosses q once, or never rises at all: then the data do not limit the
coefficient on that side (its estimate is infinite) and the bound is null.
The square root of D_j(b) - D_min is nearly linear in b, so Newton steps on it
find the crossing quickly; they are kept inside the bracket known so far.

Every (coefficient, side) pair is searched at once: one pass over the data
gives, for each pair at its current point, the gradient, Hessian and deviance,
computed per task with NumPy and summed by Spark. Between two values of b the
free coefficients are fitted again by Newton steps, shortened when the
deviance would rise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.distributions import chi2_upper
from fieldwork.operators.relational import STATISTICS, statistic_rows, sum_statistics
from fieldwork.session import checkpointed

#: A side is open if the deviance has not risen after the linear predictor of some row moved this far
#: (and past the estimates, which are large but finite numbers where the true ones are infinite).
FAR = 30.0
FLAT = 1e-6
LONGEST = 30.0


def chi2_quantile(level: float, df: float = 1.0) -> float:
    """The chi-square quantile with upper tail 1 - level (by bisection)."""
    lo, hi = 0.0, 1.0
    while chi2_upper(hi, df) > 1 - level:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if chi2_upper(mid, df) > 1 - level:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _pass_fn(betas: np.ndarray):
    c, p = betas.shape

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((c, p + p * p + 1))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy())])
            y = pdf["y"].to_numpy(dtype=float)
            for i in range(c):
                eta = x @ betas[i]
                mu = 0.5 * (1.0 + np.tanh(0.5 * eta))
                w = mu * (1 - mu)
                grad = x.T @ (y - mu)
                hess = (x.T * w) @ x
                dev = 2.0 * float(np.sum(np.logaddexp(0.0, eta) - y * eta))
                acc[i] += np.concatenate([grad, hess.ravel(), [dev]])
        yield statistic_rows(dict(enumerate(acc)))

    return fn


def _pass(data: DataFrame, betas: np.ndarray) -> list[np.ndarray]:
    c, p = betas.shape
    size = p + p * p + 1
    sums = sum_statistics(data.mapInPandas(_pass_fn(betas), STATISTICS), size)
    return [sums.get(i, np.zeros(size)) for i in range(c)]


@dataclass
class _Search:
    """The search for one bound: coefficient ``j``, away from its estimate in direction ``side``."""

    j: int
    side: float
    start: float
    scales: np.ndarray
    far: float
    beta: np.ndarray
    inside: float
    outside: float = math.inf
    fitted: tuple | None = None
    shrink: float = 1.0
    done: bool = False
    bound: float | None = None

    def update(self, vec: np.ndarray, least: float, q: float) -> None:
        """Take in the statistics at ``beta`` and move on to the next point."""
        p, j = len(self.beta), self.j
        grad, hess, dev = vec[:p], vec[p:p + p * p].reshape(p, p), vec[-1]
        free, scale = np.arange(p) != j, self.scales[j]
        if self.fitted is not None and dev > self.fitted[1] + 1e-10 * (1 + abs(dev)):
            self.shrink /= 4
            self.beta = self.fitted[0] + self.shrink * self.fitted[2]
            return
        damped = hess[np.ix_(free, free)] + np.diag(1e-13 * self.scales[free] ** 2)
        step = np.zeros(p)
        step[free] = np.linalg.solve(damped, grad[free])
        if abs(grad @ step) > 1e-10 * (1 + abs(dev)):
            # Where rows are all but certain the curvature vanishes and full steps would be huge.
            step *= min(1.0, LONGEST / np.max(np.abs(step) * self.scales))
            self.fitted, self.shrink = (self.beta, dev, step), 1.0
            self.beta = self.beta + step
            return
        # The other coefficients fit; distances below are from the estimate, outwards.
        at, rise = self.side * (self.beta[j] - self.start), dev - least
        slope = -2.0 * self.side * grad[j]
        if abs(rise - q) < 1e-8 * q or self.outside - self.inside < 1e-12 * (1 + abs(self.beta[j])):
            self.bound, self.done = float(self.beta[j]), True
            return
        if rise < q:
            self.inside = at
        else:
            self.outside = at
        if rise < FLAT and at * scale > self.far:
            self.done = True
            return
        root = math.sqrt(max(rise, 0.0))
        reach = at + (math.sqrt(q) - root) * 2 * root / slope if slope > 0 and rise > FLAT else math.inf
        if math.isinf(self.outside):
            reach = min(max(reach, at), 3 * at)
        elif not self.inside < reach < self.outside:
            reach = (self.inside + self.outside) / 2
        # The other coefficients follow along their tangent.
        move = self.side * (reach - at)
        self.beta = self.beta.copy()
        self.beta[free] -= move * np.linalg.solve(damped, hess[free, j])
        self.beta[j] += move
        self.fitted, self.shrink = None, 1.0


def profile_intervals(
    spark: SparkSession,
    frame: DataFrame,
    estimate: Sequence[float],
    std_error: Sequence[float],
    min_deviance: float,
    level: float = 0.95,
    max_passes: int = 300,
) -> list[tuple[float | None, float | None]]:
    """(lower, upper) per coefficient, intercept first, of a logistic model
    fitted on ``frame`` (``features`` vector and 0/1 ``label``).

    A bound is null only where the likelihood does not limit the coefficient.
    Raises ``RuntimeError`` if a search has not settled after ``max_passes``.
    """
    q = chi2_quantile(level)
    bhat = np.asarray(estimate, dtype=float)
    data = checkpointed(
        spark, frame.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"))
    )
    largest = data.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.max(F.abs("v")).alias("v")).collect()
    scale = np.ones(len(bhat))
    for r in largest:
        scale[r.i + 1] = max(r.v, 1e-300)
    far = FAR + 2 * float(np.max(np.abs(bhat) * scale))
    searches = []
    for j, side in [(j, side) for j in range(len(bhat)) for side in (-1.0, 1.0)]:
        se = std_error[j]
        first = 2.0 / scale[j]
        if se is not None and math.isfinite(se) and se > 0:
            first = min(first, math.sqrt(q) * se)
        beta = bhat.copy()
        beta[j] += side * first
        searches.append(_Search(j, side, bhat[j], scale, far, beta, 0.0))
    for _ in range(max_passes):
        active = [s for s in searches if not s.done]
        if not active:
            break
        for s, vec in zip(active, _pass(data, np.array([s.beta for s in active]))):
            s.update(vec, min_deviance, q)
    else:
        raise RuntimeError(f"profile search not settled after {max_passes} passes")
    bounds = {(s.j, s.side): s.bound for s in searches}
    return [(bounds[j, -1.0], bounds[j, 1.0]) for j in range(len(bhat))]
