"""Logistic estimates where outcomes are separated.

If some combination of the terms never speaks against any outcome (a team that
only won, say), the likelihood keeps rising along it and has no maximum. The
rows that it decides become certain and stop mattering. The limits of all other
terms are those of a fit on the rows that are left.

Such a direction is read off the estimates of an ordinary fit, which have run
far along it, and then checked against every row, so a row is only left out
with proof. Each step is one pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.linear import Design
from fieldwork.operators.relational import sum_parts
from fieldwork.session import checkpointed

#: A row may be certain if its outcome's probability is within this of 1.
CERTAIN = 1e-6
#: A direction moves a row if the row's score changes by more than this, relative to the direction's largest change.
MOVED = 1e-6
MAX_PASSES = 200


class _Rows:
    """The rows of a design, and sums over those that no direction found so far moves."""

    def __init__(self, data: DataFrame, p: int):
        self.data, self.p, self.directions = data, p, np.zeros((0, p))

    def sums(self, size: int, part) -> np.ndarray:
        """Add up ``part(x, signs)`` over the rows left; a sign is 1 for the outcome 1 and -1 for 0."""
        directions = self.directions

        def of_batch(batch: pd.DataFrame) -> dict[int, np.ndarray]:
            if batch.empty:
                return {}
            x = np.column_stack([np.ones(len(batch)), np.stack(batch["x"].to_numpy())])
            left = (np.abs(x @ directions.T) <= MOVED).all(axis=1)
            return {0: part(x[left], 2 * batch["y"].to_numpy()[left] - 1)}

        return sum_parts(self.data, size, of_batch).get(0, np.zeros(size))


def _fixed_space(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scales, and scaled directions along which no row behind ``gram`` has any extent."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    size, vectors = np.linalg.eigh(gram / np.outer(scale, scale))
    return scale, vectors[:, size < 1e-10 * len(scale)]


def _rising(rows: _Rows, beta: np.ndarray) -> np.ndarray | None:
    """A direction that moves some of the rows left towards their outcome and none away from it."""
    p = rows.p

    def uncertain(x: np.ndarray, sign: np.ndarray) -> np.ndarray:
        z = x[sign * (x @ beta) < -math.log(CERTAIN)]
        return np.concatenate([(z.T @ z).ravel(), (x.T @ x).ravel()])

    gram, every = rows.sums(2 * p * p, uncertain).reshape(2, p, p)
    typical = np.sqrt(np.diag(every) / max(every[0, 0], 1))
    while True:
        scale, free = _fixed_space(gram)
        direction = free @ (free.T @ (beta * scale)) / scale
        reach = np.max(np.abs(direction) * typical)
        if not free.shape[1] or reach < MOVED:
            return None
        direction = direction / reach

        def against(x: np.ndarray, sign: np.ndarray) -> np.ndarray:
            moved = sign * (x @ direction)
            z = x[moved < -MOVED]
            return np.concatenate([(z.T @ z).ravel(), [(moved > MOVED).sum()]])

        found = rows.sums(p * p + 1, against)
        if not found[:-1].any():
            return direction if found[-1] else None
        gram = gram + found[:-1].reshape(p, p)  # these rows hold the direction back


def finite_estimates(d: Design, start: Sequence[float]) -> tuple[list[float | None], list[float | None]]:
    """Estimates and standard errors of an unpenalized logit, intercept first.

    ``start`` has the estimates of an ordinary fit of ``d``, which must have no
    aliased terms. A term gets null if its estimate depends on how the least
    deviance is approached. Raises ``RuntimeError`` if the fit does not settle.
    """
    data = checkpointed(d.frame.sparkSession, d.frame.select(vector_to_array("features").alias("x"), "label").toDF("x", "y"))
    beta = np.array(start, dtype=float)
    p = len(beta)
    rows = _Rows(data, p)

    def newton(x: np.ndarray, sign: np.ndarray) -> np.ndarray:
        wrong = 0.5 * (1 - np.tanh(0.5 * sign * (x @ beta)))
        return np.concatenate([x.T @ (sign * wrong), ((x.T * (wrong * (1 - wrong))) @ x).ravel(), (x.T @ x).ravel()])

    for _ in range(MAX_PASSES):
        direction = _rising(rows, beta)
        if direction is not None:
            rows.directions = np.vstack([rows.directions, direction])
            continue
        gradient, curvature, gram = np.split(rows.sums(p + 2 * p * p, newton), [p, p + p * p])
        scale, free = _fixed_space(gram.reshape(p, p))
        inverse = np.linalg.pinv(curvature.reshape(p, p) / np.outer(scale, scale), rcond=1e-14, hermitian=True) / np.outer(scale, scale)
        step = inverse @ gradient
        if gradient @ step < 1e-16 * max(1.0, gram[0]):
            limited = np.linalg.norm(free, axis=1) < 1e-5
            return ([float(b) if ok else None for b, ok in zip(beta, limited)],
                    [math.sqrt(v) if ok else None for v, ok in zip(np.diag(inverse), limited)])
        beta = beta + step
    raise RuntimeError(f"the logistic fit has not settled after {MAX_PASSES} passes")
