"""Ridge regression on sparse rows, for any number of features.

    minimize  sum (y - b - x.w)^2 + alpha |w|^2      (b is not penalized)

The weights solve a linear system that is never written out. Conjugate
gradients need only its product with a vector, which is one pass over the rows.
The exact inverse for the most frequent features, and the diagonal for the
others, steer the search, so a few passes are enough. All penalties and all
left-out folds are solved in the same passes. The Spark driver holds a few
vectors of one number per feature for each fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.relational import sum_parts
from fieldwork.session import checkpointed

#: Features whose part of the system is inverted to steer the search; it does not change the result.
FREQUENT = 256
TOLERANCE = 1e-11
MAX_PASSES = 2000


@dataclass
class RidgeFit:
    alpha: float
    left_out: int | None
    intercept: float
    weights: np.ndarray


@dataclass
class _Block:
    """Some rows: labels, folds, and for each non-zero entry its row, column and value."""

    y: np.ndarray
    fold: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        row = np.repeat(np.arange(len(batch)), batch["indices"].map(len))
        column = np.concatenate([*batch["indices"], np.zeros(0)]).astype("int64")
        value = np.concatenate([*batch["values"], np.zeros(0)])
        arrays = (batch["y"].to_numpy("float64"), batch["fold"].to_numpy("int64"), row, column, value)
        yield pd.DataFrame([[a.tobytes() for a in arrays]], columns=["y", "fold", "row", "column", "value"])


def _sums(blocks: DataFrame, size: int, part: Callable[[_Block], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Add up what ``part`` gives for every block: arrays of ``size`` by key."""

    def of_batch(batch: pd.DataFrame) -> dict[int, np.ndarray]:
        sums: dict[int, np.ndarray] = {}
        for y, fold, row, column, value in batch.itertuples(index=False):
            ints = [np.frombuffer(b, "int64") for b in (fold, row, column)]
            for key, values in part(_Block(np.frombuffer(y), *ints, np.frombuffer(value))).items():
                sums[key] = sums.get(key, 0) + values
        return sums

    return sum_parts(blocks, size, of_batch)


def fit(rows: DataFrame, vocab: DataFrame, alphas: Sequence[float] = (1.0,), label: str = "label",
        fold: str | None = None) -> list[RidgeFit]:
    """Fit ``rows`` (``label``, ``indices``, ``values``) for every alpha.

    With ``fold``, a column of small integers, there is one more fit for each
    fold and alpha that leaves the fold out. Rows without a label are ignored.
    Columns that no fitted row uses get the weight 0.
    """
    p = vocab.count()
    frequent = np.array([r.column for r in vocab.orderBy(F.desc("rows"), "column").limit(FREQUENT).collect()], dtype=int)
    labelled = rows.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("y"), (F.col(fold) if fold else F.lit(0)).cast("long").alias("fold"), "indices", "values")
    blocks = checkpointed(rows.sparkSession, labelled.mapInPandas(
        _packed, "y binary, fold binary, row binary, column binary, value binary"))

    def by_fold(b: _Block) -> dict[int, np.ndarray]:
        out = {}
        for f in np.unique(b.fold):
            mine = b.fold == f
            entry = mine[b.row]
            column, value = b.column[entry], b.value[entry]
            sums = [np.bincount(column, w, p) for w in (value, value * b.y[b.row[entry]], value * value)]
            out[int(f)] = np.concatenate([[mine.sum(), b.y[mine].sum()], *sums])
        return out

    def products(b: _Block) -> dict[int, np.ndarray]:
        x = np.zeros((len(b.y), p_frequent))
        place = np.full(p, -1)
        place[frequent] = np.arange(p_frequent)
        entry = place[b.column] >= 0
        x[b.row[entry], place[b.column[entry]]] = b.value[entry]
        return {0: (x.T @ x).ravel()}

    p_frequent = len(frequent)
    folds = _sums(blocks, 2 + 3 * p, by_fold)
    total = sum(folds.values(), np.zeros(2 + 3 * p))
    wanted = [(float(a), f) for f in (None, *(sorted(folds) if fold else ())) for a in alphas]
    used = np.array([total - (0 if f is None else folds[f]) for _, f in wanted])
    alpha = np.array([a for a, _ in wanted])[:, None]
    n = np.maximum(used[:, [0]], 1)
    y_mean, (x_mean, xy, xx) = used[:, [1]] / n, np.split(used[:, 2:], 3, axis=1)
    x_mean = x_mean / n
    target = xy - n * x_mean * y_mean
    diagonal = xx - n * x_mean ** 2 + alpha
    weights = np.zeros((len(wanted), p))
    if p:
        gram = _sums(blocks, p_frequent ** 2, products).get(0, np.zeros(p_frequent ** 2)).reshape(p_frequent, p_frequent)
        mean = (total[2:2 + p] / max(total[0], 1))[frequent]
        gram = gram - total[0] * np.outer(mean, mean)
        inverse = {a: np.linalg.pinv(gram + a * np.eye(p_frequent), rcond=1e-11, hermitian=True) for a in alphas}
        steer = np.array([inverse[a] for a, _ in wanted])
        left_out = [f for _, f in wanted]
        weights = _solve(lambda v: _product(blocks, v, left_out) - n * x_mean * (x_mean * v).sum(axis=1, keepdims=True) + alpha * v,
                         lambda r: _steered(r, diagonal, frequent, steer), target)
    intercepts = y_mean[:, 0] - (x_mean * weights).sum(axis=1)
    return [RidgeFit(a, f, float(b), w) for (a, f), b, w in zip(wanted, intercepts, weights)]


def _product(blocks: DataFrame, vectors: np.ndarray, left_out: Sequence[int | None]) -> np.ndarray:
    """X'X v for each vector v, over the rows that its fit does not leave out."""
    p = vectors.shape[1]
    active = np.flatnonzero(vectors.any(axis=1))

    def part(b: _Block) -> dict[int, np.ndarray]:
        out = {}
        for i in active:
            score = np.bincount(b.row, b.value * vectors[i, b.column], len(b.y))
            if left_out[i] is not None:
                score[b.fold == left_out[i]] = 0
            out[int(i)] = np.bincount(b.column, b.value * score[b.row], p)
        return out

    sums = _sums(blocks, p, part) if len(active) else {}
    return np.array([sums.get(i, np.zeros(p)) for i in range(len(vectors))])


def _steered(residual: np.ndarray, diagonal: np.ndarray, frequent: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    out = np.divide(residual, diagonal, out=np.zeros_like(residual), where=diagonal > 1e-12)
    out[:, frequent] = np.einsum("kij,kj->ki", inverse, residual[:, frequent])
    return out


def _solve(product: Callable, steer: Callable, target: np.ndarray) -> np.ndarray:
    """Conjugate gradients for several systems at once, one per row of ``target``."""
    x, residual = np.zeros_like(target), target.copy()
    size = np.linalg.norm(target, axis=1)
    step = steer(residual)
    direction, gain = step.copy(), (residual * step).sum(axis=1)
    for _ in range(MAX_PASSES):
        open_ = np.linalg.norm(residual, axis=1) > TOLERANCE * size
        if not open_.any():
            return x
        direction[~open_] = 0
        image = product(direction)
        curvature = (direction * image).sum(axis=1)
        length = np.divide(gain, curvature, out=np.zeros_like(gain), where=open_ & (curvature > 0))[:, None]
        x += length * direction
        residual -= length * image
        step = steer(residual)
        new_gain = (residual * step).sum(axis=1)
        direction = step + np.divide(new_gain, gain, out=np.zeros_like(gain), where=gain > 0)[:, None] * direction
        gain = new_gain
    raise RuntimeError(f"ridge regression has not converged after {MAX_PASSES} passes")


def predictions(fits: Sequence[RidgeFit]) -> Column:
    """b + x.w of a row's ``indices`` and ``values``, as an array with one entry per fit."""
    intercepts, weights = np.array([f.intercept for f in fits]), np.array([f.weights for f in fits])

    @F.pandas_udf("array<double>")
    def predicted(indices: pd.Series, values: pd.Series) -> pd.Series:
        row = np.repeat(np.arange(len(indices)), indices.map(len))
        column = np.concatenate([*indices, np.zeros(0)]).astype(int)
        value = np.concatenate([*values, np.zeros(0)])
        scores = [b + np.bincount(row, value * w[column], len(indices)) for b, w in zip(intercepts, weights)]
        return pd.Series(list(np.array(scores).T))

    return predicted("indices", "values")
