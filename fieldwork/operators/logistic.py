"""Many L2-penalized binary logistic models fitted together by Newton's method.

Each model is ``(model_id, excluded_block, positive_label)``: it is trained on
the rows whose block differs from ``excluded_block`` (all rows when it is
None) with target ``label == positive_label``. This covers one-vs-rest
classifiers and every fold of a cross-validation at once.

The objective of a model is ``|w|^2 / 2 + C * sum(logistic loss)`` with the
intercept unpenalized and features unscaled, which is strictly convex, so
Newton's method reaches its unique optimum. One Newton step for *all* models
is a single pass over the data: each task reduces its rows to per-model
gradients and Hessians with NumPy, and Spark sums those small arrays by
model. Only (p + 1)^2 numbers per model reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.relational import STATISTICS, statistic_rows, sum_statistics
from fieldwork.session import checkpointed


def _stats_fn(features: list[str], label: str, block: str | None, models: list[tuple],
              betas: dict[int, np.ndarray], c: float):
    p = len(features) + 1

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {m[0]: np.zeros(p + p * p + 1) for m in models}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(dtype=float) for f in features])
            labels = pdf[label].to_numpy()
            blocks = pdf[block].to_numpy() if block else None
            for model_id, excluded, positive in models:
                mask = np.ones(len(pdf), dtype=bool) if excluded is None else (blocks != excluded)
                if not mask.any():
                    continue
                xm = x[mask]
                y = (labels[mask] == positive).astype(float)
                eta = xm @ betas[model_id]
                prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
                w = prob * (1.0 - prob)
                grad = c * (xm.T @ (prob - y))
                hess = c * (xm.T * w) @ xm
                loss = c * float(np.sum(np.logaddexp(0.0, eta) - y * eta))
                acc[model_id] += np.concatenate([grad, hess.ravel(), [loss]])
        yield statistic_rows(acc)

    return fn


def fit_logistic_models(
    spark: SparkSession,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    models: Sequence[tuple[int, object, object]],
    block: str | None = None,
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> dict[int, np.ndarray]:
    """Fit every model; returns ``{model_id: [intercept, *weights]}``."""
    features = list(features)
    p = len(features) + 1
    cols = [*features, label] + ([block] if block else [])
    data = checkpointed(spark, df.select(*cols).dropna(subset=features + [label]))
    betas = {m[0]: np.zeros(p) for m in models}
    penalty = np.eye(p)
    penalty[0, 0] = 0.0
    for _ in range(max_iter):
        fn = _stats_fn(features, label, block, list(models), betas, c)
        size = p + p * p + 1
        stats = {m[0]: np.zeros(size) for m in models} | sum_statistics(data.mapInPandas(fn, STATISTICS), size)
        biggest = 0.0
        for model_id, vec in stats.items():
            beta = betas[model_id]
            grad = vec[:p] + penalty @ beta
            hess = vec[p:p + p * p].reshape(p, p) + penalty
            step = np.linalg.solve(hess, grad)
            betas[model_id] = beta - step
            biggest = max(biggest, float(np.max(np.abs(step))))
        if biggest < tol:
            break
    return betas


def coefficient_rows(betas: dict[int, np.ndarray], names: dict[int, tuple], features: Sequence[str]):
    """Long rows ``(*names[model], term, estimate)`` for a result table."""
    terms = ["intercept", *features]
    return [
        (*names[m], t, float(b)) for m, beta in betas.items() for t, b in zip(terms, beta)
    ]
