"""Ridge fits and sparse features against dense closed forms on made-up rows."""

import json

import numpy as np
import pytest

from fieldwork.operators import ridge
from fieldwork.operators.features import sparse_rows, vocabulary
from fieldwork.plans import venues


def closed_form(x, y, alpha):
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return y.mean() - x.mean(axis=0) @ w, w


def made_up(spark, n, p, per_row, seed):
    rng = np.random.default_rng(seed)
    popular = rng.zipf(1.3, size=(n, per_row)) % p
    x = np.zeros((n, p))
    for i, columns in enumerate(popular):
        x[i, columns] = rng.choice([1.0, 2.5], len(columns))
    x[np.arange(p) % n, np.arange(p)] = 1.0  # every column is used
    y = x @ rng.normal(size=p) + rng.normal(size=n)
    names = [f"f{j:05d}" for j in range(p)]
    rows = spark.createDataFrame([(i, float(y[i]), i % 3) for i in range(n)], "id int, label double, fold int")
    features = spark.createDataFrame([(int(i), "a", names[j], float(x[i, j])) for i, j in zip(*np.nonzero(x))] + [(i, "a", names[0], 0.0) for i in range(5)],
                                     "id int, block string, feature string, value double")
    vocab = vocabulary(features, ["a"])
    return x, y, sparse_rows(rows, features, vocab, "id"), vocab


def test_more_features_than_any_dense_solver_takes(spark):
    x, y, rows, vocab = made_up(spark, 6000, 5000, 6, 1)
    (fit,) = ridge.fit(rows, vocab)
    b, w = closed_form(x, y, 1.0)
    assert fit.intercept == pytest.approx(b, abs=1e-7)
    np.testing.assert_allclose(fit.weights, w, atol=1e-7)
    got = {r.id: r.p for r in rows.select("id", ridge.predictions([fit])[0].alias("p")).collect()}
    np.testing.assert_allclose([got[i] for i in range(len(y))], b + x @ w, atol=1e-6)


def test_all_penalties_and_left_out_folds(spark):
    x, y, rows, vocab = made_up(spark, 900, 300, 4, 2)
    fits = ridge.fit(rows, vocab, [0.5, 3.0], fold="fold")
    assert {(f.alpha, f.left_out) for f in fits} == {(a, f) for a in (0.5, 3.0) for f in (None, 0, 1, 2)}
    for f in fits:
        kept = np.arange(900) % 3 != (-1 if f.left_out is None else f.left_out)
        b, w = closed_form(x[kept], y[kept], f.alpha)
        assert f.intercept == pytest.approx(b, abs=1e-8)
        np.testing.assert_allclose(f.weights, w, atol=1e-8)


def test_no_features_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 2.0, [], []), (2, 4.0, [], []), (3, None, [], [])],
                                 "id int, label double, indices array<int>, values array<double>")
    nothing = spark.createDataFrame([], "block string, feature string, column int, rows long")
    (fit,) = ridge.fit(rows, nothing)
    assert fit.intercept == 3.0 and len(fit.weights) == 0
    assert [r[0] for r in rows.select(ridge.predictions([fit])[0]).collect()] == [3.0] * 3
    assert ridge.fit(rows.where("false"), nothing)[0].intercept == 0.0


def _features(v):
    """Categories and attribute values of one venue, for attributes without name clashes."""
    out = {("category", c): 1.0 for c in v.categories or [] if c is not None}

    def walk(value, path):
        if isinstance(value, dict):
            for k, x in value.items():
                walk(x, f"{path}_{k}" if path else k)
        elif isinstance(value, str):
            out["attribute", f"{path}_{value}"] = 1.0
        elif isinstance(value, (bool, int, float)):
            out["attribute", path] = float(value)

    walk(json.loads(v.attributes or "{}"), "")
    return out


def test_feature_matrix_and_saved_vocabulary(spark, sf001, scratch):
    wanted = {v.business_id: _features(v) for v in venues.venues(spark, sf001).collect()}
    names = sorted({f for fs in wanted.values() for f in fs}, key=lambda f: (f[0] != "category", f[1].encode()))
    column = {f: i for i, f in enumerate(names)}
    got = venues.venue_feature_matrix(spark, sf001, f"{scratch}/vocabulary").collect()
    assert len(got) == len(wanted)
    for r in got:
        entries = sorted((column[f], x) for f, x in wanted[r.business_id].items() if x != 0)
        assert (r.size, list(zip(r.indices, r.values))) == (len(names), entries)
    saved = {(r.block, r.feature): r.column for r in spark.read.parquet(f"{scratch}/vocabulary").collect()}
    assert saved == column

    category, flag = names[3][1], next(f for b, f in names if b == "attribute" and any(w.get((b, f)) == 0 for w in wanted.values()))
    new = spark.createDataFrame([("n1", [category, "made up"], json.dumps({flag: True, "unseen": 1})), ("n2", None, None), ("n2", None, None)],
                                "business_id string, categories array<string>, attributes string")
    got = sorted(map(tuple, venues.apply_vocabulary(spark, new, f"{scratch}/vocabulary").collect()))
    assert got == [("n1", len(names), [3, column["attribute", flag]], [1.0, 1.0]), *[("n2", len(names), [], [])] * 2]
