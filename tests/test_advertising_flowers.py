import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fieldwork.operators.ordinal import contiguous_folds, seeded_split, with_position
from fieldwork.plans import advertising as ad


# ------------------------------------------------------------------ ordinal


def test_folds_of_25_rows(spark):
    df = spark.range(25).withColumnRenamed("id", "id")
    folds = {r.id: r.fold for r in contiguous_folds(df, ["id"], 5, ranges=3).collect()}
    assert [folds[i] for i in range(25)] == [i // 5 for i in range(25)]


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("id"), (F.col("id") % 3).alias("g"))
    a = with_position(df, ["id"], group=["g"], ranges=1).collect()
    b = with_position(df.repartition(7), ["id"], group=["g"], ranges=5).collect()
    assert sorted(a) == sorted(b)
    per_group = {}
    for r in a:
        per_group.setdefault(r.g, []).append((r.id, r.position))
    for rows in per_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_seeded_split_sizes_and_repeatability(spark):
    df = spark.range(103)
    a = seeded_split(df, ["id"], 5, 0.25, flag="t")
    assert a.filter("t").count() == math.ceil(103 / 4)
    b = seeded_split(df.repartition(9), ["id"], 5, 0.25, flag="t")
    assert sorted(a.filter("t").collect()) == sorted(b.filter("t").collect())


# --------------------------------------------------------------- advertising


def _ads(spark, data_dir):
    return ad.complete_rows(spark, data_dir).orderBy("id").toPandas()


def test_ols_matches_numpy(spark, sf001):
    pdf = _ads(spark, sf001)
    x = np.column_stack([np.ones(len(pdf)), pdf[ad.FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, pdf.sales.to_numpy(), rcond=None)
    got = {r.term: r for r in ad.advertising_ols(spark, sf001).collect()}
    for name, b in zip(["intercept", *ad.FEATURES], beta):
        assert got[name].estimate == pytest.approx(b, rel=1e-8)
    resid = pdf.sales.to_numpy() - x @ beta
    sigma2 = resid @ resid / (len(pdf) - 4)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    for name, s in zip(["intercept", *ad.FEATURES], se):
        assert got[name].std_error == pytest.approx(s, rel=1e-6)


def test_cv_rmse_matches_numpy(spark, sf001):
    pdf = _ads(spark, sf001)
    n = len(pdf)
    q, r = divmod(n, 10)
    sizes = [q + 1] * r + [q] * (10 - r)
    bounds = np.cumsum([0, *sizes])
    x = np.column_stack([np.ones(n), pdf[ad.FEATURES].to_numpy()])
    y = pdf.sales.to_numpy()
    want = []
    for f in range(10):
        test = np.zeros(n, dtype=bool)
        test[bounds[f]:bounds[f + 1]] = True
        beta, *_ = np.linalg.lstsq(x[~test], y[~test], rcond=None)
        e = y[test] - x[test] @ beta
        want.append(math.sqrt(np.mean(e * e)))
    got = {r.fold: r for r in ad.advertising_cv_rmse(spark, sf001).collect()}
    for f in range(10):
        assert got[f].rows == sizes[f]
        assert got[f].rmse == pytest.approx(want[f], rel=1e-7)
        assert got[f].mean_rmse == pytest.approx(np.mean(want), rel=1e-7)


def test_holdout_laws(spark, sf001):
    r = ad.advertising_holdout_errors(spark, sf001).first()
    assert r.test_rows == math.ceil((r.train_rows + r.test_rows) / 4)
    assert r.rmse ** 2 == pytest.approx(r.mse)
    assert r.mae <= r.rmse


def test_feature_sets_mark_one_best(spark, sf001):
    rows = ad.advertising_feature_sets(spark, sf001).collect()
    assert len(rows) == 3 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in rows)


# ------------------------------------------------------------------- kNN


def _brute_knn(points, queries, k, exclude=None):
    out = {}
    for qid, qx, qb in queries:
        cands = sorted(
            (float(np.sum((qx - tx) ** 2)), tid, lab)
            for tid, tx, lab, tb in points
            if exclude is None or tb != qb
        )
        out[qid] = cands[:k]
    return out


# -------------------------------------------------------------- logistic


def test_positions_of_many_rows_in_many_ranges(spark):
    n = 1_200_000
    rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("id"), F.rand(1).alias("extra"))
    placed = with_position(rows, ["id"])
    got = placed.agg(F.count_distinct("position"), F.max("position"), F.sum((F.col("position") != F.col("id") + 1).cast("int")),
                     F.count("extra")).first()
    assert tuple(got) == (n, n, 0, n)
    folds = contiguous_folds(rows, ["id"], 10).groupBy("fold").count().collect()
    assert {r["count"] for r in folds} == {n // 10} and len(folds) == 10
    assert seeded_split(rows, ["id"], 42, 0.25).where("is_drawn").count() == n // 4
