"""Advertising spend and sales: least squares, hold-out and cross-validated
errors, per-channel trends and table summaries.

Cross-validation never refits row by row: one aggregation gives each fold's
sums of squares and cross-products (the Gram matrix of intercept, features
and label), the training statistics of fold f are the total minus fold f,
and every fold's and every feature subset's coefficients follow from those
small matrices. A second pass scores all folds and subsets at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators.linear import aliased, design, fit_ols, safe_float, table, without
from fieldwork.operators.ordinal import contiguous_folds, seeded_split
from fieldwork.session import checkpointed
from fieldwork.sources.tables import read_table

FEATURES = ["tv", "radio", "newspaper"]
LABEL = "sales"
FEATURE_SETS = ["tv,radio,newspaper", "tv,radio", "tv"]


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with all three spend channels and sales present."""
    return read_table(spark, data_dir, "advertising").dropna(subset=[*FEATURES, LABEL])


def advertising_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of sales on the three channels: coefficient table and fit statistics."""
    fit = fit_ols(design(complete_rows(spark, data_dir), FEATURES, LABEL))
    rows = [
        (t, safe_float(e), safe_float(s), safe_float(tv), safe_float(p), fit.n,
         safe_float(fit.r2), safe_float(fit.adj_r2), safe_float(fit.f_stat))
        for t, e, s, tv, p in zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value)
    ]
    return table(
        spark, rows,
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "n bigint, r2 double, adj_r2 double, f_stat double",
    )


def advertising_holdout_errors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit on a seeded three-quarter sample; MAE, MSE and RMSE on the rest."""
    split = checkpointed(
        spark, seeded_split(complete_rows(spark, data_dir), ["id"], seed, 0.25, flag="is_test")
    )
    train = design(split.filter(~F.col("is_test")), FEATURES, LABEL)
    drop = aliased(train)
    fit = fit_ols(train, drop=drop)
    scored = fit.model.transform(without(design(split.filter("is_test"), FEATURES, LABEL), drop).frame)
    e = F.col("label") - F.col("prediction")
    errors = scored.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
    counts = split.agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
    )
    mse = errors.select("mse").scalar()
    return counts.select(
        "train_rows", "test_rows",
        errors.select("mae").scalar().alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


# ----------------------------------------------------------- cross-validation


def _gram_by_fold(rows: DataFrame, features: Sequence[str], label: str) -> dict[int, np.ndarray]:
    """Per fold, the matrix Z'Z with Z = [1, features, label] (one aggregation)."""
    z = [F.lit(1.0), *[F.col(f).cast("double") for f in features], F.col(label).cast("double")]
    m = len(z)
    sums = [F.sum(z[i] * z[j]).alias(f"s_{i}_{j}") for i in range(m) for j in range(i, m)]
    out = {}
    for r in rows.groupBy("fold").agg(*sums).collect():
        g = np.zeros((m, m))
        for i in range(m):
            for j in range(i, m):
                g[i, j] = g[j, i] = r[f"s_{i}_{j}"]
        out[r.fold] = g
    return out


def _solve(g: np.ndarray, cols: Sequence[int]) -> np.ndarray:
    """Least squares coefficients from a Gram matrix; ``cols`` index features
    (1-based in Z), the label is the last column of Z."""
    idx = [0, *cols]
    xtx = g[np.ix_(idx, idx)]
    xty = g[idx, -1]
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def cv_fold_rmse(
    spark: SparkSession, rows: DataFrame, sets: dict[str, Sequence[str]], k: int = 10
) -> DataFrame:
    """Per feature set and fold: rows and RMSE of least squares fitted on the
    other folds. ``rows`` must carry ``id`` and every feature."""
    folded = checkpointed(spark, contiguous_folds(rows, ["id"], k))
    grams = _gram_by_fold(folded, FEATURES, LABEL)
    total = sum(grams.values())
    coef_rows = []
    for name, cols in sets.items():
        idx = [FEATURES.index(c) + 1 for c in cols]
        for fold, g in grams.items():
            beta = _solve(total - g, idx)
            full = [0.0] * (len(FEATURES) + 1)
            full[0] = float(beta[0])
            for j, b in zip(idx, beta[1:]):
                full[j] = float(b)
            coef_rows.append((name, int(fold), *full))
    coefs = spark.createDataFrame(
        coef_rows, "feature_set string, fold int, b0 double, " + ", ".join(f"b_{f} double" for f in FEATURES)
    )
    pred = F.col("b0") + sum(F.col(f"b_{f}") * F.col(f) for f in FEATURES)
    e = F.col(LABEL) - pred
    return (
        folded.join(F.broadcast(coefs), "fold")
        .groupBy("feature_set", "fold")
        .agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"))
    )


def advertising_cv_rmse(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten-fold (contiguous, unshuffled by id) cross-validated RMSE."""
    per_fold = cv_fold_rmse(spark, complete_rows(spark, data_dir), {"all": FEATURES}, k)
    mean = per_fold.agg(F.avg("rmse")).scalar()
    return per_fold.select("fold", "rows", "rmse", mean.alias("mean_rmse"))


def advertising_feature_sets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean cross-validated RMSE of each feature subset; best marks the least."""
    sets = {s: s.split(",") for s in FEATURE_SETS}
    per_fold = cv_fold_rmse(spark, complete_rows(spark, data_dir), sets, k)
    per_set = per_fold.groupBy("feature_set").agg(F.avg("rmse").alias("mean_rmse"))
    order = F.array_position(F.array(*[F.lit(s) for s in FEATURE_SETS]), F.col("feature_set"))
    best = per_set.agg(F.min_by("feature_set", F.struct("mean_rmse", order))).scalar()
    return per_set.select("feature_set", "mean_rmse", (F.col("feature_set") == best).alias("best"))


# ------------------------------------------------------------ descriptives


def advertising_pairwise_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple regression of sales on each channel alone (pairs with nulls skipped)."""
    ads = read_table(spark, data_dir, "advertising")
    parts = []
    for f in FEATURES:
        x, y = F.col(f), F.col(LABEL)
        cor = F.try_divide(F.covar_samp(y, x), F.stddev_samp(F.when(y.isNotNull(), x))
                           * F.stddev_samp(F.when(x.isNotNull(), y)))
        parts.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.regr_count(y, x).alias("n"),
                F.regr_slope(y, x).alias("slope"),
                F.regr_intercept(y, x).alias("intercept"),
                cor.alias("cor"),
            )
        )
    return ads.agg(F.array(*parts).alias("a")).select(F.inline("a")).select(
        "feature", "n", "slope", "intercept", "cor", (F.col("cor") * F.col("cor")).alias("r2")
    )


def advertising_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table shape and per-column count, nulls, sum, mean, min and max."""
    ads = read_table(spark, data_dir, "advertising")
    cols = [*FEATURES, LABEL]
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("table_rows"),
            F.lit(len(ads.columns)).alias("table_columns"),
            F.count(c).alias("n"),
            (F.count(F.lit(1)) - F.count(c)).alias("nulls"),
            F.sum(c).alias("total"),
            F.avg(c).alias("mean"),
            F.min(c).alias("min_value"),
            F.max(c).alias("max_value"),
        )
        for c in cols
    ]
    return ads.agg(F.array(*parts).alias("a")).select(F.inline("a"))


def advertising_head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` observations by id (a top-k on each end)."""
    ads = read_table(spark, data_dir, "advertising")
    head = ads.orderBy("id").limit(n).withColumn("part", F.lit("head"))
    tail = ads.orderBy(F.desc("id")).limit(n).withColumn("part", F.lit("tail"))
    both = head.unionByName(tail)
    rank = F.row_number().over(Window.partitionBy("part").orderBy("id"))
    return both.select("part", rank.cast("int").alias("rank"), "id", "tv", "radio", "newspaper", "sales")

