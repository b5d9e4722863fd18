"""Venue records: ingest, star-rating models and their comparison.

Four base models predict a venue's stars: its city's mean, the mean of its
nearest venues by location, and ridge regressions on its categories and on
its flattened attributes. They are compared in sample, blended with a
linear model trained on out-of-fold predictions, and extended with a
residual model and a random forest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.nested import (
    attribute_leaves,
    category_indicator_map,
    distinct_categories,
    one_hot_features,
    resolve_paths,
)
from fieldwork.operators import ridge
from fieldwork.operators.features import sparse_rows, vocabulary
from fieldwork.operators.group_mean import GroupMeanModel, GroupMeanRegressor
from fieldwork.operators.knn import labels_by_rank, mean_of_first, nearest_neighbours
from fieldwork.operators.linear import design, fit_ols
from fieldwork.operators.ordinal import contiguous_folds, seeded_key, seeded_split, with_position
from fieldwork.operators.star_stages import AttributeFeatures, NearestMeanRegressor, RidgeRegressor
from fieldwork.session import checkpointed, fresh_path, input_tag, work_path
from fieldwork.sources.tables import read_table

ID = "business_id"
LOCATION = ["latitude", "longitude"]
EARTH_KM = 6371.0
MODELS = ["city", "knn", "category", "attribute"]
BLOCKS = ["category", "attribute"]


def venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venues")


# ------------------------------------------------------------------ ingest


def venue_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed venue table; records whose attributes are not a JSON object are
    written to a quarantine table with the reason. Returns the written table."""
    out = out_dir or work_path(spark, "venues", f"typed-{input_tag(data_dir)}")
    raw = venues(spark, data_dir)
    parsed = F.try_parse_json("attributes")
    reason = F.when(F.col("attributes").isNull(), F.lit(None)).when(
        parsed.isNull(), F.lit("attributes are not valid JSON")
    ).when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("attributes are not a JSON object"))
    checked = raw.withColumn("_reason", reason)
    checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}_quarantine")
    typed = checked.filter(F.col("_reason").isNull()).select(
        ID, "city", "state", "latitude", "longitude", "stars", "review_count", "open", "categories",
        "attributes", F.size(F.json_object_keys("attributes")).cast("int").alias("attribute_keys"),
    ).withColumn(
        "attribute_keys", F.when(F.col("attributes").isNull(), None).otherwise(F.col("attribute_keys"))
    )
    typed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -------------------------------------------------------------- city means


def city_star_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars and venue count per city, grouped exactly as stored."""
    return (
        venues(spark, data_dir)
        .filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("venues"), F.avg("stars").alias("mean_stars"))
    )


def _city_model(spark: SparkSession, data_dir: str) -> GroupMeanModel:
    return GroupMeanRegressor(groupCol="city", labelCol="stars").fit(venues(spark, data_dir))


def city_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's city mean, or the mean of city means for unknown cities."""
    return _city_model(spark, data_dir).transform(venues(spark, data_dir)).select(ID, "prediction")


def city_model_batch_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the city-mean model, load it back and score all venues."""
    path = model_dir or fresh_path(spark, "models", "city_mean")
    _city_model(spark, data_dir).save(path)
    loaded = GroupMeanModel.load(path)
    return loaded.transform(venues(spark, data_dir)).select(ID, "prediction")


# ---------------------------------------------------------------- location


def _cubes_within(points: DataFrame, axes: dict[str, Column], cube: Callable[[Column], Column], reach: float) -> DataFrame:
    """Every point once per cube that comes within ``reach`` of it on all axes."""
    for axis, km in axes.items():
        points = points.withColumn(axis, F.explode(F.sequence(cube(km - reach), cube(km + reach))))
    return points


def venue_local_competition(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Per venue and category: the other open venues of the category within ``radius_km``
    (great-circle distance) and their mean stars; venues without coordinates are left out.

    Venues at one point are added up first. Points meet through cubes around
    the globe's centre, so neither the poles nor the date line are special, and
    a pair of points is dropped or added up where it arises. The cubes are three
    times as wide as the radius: a point asks only those within its reach,
    less than five on average.
    """
    listed = venues(spark, data_dir).dropna(subset=LOCATION).select(
        ID, *LOCATION, "open", "stars", F.explode(F.array_distinct(F.array_compact("categories"))).alias("category"))
    place = [*LOCATION, "category"]
    points = listed.groupBy(*place).agg(F.count_if("open").alias("n"), F.sum(F.when(F.col("open"), F.col("stars"))).alias("sum"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    reach = radius_km * (1 + 1e-6)
    cube = lambda km: F.floor(km / (3 * reach))
    asked = _cubes_within(points.select(*place), {a: EARTH_KM * v for a, v in axes.items()}, cube, reach)
    cubes = points.select("*", *[cube(EARTH_KM * v).alias(a) for a, v in axes.items()])
    rivals = cubes.filter("n > 0").select("category", "x", "y", "z", "n", "sum", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    chord = half("latitude", "_lat") + F.cos(F.radians("latitude")) * F.cos(F.radians("_lat")) * half("longitude", "_lon")
    near = (
        asked.join(rivals, ["category", "x", "y", "z"])
        .filter(2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) <= radius_km)
        .groupBy(*place).agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    )
    itself = F.coalesce(F.col("open"), F.lit(False))
    count = F.coalesce(F.col("n"), F.lit(0)) - itself.cast("long")
    return listed.join(near, place, "left").select(
        ID, "category", count.alias("rivals"),
        F.when(count > 0, (F.col("sum") - F.when(itself, F.col("stars")).otherwise(0.0)) / count).alias("rival_stars"))


def venue_knn_stars(spark: SparkSession, data_dir: str, k: int = 27) -> DataFrame:
    """Mean stars of the k nearest venues (itself included) by raw latitude
    and longitude; null for venues without coordinates."""
    v = venues(spark, data_dir)
    nn = nearest_neighbours(spark, v, v, LOCATION, k, ID, ID, "stars")
    pred = labels_by_rank(nn, ID).select(ID, mean_of_first(F.col("labels"), k).alias("prediction"))
    return v.select(ID).join(pred, ID, "left")


def knn_k_sweep(spark: SparkSession, data_dir: str, k_max: int = 30, seed: int = 42) -> DataFrame:
    """Hold-out relative squared loss of location kNN for k = 1..k_max."""
    located = venues(spark, data_dir).dropna(subset=LOCATION)
    split = checkpointed(spark, seeded_split(located, [ID], seed, 0.25, flag="is_test"))
    test = split.filter("is_test")
    nn = nearest_neighbours(spark, test, split.filter(~F.col("is_test")), LOCATION, k_max, ID, ID, "stars")
    lists = labels_by_rank(nn, ID).join(test.select(ID, "stars"), ID)
    ks = F.explode(F.sequence(F.lit(1), F.lit(k_max))).alias("k")
    per = lists.select(ID, "stars", "labels", ks).withColumn(
        "pred", mean_of_first(F.col("labels"), F.col("k"))
    )
    e = F.col("stars") - F.col("pred")
    losses = per.groupBy("k").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(e * e / F.col("stars")).alias("loss")
    )
    best = losses.agg(F.min_by("k", F.struct("loss", "k"))).scalar()
    return losses.select(F.col("k").cast("int"), "test_rows", "loss", (F.col("k") == best).alias("best"))


# -------------------------------------------------------------- categories


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues(spark, data_dir).select(ID, category_indicator_map(F.col("categories")).alias("indicators"))


def category_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """idf = ln((1 + n) / (1 + df)) + 1 per category; weights L2-normalized per venue."""
    v = venues(spark, data_dir)
    n = v.agg(F.count(F.lit(1))).scalar()
    cats = v.select(ID, F.explode(distinct_categories(F.col("categories"))).alias("category"))
    df_ = cats.groupBy("category").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0
    weighted = cats.join(df_, "category").withColumn("idf", idf)
    norm = F.sqrt(F.sum(F.col("idf") * F.col("idf")).over(Window.partitionBy(ID)))
    return weighted.select(ID, "category", "idf", (F.col("idf") / norm).alias("weight"))


def venue_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories with their venues and these venues' mean stars."""
    listed = venues(spark, data_dir).select("stars", F.explode(distinct_categories(F.col("categories"))).alias("category"))
    return listed.groupBy("category").agg(F.count(F.lit(1)).alias("venues"), F.avg("stars").alias("mean_stars"))


def _category_features(v: DataFrame) -> DataFrame:
    """One row per venue and distinct category, with value 1."""
    return v.select(ID, F.lit("category").alias("block"), F.explode(distinct_categories(F.col("categories"))).alias("feature"),
                    F.lit(1.0).alias("value"))


def _ridge_rows(spark: SparkSession, v: DataFrame, features: DataFrame, train: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``v`` with sparse features, and their vocabulary, learned from the ``train`` features only if given."""
    vocab = vocabulary(features if train is None else train, BLOCKS)
    return checkpointed(spark, sparse_rows(v, features, vocab, ID)), vocab


def _ridge_predictions(spark: SparkSession, v: DataFrame, features: DataFrame, alpha: float, out: str = "prediction") -> DataFrame:
    rows, vocab = _ridge_rows(spark, v.select(ID, "stars"), features)
    return rows.select(ID, ridge.predictions(ridge.fit(rows, vocab, [alpha], label="stars"))[0].alias(out))


def category_ridge_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (alpha 1, intercept free) of stars on multi-hot categories."""
    v = venues(spark, data_dir)
    return _ridge_predictions(spark, v, _category_features(v), alpha)


def ridge_alpha_sweep(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = tuple(i / 10 for i in range(10)),
    seed: int = 42,
) -> DataFrame:
    """Hold-out loss of the category ridge model for each alpha, all fitted in
    the same passes over the training rows."""
    split = checkpointed(
        spark, seeded_split(venues(spark, data_dir).select(ID, "stars", "categories"), [ID], seed, 0.25, flag="is_test")
    )
    features = _category_features(split)
    rows, vocab = _ridge_rows(spark, split.drop("categories"), features, _category_features(split.filter(~F.col("is_test"))))
    fits = ridge.fit(rows.filter(~F.col("is_test")), vocab, alphas, label="stars")
    scored = rows.filter("is_test").select("stars", F.posexplode(ridge.predictions(fits)).alias("fit", "prediction"))
    e = F.col("stars") - F.col("prediction")
    losses = scored.groupBy("fit").agg(F.count(F.lit(1)).alias("test_rows"), F.sum(e * e / F.col("stars")).alias("loss"))
    losses = losses.withColumn("alpha", F.array(*[F.lit(float(a)) for a in alphas])[F.col("fit")])
    best = losses.agg(F.min_by("alpha", F.struct("loss", "alpha"))).scalar()
    return losses.select("alpha", "test_rows", "loss", (F.col("alpha") == best).alias("best"))


# -------------------------------------------------------------- attributes


def _leaves(spark: SparkSession, v: DataFrame) -> DataFrame:
    return resolve_paths(attribute_leaves(spark, v, ID))


def attribute_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attribute leaf with its underscore-joined path."""
    return _leaves(spark, venues(spark, data_dir)).select(ID, "path", "value", "depth")


def attribute_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_features(_leaves(spark, venues(spark, data_dir)), ID)


def attribute_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars of a category's venues with each attribute value, next to those with another value."""
    v = venues(spark, data_dir)
    listed = v.select(ID, "stars", F.explode(distinct_categories(F.col("categories"))).alias("category"))
    given = _leaves(spark, v).filter(F.col("value").isNotNull()).select(ID, "path", "value")
    counts = listed.join(given, ID).groupBy("category", "path", "value").agg(F.count(F.lit(1)).alias("venues"), F.sum("stars").alias("stars"))
    whole = Window.partitionBy("category", "path")
    other, other_stars = F.sum("venues").over(whole) - F.col("venues"), F.sum("stars").over(whole) - F.col("stars")
    return counts.select("category", "path", "value", "venues", (F.col("stars") / F.col("venues")).alias("mean_stars"),
                         other.alias("other_venues"), F.try_divide(other_stars, other).alias("other_mean_stars"))


def _attribute_features(spark: SparkSession, v: DataFrame) -> DataFrame:
    """The numeric features of every venue's attributes, one per row."""
    return one_hot_features(_leaves(spark, v), ID).select(ID, F.lit("attribute").alias("block"), "feature", "value")


def attribute_ridge_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (alpha 1, intercept free) of stars on one-hot attributes."""
    v = venues(spark, data_dir)
    return _ridge_predictions(spark, v, checkpointed(spark, _attribute_features(spark, v)), alpha)


# --------------------------------------------------------- feature matrix


def venue_feature_matrix(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Categories and attributes of all venues as sparse rows over one saved vocabulary.

    The vocabulary goes to ``vocabulary_dir``; :func:`apply_vocabulary` numbers other venues by it.
    """
    v = venues(spark, data_dir)
    features = checkpointed(spark, _category_features(v).unionByName(_attribute_features(spark, v)))
    path = vocabulary_dir or fresh_path(spark, "vocabularies", "venues")
    vocabulary(features, BLOCKS).write.parquet(path)
    return _feature_matrix(spark, v, features, path)


def apply_vocabulary(spark: SparkSession, v: DataFrame, vocabulary_dir: str) -> DataFrame:
    """Sparse rows of the venues ``v`` over a vocabulary saved earlier; unseen features are ignored."""
    return _feature_matrix(spark, v, _category_features(v).unionByName(_attribute_features(spark, v)), vocabulary_dir)


def _feature_matrix(spark: SparkSession, v: DataFrame, features: DataFrame, vocabulary_dir: str) -> DataFrame:
    vocab = spark.read.parquet(vocabulary_dir)
    return sparse_rows(v.select(ID), features, vocab, ID).select(ID, F.lit(vocab.count()).cast("int").alias("size"), "indices", "values")


# ------------------------------------------------------- model comparison


def venue_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four base models' in-sample predictions side by side per venue."""
    v = venues(spark, data_dir)
    city = city_mean_model(spark, data_dir).withColumnRenamed("prediction", "city_pred")
    knn = venue_knn_stars(spark, data_dir).withColumnRenamed("prediction", "knn_pred")
    cat = category_ridge_model(spark, data_dir).withColumnRenamed("prediction", "category_pred")
    att = attribute_ridge_model(spark, data_dir).withColumnRenamed("prediction", "attribute_pred")
    return (
        v.select(ID, "stars")
        .join(city, ID, "left")
        .join(knn, ID, "left")
        .join(cat, ID, "left")
        .join(att, ID, "left")
    )


# What each venue's row becomes on its way through the star model.
_CATEGORY_MAP = """
SELECT *, map_from_arrays(_listed, transform(_listed, c -> 1.0D)) AS category_features
FROM (SELECT *, array_distinct(filter(coalesce(categories, array()), c -> c IS NOT NULL)) AS _listed FROM __THIS__)
"""
_AVERAGE = """
SELECT *, aggregate(_given, 0.0D, (a, x) -> a + x) / size(_given) AS prediction, size(_given) AS models
FROM (SELECT *, filter(array(city_pred, knn_pred, category_pred, attribute_pred), x -> x IS NOT NULL) AS _given FROM __THIS__)
"""


def star_model(k: int = 27, alpha: float = 1.0) -> Pipeline:
    """The four base models and the average of those that give a prediction, from raw venue records."""
    ends = {"idCol": ID, "labelCol": "stars"}
    return Pipeline(stages=[
        SQLTransformer(statement=_CATEGORY_MAP),
        AttributeFeatures(idCol=ID, inputCols=["attributes"], outputCol="attribute_features"),
        RidgeRegressor(inputCols=["category_features"], outputCol="category_pred", alpha=alpha, **ends),
        RidgeRegressor(inputCols=["attribute_features"], outputCol="attribute_pred", alpha=alpha, **ends),
        GroupMeanRegressor(groupCol="city", labelCol="stars", predictionCol="city_pred"),
        NearestMeanRegressor(inputCols=LOCATION, outputCol="knn_pred", k=k, **ends),
        SQLTransformer(statement=_AVERAGE),
    ])


def fit_star_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit :func:`star_model` on all venues and save it whole."""
    star_model().fit(checkpointed(spark, venues(spark, data_dir))).save(path)


def score_venues(records: DataFrame, path: str) -> DataFrame:
    """Stars that a saved star model expects for raw venue records, and how many base models say so."""
    return PipelineModel.load(path).transform(records.drop("stars")).select(ID, "prediction", "models")


def full_star_model_batch_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score all venues with the model saved in ``model_dir``; without one, a new model is fitted and saved first."""
    path = model_dir or fresh_path(spark, "models", "stars")
    if model_dir is None:
        fit_star_model(spark, data_dir, path)
    return score_venues(venues(spark, data_dir), path)


def star_model_cv_errors(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Cross-validated RMSE of each base model and of their average, over contiguous folds by id."""
    v = contiguous_folds(venues(spark, data_dir), [ID], folds)
    held_out, _ = _fold_predictions(spark, checkpointed(spark, v.withColumn("fold", F.col("fold").cast("long"))))
    given = F.array_compact(F.array(*[f"{m}_pred" for m in MODELS]))
    average = F.aggregate(given, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(given), F.lit(0))
    each = F.array(*[F.struct(F.lit(m).alias("model"), c.alias("pred")) for m, c in
                     [*((m, F.col(f"{m}_pred")) for m in MODELS), ("average", average)]])
    errors = held_out.select("fold", "stars", F.inline(each)).filter(F.col("pred").isNotNull())
    e = F.col("stars") - F.col("pred")
    per_fold = errors.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"))
    return per_fold.groupBy("model").agg(F.sum("n").alias("predicted"), F.avg("rmse").alias("mean_rmse"))


def star_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MAE, MSE, RMSE, R squared and relative loss per base model."""
    feats = checkpointed(spark, venue_model_features(spark, data_dir))
    long = feats.select(
        "stars",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"{m}_pred").alias("pred")) for m in MODELS])
        ).alias("m"),
    ).select("stars", "m.model", "m.pred").filter(F.col("pred").isNotNull())
    e = F.col("stars") - F.col("pred")
    stats = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop("stars").alias("_var"),
        F.sum(e * e / F.col("stars")).alias("relative_loss"),
    )
    return stats.select(
        "model", "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"),
        "relative_loss",
    )


def star_rolling_mean(
    spark: SparkSession, data_dir: str, size: int = 1000, block_rows: int = 100_000
) -> DataFrame:
    """Trailing mean of stars over ``size`` venues in id order.

    Positions come from a distributed ordinal; rows are then cut into blocks
    of at least ``size`` rows and each block also receives the previous
    block's last ``size - 1`` rows, so the window runs per block instead of
    over one global partition.
    """
    pos = with_position(venues(spark, data_dir).select(ID, "stars"), [ID], name="position")
    length = max(size, block_rows)
    block = F.floor((F.col("position") - 1) / length)
    carry = (F.col("position") - 1) % length >= length - (size - 1)
    copies = F.array(
        F.struct(block.alias("block"), F.lit(False).alias("carried")),
        F.when(carry, F.struct((block + 1).alias("block"), F.lit(True).alias("carried"))),
    )
    rows = pos.select(ID, "stars", "position", F.explode(F.array_compact(copies)).alias("c")).select(
        ID, "stars", "position", "c.block", "c.carried"
    )
    w = Window.partitionBy("block").orderBy("position").rowsBetween(-(size - 1), 0)
    return (
        rows.withColumn("_mean", F.avg("stars").over(w))
        .filter(~F.col("carried"))
        .select(
            ID, F.col("position").cast("bigint"),
            F.when(F.col("position") >= size, F.col("_mean")).alias("rolling_mean"),
        )
    )


# ------------------------------------------------------------ extensions


def _fold_ridge(spark: SparkSession, v: DataFrame, features: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold and full-data ridge predictions, all fitted in the same passes."""
    rows, vocab = _ridge_rows(spark, v.select(ID, "stars", "fold"), features)
    fits = ridge.fit(rows, vocab, label="stars", fold="fold")
    place = {f.left_out: i for i, f in enumerate(fits)}
    by_fold = F.create_map(*[F.lit(x) for f, i in place.items() if f is not None for x in (f, i)])
    scored = checkpointed(spark, rows.select(ID, "fold", ridge.predictions(fits).alias("fits")))
    return (scored.select(ID, F.col("fits")[by_fold[F.col("fold").cast("int")]].alias(out)),
            scored.select(ID, F.col("fits")[place[None]].alias(out)))


def _base_predictions(
    spark: SparkSession, v: DataFrame, folds: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """:func:`_fold_predictions` over random folds; without coordinates the
    city's prediction stands in for the neighbours'."""
    v = checkpointed(
        spark, v.withColumn("fold", F.pmod(seeded_key(seed, ID), F.lit(folds)).cast("long"))
    )
    return tuple(p.withColumn("knn_pred", F.coalesce("knn_pred", "city_pred")) for p in _fold_predictions(spark, v))


def _fold_predictions(spark: SparkSession, v: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold and full-data predictions of the four base models for
    venues with a ``fold``; each statistic is computed once and serves both."""
    folds = F.array(*[F.lit(r.fold) for r in v.select("fold").distinct().collect()]).cast("array<long>")
    fold_ids = F.explode(folds).alias("fold")
    per = v.filter(F.col("city").isNotNull()).groupBy("fold", "city").agg(
        F.sum("stars").alias("s"), F.count(F.lit(1)).alias("c")
    )
    tot = checkpointed(spark, per.groupBy("city").agg(F.sum("s").alias("ts"), F.sum("c").alias("tc")))
    train = (
        tot.select("city", "ts", "tc", fold_ids)
        .join(per, ["fold", "city"], "left")
        .select("fold", "city", (F.col("ts") - F.coalesce("s", F.lit(0.0))).alias("s"),
                (F.col("tc") - F.coalesce("c", F.lit(0))).alias("c"))
        .filter(F.col("c") > 0)
        .withColumn("mean", F.col("s") / F.col("c"))
    )
    fallback = train.groupBy("fold").agg(F.avg("mean").alias("fallback"))
    city_oof = (
        v.select(ID, "fold", "city")
        .join(train.select("fold", "city", "mean"), ["fold", "city"], "left")
        .join(fallback, "fold", "left")
        .select(ID, F.coalesce("mean", "fallback").alias("city_pred"))
    )
    full_means = tot.select("city", (F.col("ts") / F.col("tc")).alias("mean"))
    full_fallback = full_means.agg(F.avg("mean")).scalar()
    city_full = v.select(ID, "city").join(full_means, "city", "left").select(
        ID, F.coalesce(F.col("mean"), full_fallback).alias("city_pred")
    )

    def knn(blocked: bool) -> DataFrame:
        block = "fold" if blocked else None
        nn = nearest_neighbours(spark, v, v, LOCATION, 27, ID, ID, "stars", block, block)
        return labels_by_rank(nn, ID).select(ID, mean_of_first(F.col("labels"), 27).alias("knn_pred"))

    cat_oof, cat_full = _fold_ridge(spark, v, _category_features(v), "category_pred")
    att_oof, att_full = _fold_ridge(spark, v, checkpointed(spark, _attribute_features(spark, v)), "attribute_pred")

    def assemble(city: DataFrame, near: DataFrame, cat: DataFrame, att: DataFrame) -> DataFrame:
        return (
            v.select(ID, "stars", "fold")
            .join(city, ID, "left")
            .join(near, ID, "left")
            .join(cat, ID, "left")
            .join(att, ID, "left")
        )

    return (
        assemble(city_oof, knn(True), cat_oof, att_oof),
        assemble(city_full, knn(False), cat_full, att_full),
    )


def stacked_star_model(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Linear blend of the four base models, trained on their out-of-fold
    predictions and applied to their full-data predictions."""
    cols = [f"{m}_pred" for m in MODELS]
    oof, full = _base_predictions(spark, venues(spark, data_dir), folds, seed)
    blender = fit_ols(design(checkpointed(spark, oof), cols, "stars"))
    coef = {t: (e or 0.0) for t, e in zip(blender.terms, blender.estimate)}
    pred = F.lit(coef["intercept"]) + sum(F.lit(coef[c]) * F.col(c) for c in cols)
    return full.select(ID, pred.alias("prediction"))


def residual_star_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """City means first, then a category ridge fitted to their residuals;
    the prediction is the sum of the two."""
    v = venues(spark, data_dir)
    first = _city_model(spark, data_dir).transform(v).select(ID, F.col("prediction").alias("first"))
    left = v.join(first, ID).select(ID, (F.col("stars") - F.col("first")).alias("stars"))
    second = _ridge_predictions(spark, left, _category_features(v), alpha, out="second")
    return first.join(second, ID).select(ID, (F.col("first") + F.col("second")).alias("prediction"))


def forest_star_model(spark: SparkSession, data_dir: str, trees: int = 50, seed: int = 42) -> DataFrame:
    """Random forest of stars on raw latitude and longitude (the inputs of
    the nearest-neighbour model); null for venues without coordinates."""
    v = venues(spark, data_dir)
    located = checkpointed(spark, v.dropna(subset=LOCATION).select(ID, *LOCATION, "stars"))
    if located.isEmpty():
        return v.select(ID, F.lit(None).cast("double").alias("prediction"))
    frame = VectorAssembler(inputCols=LOCATION, outputCol="features").transform(located)
    model = RandomForestRegressor(
        featuresCol="features", labelCol="stars", numTrees=trees, maxDepth=8, seed=seed
    ).fit(frame)
    pred = model.transform(frame).select(ID, "prediction")
    return v.select(ID).join(pred, ID, "left")
