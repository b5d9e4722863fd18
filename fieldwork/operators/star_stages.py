"""The k-NN and ridge models, and attribute features, as stages of ``pyspark.ml`` pipelines.

Every stage takes rows with a unique id and adds one column. What a fitted
stage needs later (training places, weights by feature) is in its own tables.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.nested import attribute_leaves, one_hot_features, resolve_paths
from fieldwork.operators import ridge
from fieldwork.operators.features import sparse_rows, vocabulary
from fieldwork.operators.knn import labels_by_rank, mean_of_first, nearest_neighbours
from fieldwork.operators.saved import TableModel
from fieldwork.session import checkpointed


class _Columns(Params):
    idCol = Param(Params._dummy(), "idCol", "unique row id", TypeConverters.toString)
    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column, read when fitting only", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "column to add", TypeConverters.toString)

    def _get(self, *names: str) -> list:
        return [self.getOrDefault(n) for n in names]


class NearestMeanRegressor(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Mean label of the ``k`` nearest training rows by the ``inputCols``; null where one of these is."""

    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, idCol: str = "id", inputCols: list[str] | None = None, labelCol: str = "label",
                 outputCol: str = "prediction", k: int = 27) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NearestMeanModel:
        key, inputs, label = self._get("idCol", "inputCols", "labelCol")
        return self._copyValues(NearestMeanModel({"training": dataset.select(key, *inputs, label).dropna(subset=inputs)}))


class NearestMeanModel(TableModel, _Columns):
    k = NearestMeanRegressor.k

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, inputs, label, out, k = self._get("idCol", "inputCols", "labelCol", "outputCol", "k")
        asked = dataset.select(key, *inputs).dropDuplicates([key])
        found = nearest_neighbours(dataset.sparkSession, asked, self.tables["training"], inputs, k, key, key, label)
        return dataset.join(labels_by_rank(found, key).select(key, mean_of_first(F.col("labels"), k).alias(out)), key, "left")


class RidgeRegressor(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Ridge regression on one column of named features, a ``map<string, double>``."""

    alpha = Param(Params._dummy(), "alpha", "penalty", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, idCol: str = "id", inputCols: list[str] | None = None, labelCol: str = "label",
                 outputCol: str = "prediction", alpha: float = 1.0) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RidgeModel:
        key, (features,), label, alpha = self._get("idCol", "inputCols", "labelCol", "alpha")
        spark = dataset.sparkSession
        named = checkpointed(spark, dataset.select(key, F.lit("").alias("block"), F.explode(features).alias("feature", "value")))
        vocab = checkpointed(spark, vocabulary(named, [""]))
        (fit,) = ridge.fit(sparse_rows(dataset.select(key, label), named, vocab, key), vocab, [alpha], label)
        weights = spark.createDataFrame(list(enumerate(fit.weights.tolist())), "column int, weight double")
        return self._copyValues(RidgeModel({"weights": vocab.join(weights, "column").select("feature", "weight")}, {"intercept": fit.intercept}))


class RidgeModel(TableModel, _Columns):
    alpha = RidgeRegressor.alpha

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Features that were not seen when fitting count for nothing."""
        key, (features,), out = self._get("idCol", "inputCols", "outputCol")
        named = dataset.select(key, features).dropDuplicates([key]).select(key, F.explode(features).alias("feature", "value"))
        scores = named.join(self.tables["weights"], "feature").groupBy(key).agg(F.sum(F.col("value") * F.col("weight")).alias("_score"))
        total = F.lit(self.numbers["intercept"]) + F.coalesce("_score", F.lit(0.0))
        return dataset.join(scores, key, "left").withColumn(out, total).drop("_score")


class AttributeFeatures(Transformer, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Numeric features of a JSON object in text form, as a ``map<string, double>``; empty for other text."""

    @keyword_only
    def __init__(self, *, idCol: str = "id", inputCols: list[str] | None = None, outputCol: str = "features") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, (text,), out = self._get("idCol", "inputCols", "outputCol")
        rows = dataset.select(key, text).dropDuplicates([key])
        features = one_hot_features(resolve_paths(attribute_leaves(dataset.sparkSession, rows, key, text), key), key)
        maps = features.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias(out))
        return dataset.join(maps, key, "left").withColumn(out, F.coalesce(out, F.create_map().cast("map<string,double>")))
