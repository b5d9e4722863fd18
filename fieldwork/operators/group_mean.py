"""Predict a label as its group's mean, as a ``pyspark.ml`` Estimator/Model.

Unknown or null groups get the unweighted mean of the group means. The fitted
state is a table (one row per group), which the model saves as Parquet next
to the usual metadata. Both classes save and load by themselves or as stages of
a ``Pipeline``, at any path that Spark can write to.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _GroupMeanParams(Params):
    groupCol = Param(Params._dummy(), "groupCol", "column holding the group", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(groupCol="group", labelCol="label", predictionCol="prediction")


class GroupMeanRegressor(Estimator, _GroupMeanParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the mean label of every group, with the unweighted mean of the
    group means as the fallback for groups it has not seen."""

    @keyword_only
    def __init__(self, *, groupCol: str = "group", labelCol: str = "label",
                 predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GroupMeanModel":
        g, y = self.getOrDefault("groupCol"), self.getOrDefault("labelCol")
        means = (
            dataset.filter(F.col(g).isNotNull())
            .groupBy(g)
            .agg(F.avg(y).alias("mean"), F.count(F.lit(1)).alias("count"))
        )
        fallback = means.agg(F.avg("mean")).first()[0]
        model = GroupMeanModel(means, fallback)
        return self._copyValues(model)


class GroupMeanModel(Model, _GroupMeanParams, MLReadable, MLWritable):
    def __init__(self, means: DataFrame | None = None, fallback: float | None = None) -> None:
        super().__init__()
        self.means = means
        self.fallback = fallback

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault("groupCol")
        out = self.getOrDefault("predictionCol")
        means = self.means.select(F.col(g).alias("_g"), F.col("mean").alias("_mean"))
        return (
            dataset.join(means, dataset[g].eqNullSafe(means["_g"]) & dataset[g].isNotNull(), "left")
            .withColumn(out, F.coalesce(F.col("_mean"), F.lit(self.fallback).cast("double")))
            .drop("_g", "_mean")
        )

    def write(self) -> MLWriter:
        return _GroupMeanWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _GroupMeanReader()


class _GroupMeanWriter(MLWriter):
    def __init__(self, model: GroupMeanModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"fallback": self.model.fallback})
        self.model.means.write.parquet(f"{path}/means")


class _GroupMeanReader(MLReader):
    def load(self, path: str) -> GroupMeanModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = GroupMeanModel(self.sparkSession.read.parquet(f"{path}/means"), metadata["fallback"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
