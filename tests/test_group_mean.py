"""The group mean model as a stage of pipelines, on small made-up rows."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from fieldwork.operators.group_mean import GroupMeanRegressor


def test_pipeline_predicts_alike_after_loading(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "a", 1.0), (2, "a", 3.0), (3, "b", 5.0), (4, None, 9.0)], "id int, city string, stars double")
    stages = [GroupMeanRegressor(groupCol="city", labelCol="stars", predictionCol="mean"),
              SQLTransformer(statement="SELECT id, mean, mean * 2 AS twice FROM __THIS__")]
    Pipeline(stages=stages).save(f"{scratch}/plain")
    fitted = Pipeline.load(f"{scratch}/plain").fit(rows)
    fitted.save(f"{scratch}/fitted")
    new = rows.union(spark.createDataFrame([(5, "unseen", None)], rows.schema))
    # Groups have means 2 and 5; null and unseen groups get the mean of those.
    want = [(1, 2.0, 4.0), (2, 2.0, 4.0), (3, 5.0, 10.0), (4, 3.5, 7.0), (5, 3.5, 7.0)]
    for model in (fitted, PipelineModel.load(f"{scratch}/fitted")):
        assert sorted(map(tuple, model.transform(new).collect())) == want
