"""The whole star model, saved and loaded by another process, and its cross-validation."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.plans import venues as q

SCORE = """
import sys
from fieldwork.plans import venues
from fieldwork.session import ensure_checkpoint_dir, local_session
records, model, out, work = sys.argv[1:]
spark = local_session()
ensure_checkpoint_dir(spark, work)
venues.score_venues(spark.read.parquet(records), model).write.parquet(out)
"""


def test_another_process_scores_raw_records(spark, sf0001, scratch):
    q.fit_star_model(spark, sf0001, f"{scratch}/model")
    records = q.venues(spark, sf0001).drop("stars")
    # Made-up records: one with nothing known, and one with unseen values.
    new = spark.createDataFrame([("new1", None, None, None, None, None), ("new2", "Nowhere", 40.0, -80.0, ["made up"], '{"made": {"up": 1}}')],
                                "business_id string, city string, latitude double, longitude double, categories array<string>, attributes string")
    records.unionByName(new, allowMissingColumns=True).write.parquet(f"{scratch}/records")
    subprocess.run([sys.executable, "-c", SCORE, f"{scratch}/records", f"{scratch}/model", f"{scratch}/scores", f"{scratch}/work"],
                   check=True, cwd=Path(q.__file__).parents[2])
    got = {r.business_id: (r.prediction, r.models) for r in spark.read.parquet(f"{scratch}/scores").collect()}
    assert len(got) == records.count() + 2 and (got["new1"][1], got["new2"][1]) == (3, 4)
    for r in q.venue_model_features(spark, sf0001).collect():
        given = [p for p in (r.city_pred, r.knn_pred, r.category_pred, r.attribute_pred) if p is not None]
        assert got[r.business_id] == (pytest.approx(np.mean(given), abs=1e-8), len(given))
    alone = q.score_venues(records.orderBy("business_id").limit(3), f"{scratch}/model").collect()
    assert {r.business_id: (pytest.approx(r.prediction), r.models) for r in alone} == {r.business_id: got[r.business_id] for r in alone}


def test_cross_validated_errors(spark, sf0001):
    got = {r.model: r for r in q.star_model_cv_errors(spark, sf0001).collect()}
    v = q.venues(spark, sf0001).toPandas().sort_values("business_id").reset_index(drop=True)
    folds, city, near, located = np.array_split(np.arange(len(v)), 10), [], [], v.latitude.notna()
    for fold in folds:
        train, test = v.drop(fold), v.loc[fold]
        means = train.groupby("city").stars.mean()
        city.append(np.sqrt(((test.stars - test.city.map(means).fillna(means.mean())) ** 2).mean()))
        train, test = train[located], test[located]
        far = (test.latitude.to_numpy()[:, None] - train.latitude.to_numpy()) ** 2 + (test.longitude.to_numpy()[:, None] - train.longitude.to_numpy()) ** 2
        order = np.lexsort((np.broadcast_to(train.business_id.rank().to_numpy(), far.shape), far), axis=1)[:, :27]
        near.append(np.sqrt(((test.stars - train.stars.to_numpy()[order].mean(axis=1)) ** 2).mean()))
    assert set(got) == {*q.MODELS, "average"}
    assert got["city"].mean_rmse == pytest.approx(np.mean(city)) and got["city"].predicted == len(v)
    assert got["knn"].mean_rmse == pytest.approx(np.mean(near)) and got["knn"].predicted == located.sum()


def test_own_stars_never_matter(spark, sf0001, tmp_path):
    v = spark.read.parquet(f"{sf0001}/venues.parquet")
    first = v.agg(F.min("business_id")).first()[0]
    predicted = []
    for name, stars in (("low", 1.0), ("high", 5.0)):
        changed = v.withColumn("stars", F.when(F.col("business_id") == first, stars).otherwise(F.col("stars"))).withColumn(
            "fold", (F.col("business_id") == first).cast("long"))
        held_out, _ = q._fold_predictions(spark, changed)
        predicted.append(held_out.filter(F.col("business_id") == first).drop("stars").first())
    assert predicted[0].asDict() == pytest.approx(predicted[1].asDict())
