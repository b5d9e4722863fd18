import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.functions.nested import attribute_leaves, one_hot_features, resolve_paths
from fieldwork.plans import venues as q
from fieldwork.plans import venues_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (q.city_star_means, sql.CITY_STAR_MEANS_SQL),
    (q.city_mean_model, sql.CITY_MEAN_MODEL_SQL),
    (q.city_model_batch_scoring, sql.CITY_MEAN_MODEL_SQL),
    (q.category_indicators, sql.CATEGORY_INDICATORS_SQL),
    (q.venue_category_vocabulary, sql.VENUE_CATEGORY_VOCABULARY_SQL),
    (q.category_tfidf, sql.CATEGORY_TFIDF_SQL),
    (q.star_rolling_mean, sql.STAR_ROLLING_MEAN_SQL),
    (q.venue_knn_stars, sql.VENUE_KNN_STARS_SQL),
    (q.venue_local_competition, sql.VENUE_LOCAL_COMPETITION_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), reference)


def test_rolling_mean_blocks_match_single_window(spark, sf001):
    small_blocks = {r.business_id: r for r in q.star_rolling_mean(spark, sf001, size=50, block_rows=60).collect()}
    one_block = {r.business_id: r for r in q.star_rolling_mean(spark, sf001, size=50).collect()}
    assert small_blocks.keys() == one_block.keys()
    for k, r in one_block.items():
        assert small_blocks[k].position == r.position
        if r.rolling_mean is None:
            assert small_blocks[k].rolling_mean is None
        else:
            assert small_blocks[k].rolling_mean == pytest.approx(r.rolling_mean)


# ------------------------------------------------------------- attributes

EXAMPLE = '{"Attire": "casual", "Accepts Credit Cards": true, "Ambiance": {"casual": false, "classy": false}}'


def _python_leaves(text):
    """Independent flattening with the json module: (path, depth, kind, value)."""
    out = []

    def walk(obj, prefix, depth):
        for k, v in obj.items():
            path = k if not prefix else f"{prefix}_{k}"
            if isinstance(v, dict):
                walk(v, path, depth + 1)
            elif isinstance(v, bool):
                out.append((path, depth, "boolean", "true" if v else "false"))
            elif isinstance(v, str):
                out.append((path, depth, "string", v))
            elif v is None:
                out.append((path, depth, "null", None))
            elif isinstance(v, (int, float)):
                out.append((path, depth, "number", json.dumps(v)))
            else:
                out.append((path, depth, "array", json.dumps(v, separators=(",", ":"))))

    obj = json.loads(text)
    if isinstance(obj, dict):
        walk(obj, "", 1)
    return out


def test_flatten_example(spark):
    df = spark.createDataFrame([("v1", EXAMPLE)], "business_id string, attributes string")
    leaves = {r.path: r.value for r in resolve_paths(attribute_leaves(spark, df)).collect()}
    assert leaves == {"Attire": "casual", "Accepts Credit Cards": "true",
                      "Ambiance_casual": "false", "Ambiance_classy": "false"}
    hot = {r.feature: r.value for r in one_hot_features(resolve_paths(attribute_leaves(spark, df))).collect()}
    assert hot == {"Attire_casual": 1.0, "Accepts Credit Cards": 1.0,
                   "Ambiance_casual": 0.0, "Ambiance_classy": 0.0}


def test_flatten_odd_cases(spark):
    # Made-up attribute texts: empty object, null leaf, array, collision, bad JSON.
    rows = [
        ("a", '{"e": {}, "n": null, "arr": [1, "x"], "Price Range": 2}'),
        ("b", '{"a_b": "top", "a": {"b": "deep"}}'),
        ("c", "not json"),
        ("d", None),
        ("e", "{}"),
        ("f", '{"Price Range": "2"}'),
    ]
    df = spark.createDataFrame(rows, "business_id string, attributes string")
    got = {(r.business_id, r.path): (r.value, r.depth) for r in resolve_paths(attribute_leaves(spark, df)).collect()}
    assert got == {
        ("a", "n"): (None, 1), ("a", "arr"): ('[1,"x"]', 1), ("a", "Price Range"): ("2", 1),
        ("b", "a_b"): ("top", 1), ("f", "Price Range"): ("2", 1),
    }
    hot = {(r.business_id, r.feature): r.value for r in one_hot_features(resolve_paths(attribute_leaves(spark, df))).collect()}
    assert hot == {("a", "Price Range"): 2.0, ("b", "a_b_top"): 1.0, ("f", "Price Range_2"): 1.0}


def test_flatten_matches_python_on_table(spark, odd):
    v = q.venues(spark, odd)
    want = {}
    for r in v.select("business_id", "attributes").collect():
        if r.attributes is None:
            continue
        for path, depth, kind, value in _python_leaves(r.attributes):
            key = (r.business_id, path)
            if key not in want or (depth, value is None, value or "") < (want[key][1], want[key][0] is None, want[key][0] or ""):
                want[key] = (value, depth)
    got = {(r.business_id, r.path): (r.value, r.depth) for r in q.attribute_flatten(spark, odd).collect()}
    assert got == want


def test_ingest_keeps_every_parsable_venue(spark, odd):
    typed = q.venue_ingest(spark, odd)
    raw = q.venues(spark, odd)
    assert typed.count() == raw.count()
    by_id = {r.business_id: r.attribute_keys for r in typed.collect()}
    for r in raw.select("business_id", "attributes").collect():
        if r.attributes is None:
            assert by_id[r.business_id] is None
        else:
            assert by_id[r.business_id] == len(json.loads(r.attributes))


# ------------------------------------------------------------------ ridge


def _numpy_ridge(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    xc = x - xm
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ (y - ym))
    return ym - xm @ w, w


def test_category_ridge_matches_closed_form(spark, sf001):
    v = q.venues(spark, sf001).select("business_id", "stars", "categories").toPandas()
    cats = sorted({c for lst in v.categories if lst is not None for c in lst if c is not None})
    x = np.array([[1.0 if lst is not None and c in lst else 0.0 for c in cats] for lst in v.categories])
    b, w = _numpy_ridge(x, v.stars.to_numpy(), 1.0)
    want = dict(zip(v.business_id, b + x @ w))
    got = {r.business_id: r.prediction for r in q.category_ridge_model(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, p in want.items():
        assert got[k] == pytest.approx(p, abs=1e-8)


# ----------------------------------------------------------- comparisons


def test_model_features_equal_their_models(spark, sf001):
    feats = {r.business_id: r for r in q.venue_model_features(spark, sf001).collect()}
    city = {r.business_id: r.prediction for r in q.city_mean_model(spark, sf001).collect()}
    att = {r.business_id: r.prediction for r in q.attribute_ridge_model(spark, sf001).collect()}
    for k, r in feats.items():
        assert r.city_pred == pytest.approx(city[k])
        assert r.attribute_pred == pytest.approx(att[k])


def test_star_model_comparison_laws(spark, sf001):
    rows = {r.model: r for r in q.star_model_comparison(spark, sf001).collect()}
    assert set(rows) == set(q.MODELS)
    for r in rows.values():
        assert r.rmse == pytest.approx(r.mse ** 0.5)
        assert r.mae <= r.rmse + 1e-12
        assert r.r2 <= 1


def test_sweeps_mark_one_best(spark, sf001):
    for rows in (q.knn_k_sweep(spark, sf001, k_max=5).collect(), q.ridge_alpha_sweep(spark, sf001).collect()):
        best = [r for r in rows if r.best]
        assert len(best) == 1 and best[0].loss == min(r.loss for r in rows)


def test_extension_models_cover_every_venue(spark, sf001):
    n = q.venues(spark, sf001).count()
    for job in (q.residual_star_model, q.forest_star_model):
        out = job(spark, sf001)
        assert out.count() == n
        assert out.filter(F.col("prediction").isNotNull()).count() > 0


def test_stacked_full_predictions_use_the_base_models(spark, sf001):
    oof, full = q._base_predictions(spark, q.venues(spark, sf001), 5, 42)
    feats = {r.business_id: r for r in q.venue_model_features(spark, sf001).collect()}
    for r in full.collect():
        f = feats[r.business_id]
        assert r.city_pred == pytest.approx(f.city_pred)
        assert r.category_pred == pytest.approx(f.category_pred, abs=1e-8)
        assert r.attribute_pred == pytest.approx(f.attribute_pred, abs=1e-8)
        assert r.knn_pred == pytest.approx(f.knn_pred if f.knn_pred is not None else f.city_pred)
    assert oof.count() == full.count() == len(feats)
    assert q.stacked_star_model(spark, sf001).filter(F.col("prediction").isNull()).count() == 0


def test_venues_without_any_coordinates(spark, sf0001, tmp_path):
    v = spark.read.parquet(f"{sf0001}/venues.parquet").limit(10)
    nowhere = v.withColumns({c: F.lit(None).cast("double") for c in q.LOCATION})
    nowhere.write.parquet(f"{tmp_path}/venues.parquet")
    for job in (q.venue_knn_stars, q.forest_star_model):
        assert [r.prediction for r in job(spark, str(tmp_path)).collect()] == [None] * 10
    assert q.venue_model_features(spark, str(tmp_path)).filter("knn_pred is null and city_pred is not null").count() == 10
    assert q.knn_k_sweep(spark, str(tmp_path)).count() == 0


def test_rivals_across_the_date_line_and_at_the_pole(spark, tmp_path, sf0001):
    # Made-up venues: two on both sides of the date line, two beside the pole, one closed.
    given = spark.read.parquet(f"{sf0001}/venues.parquet")
    places = [("a", 10.0, 179.999, True), ("b", 10.0, -179.999, True), ("c", 89.999, 0.0, True), ("d", 89.999, 180.0, False)]
    rows = [given.first().asDict() | {"business_id": i, "latitude": la, "longitude": lo, "open": o, "stars": 4.0, "categories": ["X", "X", None]}
            for i, la, lo, o in places]
    spark.createDataFrame([tuple(r[c] for c in given.columns) for r in rows], given.schema).write.parquet(f"{tmp_path}/venues.parquet")
    got = {r.business_id: (r.rivals, r.rival_stars) for r in q.venue_local_competition(spark, str(tmp_path)).collect()}
    assert got == {"a": (1, 4.0), "b": (1, 4.0), "c": (0, None), "d": (1, 4.0)}


def test_a_point_asks_few_cubes(spark):
    points = spark.range(1000).select(*[(F.rand(i) * 1000).alias(f"km{i}") for i in range(3)])
    asked = q._cubes_within(points, {f"c{i}": F.col(f"km{i}") for i in range(3)}, lambda km: F.floor(km / 3), 1.0)
    assert 1000 < asked.count() < 6000
