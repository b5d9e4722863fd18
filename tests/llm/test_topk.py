"""The join against a full comparison of small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from fieldwork.llm import topk


def brute(rows, k):
    out = set()
    for q, v in {(i, tuple(v)) for i, v in rows if i is not None and i % 100 == 0}:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i is not None and i != q)
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def test_equals_full_comparison(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    for n, hot in ((3000, 900), (7, 0), (1, 0)):
        rows = [(i, [int(x) for x in np.floor(1024 * (centres[0] if i < hot else centres[i % 12] + 0.1 * rng.normal(size=8)))])
                for i in range(n)]
        rows += [(5, [0] * 8), (None, [1] * 8)]
        df = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
        got = topk.top_k(df, df.where("vec_id % 100 = 0"), k=10, block_rows=1000, query_rows=10)
        assert {tuple(r) for r in got.collect()} == brute(rows, 10)


def test_integers_and_invalid_vectors(spark):
    vectors = [[0.5, -0.0001, 1.0], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0], None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<float>")
    got = {r.id: r.w for r in df.select("id", topk.scaled_integers("v", 1024).alias("w")).collect()}
    assert got == {0: [512, -1, 1024], 1: None, 2: None, 3: None, 4: None}
    ints = df.select(F.col("id").alias("vec_id"), topk.scaled_integers("v", 1024).alias("vector"))
    assert topk.top_k(ints.where("false"), ints).count() == 0


def test_large_components_stay_exact():
    a = np.array([[2 ** 30 + 1, 3]])
    assert topk._products(a, a)[0, 0] == (2 ** 30 + 1) ** 2 + 9
