"""The tiles against a full comparison of small made-up vectors."""

import heapq
import math

import numpy as np
import pandas as pd

from fieldwork.llm import neighbours


def brute(rows, k, step):
    out, padded = [], [(i, np.pad(np.array(v, dtype=float), (0, 8 - len(v)))) for i, v in rows]
    for q, v in padded:
        if q % step == 0:
            scores = sorted((-float((v * w).sum()), i) for i, w in padded if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8))
    for n, hot, size in ((1500, 500, 1.0), (700, 0, 1e4), (6, 0, 1.0), (1, 0, 1.0)):
        rows = [(i, [float(x) for x in size * (centres[0] if i < hot else centres[i % 5] + 0.1 * rng.normal(size=8))]) for i in range(n)]
        rows += [(n + 1, [0.5, 0.25])] * 2
        odd = [(n + 5, [0.0] * 8), (n + 6, None), (n + 7, [math.nan] * 8), (20 * n, [math.inf, 1.0]), (n + 8, [None, 1.0]), (None, [1.0]), (n + 9, [])]
        df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, codes string").repartition(4)
        got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=20, block_rows=400, query_rows=30).collect()
        want = brute(rows, 20, 20)
        assert [(q, r, i) for q, r, i, _ in sorted(tuple(g) for g in got)] == [(q, r, i) for q, r, i, _ in want]
        np.testing.assert_allclose([g.score for g in sorted(got)], [s for *_, s in want], rtol=1e-12, atol=1e-12 * size * size)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(df.where("false"), df).count() == 0
    assert neighbours.nearest(df, df).count() == 0


def test_few_pairs_are_computed_again(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    coded = next(neighbours._coded(iter([pd.DataFrame({"id": range(2000), "v": list(vectors)})]), 64))
    entered = []
    count = lambda push: lambda heap, item: entered.append(item) or push(heap, item)
    monkeypatch.setattr(neighbours, "heappush", count(heapq.heappush))
    monkeypatch.setattr(neighbours, "heappushpop", count(heapq.heappushpop))
    neighbours._best_of_tile(coded, coded.iloc[:50], 20)
    assert 50 * 20 <= len(entered) < 50 * 100
