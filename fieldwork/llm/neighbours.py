"""Nearest vectors by inner product, tile by tile.

Data and queries are cut into blocks, and every pair of blocks is a tile.
Products of 8-bit codes give each score of a tile up to a known error. Only
pairs that could still be among the best are computed again from the original
vectors, so nothing is lost to the rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop, merge
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

#: Data vectors whose approximate scores are held at once.
STRETCH = 2048


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _coded(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """8-bit codes of each vector, their unit, and the lengths of what they stand for and of what they miss."""
    for batch in batches:
        vectors = np.zeros((len(batch), width))
        for row, v in zip(vectors, batch["v"]):
            row[:len(v)] = v
        unit = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / unit[:, None]).astype("int8")
        coded = codes * unit[:, None]
        yield pd.DataFrame({"id": batch["id"], "vector": [v.tobytes() for v in vectors], "codes": [c.tobytes() for c in codes],
                            "unit": unit, "length": np.linalg.norm(coded, axis=1), "missed": np.linalg.norm(vectors - coded, axis=1)})


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def _best_of_tile(data: pd.DataFrame, asked: pd.DataFrame, k: int) -> list[tuple[list, list]]:
    """The ids and scores of the ``k`` best rows of ``data`` for every row of ``asked``, best first."""
    heaps: list[list] = [[] for _ in range(len(asked))]
    asked_codes, asked_vectors = _matrix(asked["codes"], "int8").astype("float32"), _matrix(asked["vector"], "float64")
    asked_ids = asked["id"].to_numpy()
    a = {c: asked[c].to_numpy()[:, None] for c in ("unit", "length", "missed")}
    for start in range(0, len(data), STRETCH):
        some = data.iloc[start:start + STRETCH]
        ids, vectors = some["id"].to_numpy(), _matrix(some["vector"], "float64")
        d = {c: some[c].to_numpy() for c in ("unit", "length", "missed")}
        # Whole numbers in single precision: exact up to 2^24, and rounded by less than the last factor beyond.
        score = (asked_codes @ _matrix(some["codes"], "int8").astype("float32").T) * (a["unit"] * d["unit"])
        error = a["missed"] * (d["length"] + d["missed"]) + a["length"] * d["missed"]
        error += 1e-6 * (a["length"] + a["missed"]) * (d["length"] + d["missed"])
        score[asked_ids[:, None] == ids] = -np.inf
        least = np.full(len(asked), -np.inf)
        if len(some) > k:
            least = np.partition(score - error, -k, axis=1)[:, -k]
        held = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        possible = (score + error >= np.maximum(least, held)[:, None]) & (score > -np.inf)
        query, row = np.nonzero(possible)
        exact = np.concatenate([(asked_vectors[query[i:i + 65536]] * vectors[row[i:i + 65536]]).sum(axis=1)
                                for i in range(0, len(query), 65536)] or [np.zeros(0)])
        for q, found, value in zip(query.tolist(), ids[row].tolist(), exact.tolist()):
            heap = heaps[q]
            if len(heap) < k:
                heappush(heap, (value, _Last(found)))
            elif value >= heap[0][0]:
                heappushpop(heap, (value, _Last(found)))
    ranked = [sorted(heap, reverse=True) for heap in heaps]
    return [([found.id for _, found in heap], [value for value, _ in heap]) for heap in ranked]


class _Last:
    """An id that sorts after smaller ones, so that among equal scores the largest id leaves a heap first."""

    __slots__ = ("id",)

    def __init__(self, id):
        self.id = id

    def __lt__(self, other):
        return self.id > other.id

    def __eq__(self, other):
        return self.id == other.id


def nearest(data: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            block_rows: int = 16384, query_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for every row of ``queries``.

    Vectors that are null, zero, or hold a null or a value that is not finite
    take no part, nor do rows without an id. Shorter vectors count as padded
    with zeros. A query is not its own neighbour: rows with its id are passed
    over. Ties go to the smaller id. Repeated data rows each count; a repeated
    query is answered once, and if its rows differ, once for each vector.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed
    in double precision.

    The work is every query against every vector, in tiles of ``query_rows``
    by ``block_rows`` that depend on nothing else.
    """
    spark = data.sparkSession
    work = Workspace(spark, "neighbours")
    kind = data.schema[id_col].dataType.simpleString()
    vector = F.col(vector_col).cast("array<double>")
    valid = lambda df: df.select(F.col(id_col).alias("id"), vector.alias("v")).where(F.col("id").isNotNull() & _usable(F.col("v")))
    data, queries = valid(data), valid(queries).distinct()
    size = data.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    if not size.n or not asked.n:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    width, blocks, parts = max(size.width, asked.width), -(-size.n // block_rows), -(-asked.n // query_rows)

    columns = f"id {kind}, vector binary, codes binary, unit double, length double, missed double"
    coded = lambda df, name: work.store(df.mapInPandas(lambda batches: _coded(batches, width), columns), name)
    place = lambda n: F.pmod(F.xxhash64("id", "vector", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = coded(data, "data").withColumn("block", place(blocks)).withColumn("part", every(parts))
    wanted = coded(queries, "queries").withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))

    def solved(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        best = _best_of_tile(found, asked, k) if len(found) and len(asked) else []
        asked = asked.iloc[:len(best)]
        return pd.DataFrame({"part": asked["part"], "query_id": asked["id"], "vector": asked["vector"],
                             "ids": [ids for ids, _ in best], "scores": [scores for _, scores in best]})

    def merged(lists: pd.DataFrame) -> pd.DataFrame:
        """The best of all tiles of one query; each tile's list is in order already."""
        ranked = merge(*([(-s, i) for i, s in zip(ids, scores)] for ids, scores in zip(lists["ids"], lists["scores"])))
        best = list(islice(ranked, k))
        return pd.DataFrame({"query_id": lists["query_id"].iloc[0], "rank": range(1, len(best) + 1),
                             "vec_id": [i for _, i in best], "score": [-s for s, _ in best]})

    tiles = rows.groupBy("part", "block").cogroup(wanted.groupBy("part", "block")).applyInPandas(
        solved, f"part int, query_id {kind}, vector binary, ids array<{kind}>, scores array<double>")
    return tiles.groupBy("query_id", "vector").applyInPandas(merged, f"query_id {kind}, rank int, vec_id {kind}, score double")
