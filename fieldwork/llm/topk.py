"""Exact top-k search by inner product: a Voronoi join of queries and data.

Vectors belong to the nearest of a bounded set of pivots. Summaries of the
cells (the distances of their innermost vectors) bound every query's k-th best
score from below; a vector is sent to a group of queries only if its distance
from its pivot leaves room for a better score. Groups are solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace

EXACT = 2.0 ** 53


def scaled_integers(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null if one is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _stack(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point only where it has room for every sum."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _pivots(vectors: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """Centres of the sample after a few rounds of k-means."""
    sample = np.unique(vectors, axis=0).astype(np.float64)
    centres = sample[np.linspace(0, len(sample) - 1, min(n, len(sample))).astype(int)]
    for _ in range(rounds):
        near = _cells(sample, centres)[0]
        centres = np.array([sample[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    square = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(1)
    cell = square.argmin(axis=1)
    return cell, np.linalg.norm(vectors - pivots[cell], axis=1)


def top_k(data: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector",
          pivots: int = 64, sample_rows: int = 4096, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for every row of ``queries``.

    Both tables have an id and an array of integers; rows with a null id or
    vector take no part. A query is not its own neighbour: rows with its id are
    passed over. Ties go to the smaller id. Shorter vectors count as padded
    with zeros. A repeated query is answered once, repeated data rows each
    count. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    The pivots come from ``sample_rows`` vectors chosen by a hash; they only
    steer how much is sent where, never the result.
    """
    spark = data.sparkSession
    work = Workspace(spark, "top-k")
    kind = data.schema[id_col].dataType.simpleString()
    valid = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("id is not null and v is not null")
    data, queries = valid(data), valid(queries).distinct()
    schema = f"query_id {kind}, rank int, vec_id {kind}, score long"
    size = data.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    n_queries = queries.count()
    if not size.n or not n_queries:
        return spark.createDataFrame([], schema)
    width = max(size.width, queries.agg(F.max(F.size("v"))).first()[0])
    sample = data.orderBy(F.xxhash64("id"), "id", "v").limit(sample_rows).collect()
    centres = _pivots(_stack([r.v for r in sample], width), pivots)
    groups = centres[:max(1, min(len(centres), n_queries // 128))]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _stack(batch["v"], width).astype(np.float64)
            cell, distance = _cells(vectors, centres)
            yield batch.assign(cell=cell.astype("int32"), distance=distance, group=_cells(vectors, groups)[0].astype("int32"))

    added = "cell int, distance double, group int"
    data = work.store(data.mapInPandas(placed, f"id {kind}, v array<bigint>, {added}"), "data")
    queries = work.store(queries.mapInPandas(placed, f"id {kind}, v array<bigint>, {added}"), "queries")

    # The innermost vectors of each cell: enough of them that k remain without the query itself.
    by_distance = Window.partitionBy("cell").orderBy("distance")
    own = data.groupBy("id").count().agg(F.max("count")).first()[0] if k < size.n else 1
    inner = (data.select("cell", "distance").withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= k + own)
             .groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("distances")).collect()) if own <= 1000 else []
    cells = np.repeat([r.cell for r in inner], [len(r.distances) for r in inner]).astype(int)
    distances = np.array([d for r in inner for d in r.distances])

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per group and cell, the least distance from the pivot at which a vector can matter."""
        for batch in batches:
            q = _stack(batch["v"], width).astype(np.float64)
            length = np.maximum(np.linalg.norm(q, axis=1), 1e-9)[:, None]
            dots = q @ centres.T
            if len(distances) >= k + own:
                sure = np.partition(dots[:, cells] - length * distances, -(k + own), axis=1)[:, [-(k + own)]]
            else:
                sure = np.full((len(q), 1), -np.inf)
            least = (sure - dots) / length - 1e-6 * (1 + np.abs(dots) / length)
            for group in np.unique(batch["group"]):
                rows = least[batch["group"].to_numpy() == group].min(axis=0)
                yield pd.DataFrame({"group": np.int32(group), "cell": np.arange(len(rows), dtype="int32"), "least": rows})

    bounds = (queries.select("v", "group").mapInPandas(reach, "group int, cell int, least double")
              .groupBy("group", "cell").agg(F.min("least").alias("least")).collect())  # groups times pivots at most
    limits = np.full((len(groups), len(centres)), np.inf)
    for r in bounds:
        limits[r.group, r.cell] = r.least

    blocks, query_blocks = -(-size.n // block_rows), -(-n_queries // (query_rows * len(groups)))

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, group = np.nonzero(batch["distance"].to_numpy()[:, None] >= limits[:, batch["cell"]].T)
            for part in range(query_blocks):
                yield pd.DataFrame({"id": batch["id"].to_numpy()[row], "v": batch["v"].to_numpy()[row],
                                    "group": group.astype("int32"), "part": np.int32(part)})

    sent = (data.select("id", "v", "cell", "distance").mapInPandas(needed, f"id {kind}, v array<bigint>, group int, part int")
            .withColumn("block", F.pmod(F.xxhash64("id", "v", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")))
    asked = (queries.select("id", "v", "group", F.pmod(F.xxhash64("id", "v"), F.lit(query_blocks)).cast("int").alias("part"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def solve(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            found = found.sort_values("id", kind="stable")
            ids, vectors = found["id"].to_numpy(), _stack(found["v"], width)
            for i in range(0, len(wanted), 256):
                some = wanted.iloc[i:i + 256]
                scores = _products(_stack(some["v"], width), vectors)
                for query_id, v, row in zip(some["id"], some["v"], scores):
                    other = ids != query_id
                    row, names = row[other], ids[other]
                    if len(row) > k:
                        keep = np.flatnonzero(row >= np.partition(row, -k)[-k])
                        row, names = row[keep], names[keep]
                    best = np.argsort(-row, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": query_id, "v": [v] * len(best), "vec_id": names[best], "score": row[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "v": [], "vec_id": [], "score": []})

    keys = ["group", "part", "block"]
    local = sent.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        solve, f"query_id {kind}, v array<bigint>, vec_id {kind}, score long")
    best = Window.partitionBy("query_id", "v").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
