"""Many small weighted directed graphs, all handled in one plan.

A graph is identified by ``keys`` (e.g. match and team). Edges are
``(*keys, passer, receiver, weight)``. Every measure is an aggregation keyed
by the graph, so the work spreads over all graphs at once and each graph's
rows meet only at the reducers for its key, after map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def edge_list(
    events: DataFrame, keys: Sequence[str], src: str, dst: str,
    src_name: str = "passer", dst_name: str = "receiver",
) -> DataFrame:
    """Count events per directed pair; self-loops kept, null endpoints dropped."""
    return (
        events.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(*keys, F.col(src).alias(src_name), F.col(dst).alias(dst_name))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def restrict_to_senders(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only edges whose receiver also sends in the same graph, so the
    vertices are the senders and passes to receive-only players vanish."""
    senders = edges.select(*keys, F.col("passer").alias("receiver")).distinct()
    return edges.join(senders, [*keys, "receiver"], "left_semi")


def node_strength(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weighted in-, out- and total degree of every vertex of every graph.

    Each edge is split into its two ends and summed by player, so in- and
    out-strength are added by key (zero-filled), and a self-loop counts in
    both directions.
    """
    ends = edges.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("passer").alias("player"), F.lit(0).cast("bigint").alias("i"),
                         F.col("weight").alias("o")),
                F.struct(F.col("receiver").alias("player"), F.col("weight").alias("i"),
                         F.lit(0).cast("bigint").alias("o")),
            )
        ).alias("e"),
    )
    return (
        ends.groupBy(*keys, F.col("e.player").alias("player"))
        .agg(F.sum("e.i").alias("in_strength"), F.sum("e.o").alias("out_strength"))
        .withColumn("total_strength", F.col("in_strength") + F.col("out_strength"))
    )


def share_of_max(strength: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each vertex's total strength divided by its graph's maximum."""
    top = F.max("total_strength").over(Window.partitionBy(*keys))
    return strength.withColumn("share_of_max", F.try_divide(F.col("total_strength"), top))


def _centralization(s: str, active: bool | None) -> F.Column:
    """sum over V of (1 - s_i / max s) / (n - 1) = (n - sum s / max s) / (n - 1)."""
    cond = (F.col(s) > 0) if active else F.lit(True)
    n = F.count(F.when(cond, 1))
    total = F.sum(F.when(cond, F.col(s)))
    top = F.max(F.when(cond, F.col(s)))
    value = F.try_divide(n - F.try_divide(total, top), n - 1)
    return F.when((n >= 2) & (top > 0), value)


def centralization(strength: DataFrame, keys: Sequence[str], nodes: str = "active") -> DataFrame:
    """Degree centralization per graph for total, in- and out-strength.

    ``nodes='active'`` uses, for in and out, only the vertices with a
    positive strength in that direction; ``'all'`` uses every vertex.
    """
    if nodes not in ("active", "all"):
        raise ValueError("nodes must be 'active' or 'all'")
    active = nodes == "active"
    return strength.groupBy(*keys).agg(
        _centralization("total_strength", False).alias("totcentr"),
        _centralization("in_strength", active).alias("incentr"),
        _centralization("out_strength", active).alias("outcentr"),
    )


def strength_summary(strength: DataFrame, keys: Sequence[str]) -> DataFrame:
    return strength.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("total_strength").cast("bigint").alias("strength_sum"),
        F.avg("total_strength").alias("strength_mean"),
    )


def reciprocity(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of min(w_ij, w_ji) over i != j divided by the sum of w_ij.

    The returned weight comes from an equi-join on the reversed pair, so the
    cost is one join of the edge table with itself by key, never all pairs.
    """
    back = edges.select(
        *keys,
        F.col("receiver").alias("passer"),
        F.col("passer").alias("receiver"),
        F.col("weight").alias("back_weight"),
    )
    other = F.col("passer") != F.col("receiver")
    returned = F.least(F.col("weight"), F.coalesce(F.col("back_weight"), F.lit(0)))
    return (
        edges.join(back, [*keys, "passer", "receiver"], "left")
        .groupBy(*keys)
        .agg(
            F.sum(F.when(other, returned)).alias("_num"),
            F.sum(F.when(other, F.col("weight"))).alias("_den"),
        )
        .select(*keys, F.try_divide(F.col("_num"), F.col("_den")).cast("double").alias("reciprocity"))
    )


def adjacency(edges: DataFrame, strength: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weight of every ordered pair of a graph's vertices, zeros included.

    The pairs are generated from each graph's distinct vertices (its roster),
    never from event rows, then the observed weights are joined on.
    """
    roster = strength.groupBy(*keys).agg(F.collect_list("player").alias("_v"))
    pairs = roster.select(
        *keys, F.explode("_v").alias("passer"), F.col("_v")
    ).select(*keys, "passer", F.explode("_v").alias("receiver"))
    return pairs.join(edges, [*keys, "passer", "receiver"], "left").select(
        *keys, "passer", "receiver", F.coalesce(F.col("weight"), F.lit(0)).cast("bigint").alias("weight")
    )


def importance(edges: DataFrame, keys: Sequence[str], damping: float = 0.85) -> DataFrame:
    """Where a random walk along the edges of each graph spends its time.

    From a player the walk follows an edge with a chance in proportion to its
    weight; with chance ``1 - damping``, and from players without outgoing
    edges, it goes on anywhere. Each graph's edges are walked in one task, in
    memory that grows with the number of its different edges.
    """
    keys = list(keys)

    def walked(graph: pd.DataFrame) -> pd.DataFrame:
        players, ends = np.unique(np.concatenate([graph["passer"], graph["receiver"]]).astype(str), return_inverse=True)
        source, target = np.split(ends, 2)
        n, weight = len(players), graph["weight"].to_numpy(float)
        out = np.bincount(source, weight, n)
        share = weight / out[source]
        rank, before = np.full(n, 1 / n), np.zeros(n)
        while np.abs(rank - before).sum() > 1e-14:
            before = rank
            followed = np.bincount(target, share * rank[source], n)
            rank = (1 - damping) / n + damping * (followed + rank[out == 0].sum() / n)
            rank = rank / rank.sum()
        return pd.DataFrame({k: graph[k].iloc[0] for k in keys} | {"player": players, "importance": rank})

    fields = ", ".join(f"`{k}` {edges.schema[k].dataType.simpleString()}" for k in keys)
    return edges.groupBy(*keys).applyInPandas(walked, f"{fields}, player string, importance double")
