"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to its smallest reachable node.

    Each pass hangs a node's neighbours below its smallest neighbour (large
    star) and then its smaller neighbours too (small star), until every node
    points straight at its root. A pass is two grouped minimums joined back,
    so no node's neighbour list is ever gathered. Returns ``node`` and
    ``root``, one row per node; nodes without links are not part of the input.
    """
    edges = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
        both = edges.select("hi", "lo").union(edges.select(F.col("lo"), F.col("hi"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = work.store(large, "large")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")
        ).select("e.hi", "e.lo").where("hi > lo").distinct()
        edges = work.store(small, "small")
    return edges.select("hi", "lo").union(edges.select("lo", "lo").distinct()).toDF("node", "root")
