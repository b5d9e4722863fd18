"""Sparse numeric rows over a vocabulary of named features.

Features come as a long table: a row id, ``block`` (which group of features),
``feature`` (its name) and ``value``. A vocabulary numbers every feature. It is
a table of its own, so it can be of any size, saved, and applied to other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.ordinal import with_position


def vocabulary(features: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Number the distinct features from 0: block by block, each in byte order.

    Returns ``block``, ``feature``, ``column`` and ``rows``, the number of rows that name it.
    """
    names = features.groupBy("block", "feature").agg(F.count(F.lit(1)).alias("rows"))
    place = F.array_position(F.array(*[F.lit(b) for b in blocks]), F.col("block"))
    return with_position(names, [place, "feature"], name="_position").select(
        "block", "feature", (F.col("_position") - 1).cast("int").alias("column"), "rows")


def sparse_rows(rows: DataFrame, features: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """Add ``indices`` (ascending column numbers) and ``values`` of the non-zero features to ``rows``.

    Features outside the vocabulary are ignored; a row without features gets empty lists.
    """
    numbered = features.filter("value <> 0").join(vocab.select("block", "feature", "column"), ["block", "feature"])
    # A set, so that exact repeats of a row do not repeat its features.
    entries = numbered.groupBy(id_col).agg(F.array_sort(F.collect_set(F.struct("column", "value"))).alias("_entries"))
    return rows.join(entries, id_col, "left").withColumn(
        "indices", F.coalesce(F.col("_entries.column"), F.array().cast("array<int>"))).withColumn(
        "values", F.coalesce(F.col("_entries.value"), F.array().cast("array<double>"))).drop("_entries")
