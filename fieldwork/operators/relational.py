"""Relational building blocks shared by the jobs.

All of them are single DataFrame plans. Aggregations are written so Spark can
combine map-side (partial ``HashAggregate``) before shuffling, which keeps a
key that holds a large share of the rows from landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end) / MICROS_PER_DAY


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (a top-1 window).

    Catalyst turns the ``row_number() == 1`` filter into a window group limit,
    so each task keeps only its running best row per key before the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dealt(df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_task: int = 2 ** 19) -> DataFrame:
    """Deal the about ``n_rows`` rows of ``df`` by ``keys`` to as many tasks as
    their number asks for, so that comparing whole rows takes each task the same
    memory at any size. A table that the session's shuffle partitions can hold
    is left to Spark."""
    tasks = -(-n_rows // rows_per_task)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Rows that occur more than once (null equals null), with their count."""
    return (
        dealt(df, df.columns, df.count()).groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def group_share(df: DataFrame, group: Sequence[str], item: Sequence[str],
                count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Count rows per (group, item) and divide by the group total.

    Pairs are counted first, so the window that sums a group's total only ever
    sees one row per distinct item, not the raw rows.
    """
    pairs = df.groupBy(*group, *item).agg(F.count(F.lit(1)).alias(count_col))
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return pairs.withColumn(share_col, F.col(count_col) / total)


def with_lift(pairs: DataFrame, group: str, item: str, count_col: str) -> DataFrame:
    """Add lift = P(item | group) / P(item) to a table of pair counts.

    Marginals are summed from the pair counts themselves, so the raw rows are
    read once and the marginal windows run over the (small) pair table; the
    grand total is a scalar subquery rather than a single-partition window.
    """
    n_total = pairs.agg(F.sum(count_col)).scalar()
    n_group = F.sum(count_col).over(Window.partitionBy(group))
    n_item = F.sum(count_col).over(Window.partitionBy(item))
    return pairs.withColumn(
        "lift", (F.col(count_col) / n_group) / (n_item / n_total)
    )


STATISTICS = "key int, pos int, value double"


def statistic_rows(sums: Mapping[int, np.ndarray]) -> pd.DataFrame:
    """One task's statistics (an array per key) as rows of their non-zero entries."""
    parts = [(key, np.flatnonzero(values), values) for key, values in sums.items()]
    return pd.DataFrame({
        "key": np.concatenate([np.full(len(pos), key, dtype=np.int32) for key, pos, _ in parts] or [np.zeros(0, np.int32)]),
        "pos": np.concatenate([pos.astype(np.int32) for _, pos, _ in parts] or [np.zeros(0, np.int32)]),
        "value": np.concatenate([values[pos] for _, pos, values in parts] or [np.zeros(0)]),
    })


def sum_statistics(partial: DataFrame, size: int) -> dict[int, np.ndarray]:
    """Add up the :func:`statistic_rows` of all tasks to one array of ``size`` per key.

    Every position is summed on its own, so the work spreads over the cluster
    and no row or task ever holds the arrays of many tasks.
    """
    summed = partial.groupBy("key", "pos").agg(F.sum("value").alias("value")).toArrow()
    keys, pos, values = (summed.column(c).to_numpy() for c in ("key", "pos", "value"))
    out = {}
    for key in np.unique(keys):
        out[int(key)] = np.zeros(size)
        out[int(key)][pos[keys == key]] = values[keys == key]
    return out


def sum_parts(rows: DataFrame, size: int, part: Callable[[pd.DataFrame], Mapping[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Add up what ``part`` gives for every batch of ``rows``: arrays of ``size`` by integer key."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, values in part(batch).items():
                sums[key] = sums.get(key, 0) + values
        yield statistic_rows(sums)

    return sum_statistics(rows.mapInPandas(per_task, STATISTICS), size)
