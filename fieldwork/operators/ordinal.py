"""Row positions, seeded splits and contiguous folds without a global sort
into one partition.

A position ("the i-th row by id") normally needs an unpartitioned window,
which pulls every row into one task. Here the rows are range-partitioned on
the full order key (which ends in a unique column, so equal leading values
still split), each range is numbered locally, and the per-range counts - a
table with one row per range and group - give each range its starting offset.
Every step is deterministic, so a lost task recomputes the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import checkpointed


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "position",
    total_name: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within ``group`` under ``order``.

    ``order`` must make rows unique (end it with an id). ``total_name`` adds
    the group's row count. ``ranges`` fixes the number of range partitions;
    by default Spark's number of shuffle partitions decides.

    The rows are stored with their range number before they are counted and
    numbered: two separate plans could cut the ranges at different places, and
    then the offsets would not fit.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    group_cols = list(group)
    keys = [*[F.col(g) for g in group_cols], *order_cols]
    split = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    ranged = checkpointed(df.sparkSession, split.withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = numbered.groupBy("_range", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total_name:
        offsets = offsets.withColumn(
            total_name, F.sum("_n").over(Window.partitionBy(*group_cols))
        )
    keep = ["_range", *group_cols, "_offset"] + ([total_name] if total_name else [])
    return (
        numbered.join(offsets.select(*keep), ["_range", *group_cols])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def seeded_key(seed: int, *cols: str) -> Column:
    """A pseudo-random 64-bit key that depends only on ``seed`` and the row's
    id columns, never on partitioning or row order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def seeded_split(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    fraction: float,
    group: Sequence[str] = (),
    flag: str = "is_drawn",
    ranges: int | None = None,
) -> DataFrame:
    """Flag exactly ``ceil(fraction * m)`` rows of each group of ``m`` rows.

    Rows are drawn by a seeded hash of their ids (ties broken by the ids), so
    the draw is uniform, repeatable and independent of partitioning.
    """
    keyed = df.withColumn("_draw", seeded_key(seed, *id_cols))
    ranked = with_position(
        keyed, ["_draw", *id_cols], group=group, name="_pos", total_name="_m", ranges=ranges
    )
    return ranked.withColumn(
        flag, F.col("_pos") <= F.ceil(F.col("_m") * F.lit(float(fraction)))
    ).drop("_draw", "_pos", "_m")


def contiguous_folds(
    df: DataFrame,
    order: Sequence[Column | str],
    k: int,
    group: Sequence[str] = (),
    name: str = "fold",
    ranges: int | None = None,
) -> DataFrame:
    """Assign folds 0..k-1 as contiguous runs under ``order`` within ``group``.

    With m rows the first ``m mod k`` folds hold ``floor(m / k) + 1`` rows and
    the rest ``floor(m / k)`` (unshuffled k-fold).
    """
    ranked = with_position(df, order, group=group, name="_pos", total_name="_m", ranges=ranges)
    q = F.floor(F.col("_m") / k)
    r = F.col("_m") - q * k
    i = F.col("_pos") - 1
    big = (q + 1) * r
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return ranked.withColumn(name, fold.cast("int")).drop("_pos", "_m")
