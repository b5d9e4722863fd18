"""Session helpers: the shared work folder and a default local session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables, models or streaming progress write below it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'edges')``."""
    return "/".join([shared_dir(spark), "fieldwork", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``fallback`` only when it is unset."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set(CHECKPOINT_KEY, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fieldwork")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpointed(spark: SparkSession, df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (model fits, repeated scans) so each pass reads
    the stored rows instead of recomputing the whole plan; a lost executor's
    share is re-read from the shared folder rather than rebuilt.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_path(spark, "checkpoints"))
    return df.checkpoint(eager=True)


def input_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of different
    inputs apart in the shared folder."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
