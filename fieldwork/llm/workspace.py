"""Work tables: written once to the shared folder, read back by later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.session import fresh_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A folder of its own below the shared one, for the tables of one run.

    A stored table cuts lineage: a lost executor's share is read again, not
    recomputed. Shuffle files of a finished write are of no more use, so Spark
    is told to delete them at once.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_path(spark, "llm", name)
        self._made: dict[int, str] = {}

    def store(self, df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
        path = f"{self.root}/{name}-{len(self._made)}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.option("compression", codec).parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(out)] = path
        out._workspace_path = path
        return out

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that :meth:`store` made and no later step reads."""
        path = stored._workspace_path
        if path not in self._made.values():
            raise ValueError("only tables of this workspace can be dropped")
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
