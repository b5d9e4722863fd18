"""Reading a table from an external relational database in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``partitions`` ranges of the
    numeric ``partition_column``.

    The column's bounds come from one ``min``/``max`` query pushed to the
    database, so every range query reads a slice of similar width and each
    executor holds one open connection.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props,
    )
