"""Listing the input tables: columns, declared types and row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources.tables import SCHEMAS, read_table

DOMAIN_TABLES = ["webextract", "boroughs", "cuisine", "violations", "venues", "advertising",
                 "flowers", "passes"]


def describe_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: name, 1-based position, Spark type name
    and the table's row count (a count over the scan, no rows kept)."""
    fields = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.inline(fields), "rows"
    )


def table_schema_listing(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(DOMAIN_TABLES)
) -> DataFrame:
    """Every table's columns with their declared types and its row count."""
    parts = [describe_table(read_table(spark, data_dir, t), t) for t in tables if t in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("position").cast("int"), "column_name", "data_type", "rows")
