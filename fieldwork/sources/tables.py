"""Declared schemas of the input tables and a reader that enforces them.

Reading through :func:`read_table` gives every job the same column order and
types whatever the file writer chose, and lets Parquet prune columns and push
filters down, because the cast is a plain projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEBEXTRACT = T.StructType(
    [
        T.StructField("camis", T.LongType()),
        T.StructField("dba", T.StringType()),
        T.StructField("boro", T.IntegerType()),
        T.StructField("building", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("zipcode", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("cuisinecode", T.IntegerType()),
        T.StructField("inspdate", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("violcode", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("currentgrade", T.StringType()),
        T.StructField("gradedate", T.TimestampNTZType()),
        T.StructField("recorddate", T.TimestampNTZType()),
    ]
)

BOROUGHS = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])

CUISINE = T.StructType(
    [T.StructField("cuisinecode", T.IntegerType()), T.StructField("codedesc", T.StringType())]
)

VIOLATIONS = T.StructType(
    [
        T.StructField("violationcode", T.StringType()),
        T.StructField("violationdesc", T.StringType()),
        T.StructField("startdate", T.TimestampNTZType()),
        T.StructField("enddate", T.TimestampNTZType()),
    ]
)

VENUES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("open", T.BooleanType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("attributes", T.StringType()),
        T.StructField("neighborhoods", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
    ]
)

ADVERTISING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tv", T.DoubleType()),
        T.StructField("radio", T.DoubleType()),
        T.StructField("newspaper", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
    ]
)

FLOWERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
    ]
)

PASSES = T.StructType(
    [
        T.StructField("matchid", T.StringType()),
        T.StructField("eventnum", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("id_t_br", T.StringType()),
        T.StructField("id_p_adv", T.StringType()),
        T.StructField("id_p_pen", T.StringType()),
        T.StructField("hometeam", T.StringType()),
        T.StructField("awayteam", T.StringType()),
        T.StructField("homescore", T.IntegerType()),
        T.StructField("awayscore", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "webextract": WEBEXTRACT,
    "boroughs": BOROUGHS,
    "cuisine": CUISINE,
    "violations": VIOLATIONS,
    "venues": VENUES,
    "advertising": ADVERTISING,
    "flowers": FLOWERS,
    "passes": PASSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same column order, declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
