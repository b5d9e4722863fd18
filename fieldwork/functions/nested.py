"""Nested venue fields: category lists and open-ended JSON attributes.

Attributes are parsed into Spark's VARIANT type, which keeps each value's
JSON type (a price range stored as 2 stays a number, as "2" a string), and
walked level by level with ``explode`` over ``map<string, variant>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.session import checkpointed

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def distinct_categories(categories: Column) -> Column:
    """The distinct non-null strings of a list; null becomes empty."""
    return F.array_distinct(F.filter(F.coalesce(categories, F.array().cast("array<string>")),
                                     lambda c: c.isNotNull()))


def category_indicator_map(categories: Column) -> Column:
    """Map from each distinct category to 1.0 (empty for null or empty lists)."""
    cats = distinct_categories(categories)
    return F.map_from_arrays(cats, F.transform(cats, lambda _: F.lit(1.0)))


def parsed_object(text: Column) -> Column:
    """The text parsed as JSON when it is a JSON object, else null."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def _kind(t: Column) -> Column:
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), "number")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def attribute_leaves(
    spark: SparkSession, venues: DataFrame, id_col: str = "business_id", col: str = "attributes",
    sep: str = "_",
) -> DataFrame:
    """Every leaf of each record's attributes: (id, path, depth, kind, value, number).

    ``value`` is the leaf as text (strings unquoted, booleans true/false,
    numbers and arrays as JSON, JSON null as null). Empty objects give no
    rows. One level is expanded per step until no objects remain; each
    frontier is checkpointed so a step does not re-parse the input.
    """
    root = venues.select(F.col(id_col).alias("_id"), parsed_object(F.col(col)).alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    frontier = root.select(
        "_id", F.lit("").alias("_prefix"), F.lit(0).alias("depth"), "_v"
    )
    leaves = []
    while True:
        entries = frontier.select(
            "_id", "_prefix", "depth",
            F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("_key", "_val"),
        ).select(
            "_id",
            F.when(F.col("depth") == 0, F.col("_key")).otherwise(
                F.concat(F.col("_prefix"), F.lit(sep), F.col("_key"))
            ).alias("path"),
            (F.col("depth") + 1).alias("depth"),
            "_val",
            _kind(F.schema_of_variant("_val")).alias("kind"),
        )
        entries = checkpointed(spark, entries)
        leaves.append(entries.filter(F.col("kind") != "object"))
        frontier = entries.filter(F.col("kind") == "object").select(
            "_id", F.col("path").alias("_prefix"), "depth", F.col("_val").alias("_v")
        )
        if frontier.isEmpty():
            break
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    text = (
        F.when(F.col("kind") == "string", F.try_variant_get("_val", "$", "string"))
        .when(F.col("kind") == "null", F.lit(None).cast("string"))
        .otherwise(F.to_json("_val"))
    )
    number = F.when(F.col("kind") == "number", F.try_variant_get("_val", "$", "double"))
    return out.select(
        F.col("_id").alias(id_col), "path", F.col("depth").cast("int"), "kind",
        text.alias("value"), number.alias("number"),
    )


def resolve_paths(leaves: DataFrame, id_col: str = "business_id") -> DataFrame:
    """One leaf per (id, path): the one nearer the top, then the smaller value."""
    w = Window.partitionBy(id_col, "path").orderBy("depth", F.asc_nulls_last("value"))
    return leaves.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def one_hot_features(leaves: DataFrame, id_col: str = "business_id", sep: str = "_") -> DataFrame:
    """Numeric features from leaves: strings one-hot (path_value = 1.0),
    booleans 0/1, numbers kept; null and array leaves give nothing. When two
    leaves give one feature the nearer the top wins, then the greater value."""
    feature = F.when(F.col("kind") == "string", F.concat(F.col("path"), F.lit(sep), F.col("value"))).when(
        F.col("kind").isin("boolean", "number"), F.col("path")
    )
    value = (
        F.when(F.col("kind") == "string", F.lit(1.0))
        .when(F.col("kind") == "boolean", F.when(F.col("value") == "true", 1.0).otherwise(0.0))
        .when(F.col("kind") == "number", F.col("number"))
    )
    feats = leaves.select(id_col, feature.alias("feature"), value.alias("value"), "depth").filter(
        F.col("feature").isNotNull()
    )
    w = Window.partitionBy(id_col, "feature").orderBy("depth", F.desc("value"))
    return feats.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(id_col, "feature", "value")
