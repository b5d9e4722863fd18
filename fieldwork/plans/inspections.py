"""Restaurant inspection jobs.

The extract has one row per cited violation of an inspection; an inspection is
``(camis, inspdate)``. Exact repeated rows are re-sent entries, so every job
counts distinct rows. The jobs build on three shared plans:

* :func:`distinct_extract` - the extract without exact repeats;
* :func:`cleaned_extract` - distinct rows minus inspections that have no
  score on any row (what :func:`unscored_inspections` removes);
* :func:`latest_scored` - each restaurant's latest scored inspection day, with
  the mean score of that day's distinct scored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators.relational import (
    days_between,
    dealt,
    duplicate_rows,
    group_share,
    latest_per_key,
    with_lift,
)
from fieldwork.session import input_tag, work_path
from fieldwork.sources.tables import WEBEXTRACT, read_table

INSPECTION = ["camis", "inspdate"]


# ---------------------------------------------------------------- shared plans


class CleanedDir(str):
    """A folder whose extract is a cleaned one, as :func:`unscored_inspections` writes it."""


def distinct_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with exact repeated rows (all 15 columns, null = null) once."""
    rows = read_table(spark, data_dir, "webextract")
    return rows if isinstance(data_dir, CleanedDir) else dealt(rows, INSPECTION, rows.count()).distinct()


def unscored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of inspections with no score on any row.

    Repeated rows cannot change whether a score exists, so this reads only
    the three columns it needs and skips the distinct.
    """
    return (
        read_table(spark, data_dir, "webextract")
        .groupBy(*INSPECTION)
        .agg(F.count("score").alias("_scored"))
        .filter(F.col("_scored") == 0)
        .select(*INSPECTION)
    )


def cleaned_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extract rows, without the rows of wholly unscored inspections.

    A row with a score is never part of such an inspection, so only the rows
    without one are joined to the unscored inspections, and whole rows are
    shuffled once, to find repeats.
    """
    rows = read_table(spark, data_dir, "webextract")
    if isinstance(data_dir, CleanedDir):
        return rows
    scoreless = rows.filter(F.col("score").isNull())
    kept = scoreless.join(unscored_keys(spark, data_dir), INSPECTION, "left_anti").select(rows.columns)
    return dealt(rows.filter(F.col("score").isNotNull()).unionByName(kept), INSPECTION, rows.count()).distinct()


def _per_inspection_scores(scored_rows: DataFrame) -> DataFrame:
    return scored_rows.groupBy(*INSPECTION).agg(
        F.sum("score").alias("score_sum"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("zipcode").alias("zipcode"),
        F.max("boro").alias("boro"),
    )


def latest_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: latest scored day, mean score there, rows, zipcode, boro.

    Two partial aggregations and no join: first per inspection day, then per
    restaurant, taking the day with the greatest date via ``max_by``. Both
    stages combine map-side, so a restaurant with very many rows costs one
    partial row per task before each shuffle.
    """
    scored = distinct_extract(spark, data_dir).filter(F.col("score").isNotNull())
    per_day = _per_inspection_scores(scored)
    best = F.max_by(
        F.struct("inspdate", "score_sum", "n_rows", "zipcode", "boro"), F.col("inspdate")
    )
    return (
        per_day.groupBy("camis")
        .agg(best.alias("b"))
        .select(
            "camis",
            F.col("b.inspdate").alias("latest_date"),
            (F.col("b.score_sum") / F.col("b.n_rows")).alias("score"),
            F.col("b.n_rows").alias("n_rows"),
            F.col("b.zipcode").alias("zipcode"),
            F.col("b.boro").alias("boro"),
        )
    )


# ------------------------------------------------------------------- ingest


def inspection_extract_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the extract with its declared schema, set aside rows without an
    inspection key, drop exact repeats and write a table partitioned by
    inspection year (overwritten on every run). Returns the written table."""
    out = out_dir or work_path(spark, "inspections", f"extract-{input_tag(data_dir)}")
    raw = read_table(spark, data_dir, "webextract")
    reason = (
        F.when(F.col("camis").isNull(), F.lit("missing camis"))
        .when(F.col("inspdate").isNull(), F.lit("missing inspdate"))
    )
    checked = raw.withColumn("_reason", reason)
    (
        checked.filter(F.col("_reason").isNotNull())
        .withColumnRenamed("_reason", "reason")
        .write.mode("overwrite")
        .parquet(f"{out}_quarantine")
    )
    (
        checked.filter(F.col("_reason").isNull())
        .drop("_reason")
        .distinct()
        .withColumn("insp_year", F.year("inspdate"))
        .write.mode("overwrite")
        .partitionBy("insp_year")
        .parquet(out)
    )
    table = spark.read.parquet(out)
    return table.select(
        *[F.col(f.name).cast(f.dataType) for f in WEBEXTRACT.fields],
        F.col("insp_year").cast("int"),
    )


# ----------------------------------------------------------- unscored events


def unscored_inspections(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Inspections where no row has a score, with their distinct row count.

    Also writes the cleaned extract (distinct rows without those inspections)
    for later jobs, to ``cleaned_dir`` or the shared work folder.
    """
    out = cleaned_dir or work_path(spark, "inspections", f"cleaned_extract-{input_tag(data_dir)}")
    cleaned_extract(spark, data_dir).write.mode("overwrite").parquet(out)
    rows = read_table(spark, data_dir, "webextract")
    scored = F.col("score").isNotNull()
    scoreless = rows.filter(~scored).distinct().select(*INSPECTION, F.lit(0).alias("scored"))
    return (
        scoreless.unionByName(rows.filter(scored).select(*INSPECTION, F.lit(1).alias("scored")))
        .groupBy(*INSPECTION)
        .agg(F.max("scored").alias("scored"), F.count(F.lit(1)).alias("n_rows"))
        .filter("scored = 0")
        .select("camis", "inspdate", "n_rows")
    )


def null_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-score rows as given (row level) beside inspection-level counts."""
    per_insp = (
        read_table(spark, data_dir, "webextract")
        .groupBy(*INSPECTION)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("score").alias("_scored"),
        )
    )
    nulls = F.col("_rows") - F.col("_scored")
    return per_insp.agg(
        F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_score_rows"),
        F.count(F.when((nulls > 0) & (F.col("_scored") > 0), 1)).alias("partly_scored_inspections"),
        F.count(F.when(F.col("_scored") == 0, 1)).alias("unscored_inspections"),
        F.count(F.lit(1)).alias("total_inspections"),
    )


# ------------------------------------------------------------- latest scores


def restaurant_latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's latest scored inspection date and its mean score."""
    return latest_scored(spark, data_dir).select(
        "camis", "latest_date", "score", "n_rows", "zipcode"
    )


def zip_score_report(spark: SparkSession, data_dir: str, more_than: int = 100) -> DataFrame:
    """Mean latest score and restaurant count per zip code with more than
    ``more_than`` restaurants, ascending by mean score."""
    return (
        latest_scored(spark, data_dir)
        .filter(F.col("zipcode").isNotNull())
        .groupBy("zipcode")
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("restaurants"))
        .filter(F.col("restaurants") > more_than)
        .orderBy("mean_score", "zipcode")
    )


def borough_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latest score and restaurant count per upper-cased borough name.

    Restaurants with a null, zero or unknown borough drop out in the inner
    join; the borough table is a fixed lookup that the planner broadcasts by
    its measured size.
    """
    boroughs = read_table(spark, data_dir, "boroughs")
    return (
        latest_scored(spark, data_dir)
        .join(boroughs, F.col("boro") == F.col("id"))
        .groupBy(F.upper("name").alias("borough"))
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("restaurants"))
        .orderBy("mean_score", "borough")
    )


def cuisine_score_report(spark: SparkSession, data_dir: str, more_than: int = 0) -> DataFrame:
    """Mean latest score and restaurant count per cuisine, ascending.

    A restaurant takes the greatest cuisine code among its distinct scored
    rows on its latest scored date; codes absent from the cuisine table keep
    a null description, restaurants without a code are left out.
    """
    scored = distinct_extract(spark, data_dir).filter(F.col("score").isNotNull())
    per_day = scored.groupBy(*INSPECTION).agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n_rows"),
        F.max("cuisinecode").alias("cuisinecode"),
    )
    best = F.max_by(F.struct("score_sum", "n_rows", "cuisinecode"), F.col("inspdate"))
    latest = per_day.groupBy("camis").agg(best.alias("b")).select(
        (F.col("b.score_sum") / F.col("b.n_rows")).alias("score"), F.col("b.cuisinecode").alias("cuisinecode")
    ).filter(F.col("cuisinecode").isNotNull())
    cuisine = read_table(spark, data_dir, "cuisine")
    return (
        latest.groupBy("cuisinecode")
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("restaurants"))
        .filter(F.col("restaurants") > more_than)
        .join(cuisine, "cuisinecode", "left")
        .select("cuisinecode", "codedesc", "mean_score", "restaurants")
        .orderBy("mean_score", "cuisinecode")
    )


def zip_score_history(spark: SparkSession, data_dir: str, more_than: int = 100) -> DataFrame:
    """Zip code report where a restaurant counts with the unweighted mean of
    all its inspection scores instead of its latest one."""
    scored = distinct_extract(spark, data_dir).filter(F.col("score").isNotNull())
    per_restaurant = (
        _per_inspection_scores(scored)
        .groupBy("camis")
        .agg(
            F.avg(F.col("score_sum") / F.col("n_rows")).alias("score"),
            F.max("zipcode").alias("zipcode"),
        )
        .filter(F.col("zipcode").isNotNull())
    )
    return (
        per_restaurant.groupBy("zipcode")
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("restaurants"))
        .filter(F.col("restaurants") > more_than)
        .orderBy("mean_score", "zipcode")
    )


def restaurant_score_bands(
    spark: SparkSession, data_dir: str, low_below: float = 14, high_from: float = 28
) -> DataFrame:
    """Label each scored restaurant low / middling / high by its latest score."""
    band = (
        F.when(F.col("score") < low_below, "low")
        .when(F.col("score") >= high_from, "high")
        .otherwise("middling")
    )
    return latest_scored(spark, data_dir).select("camis", "zipcode", "score", band.alias("band"))


# ---------------------------------------------------------- activity and feed


def restaurant_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant in the cleaned extract: inspections, violations, first
    and last inspection date and the fractional days between them."""
    per_day = cleaned_extract(spark, data_dir).groupBy(*INSPECTION).agg(
        F.count("violcode").alias("violations")
    )
    return (
        per_day.groupBy("camis")
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.sum("violations").cast("bigint").alias("violations"),
            F.min("inspdate").alias("first_date"),
            F.max("inspdate").alias("last_date"),
        )
        .withColumn("span_days", days_between("first_date", "last_date"))
    )


def duplicate_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that occur more than once, with how many copies."""
    return duplicate_rows(read_table(spark, data_dir, "webextract"), "copies")


# ---------------------------------------------------------------- violations


def current_codes(violations: DataFrame, after: dt.datetime) -> DataFrame:
    """Latest version of each code among versions that end after ``after``.

    Ties on the start date go to the greater end date, then the smaller text.
    """
    cutoff = F.lit(after).cast(T.TimestampNTZType())
    return latest_per_key(
        violations.filter(F.col("enddate") > cutoff),
        ["violationcode"],
        [F.desc("startdate"), F.desc("enddate"), F.asc("violationdesc")],
    ).select("violationcode", "violationdesc", "startdate", "enddate")


def current_violation_codes(
    spark: SparkSession, data_dir: str, after: dt.datetime = dt.datetime(2014, 1, 1)
) -> DataFrame:
    """The versioned code table reduced to one current version per code."""
    return current_codes(read_table(spark, data_dir, "violations"), after)


def _exposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant with a cuisine: that of its latest row with one, its
    violations and the days between its first and last inspection."""
    latest_cuisine = F.max(
        F.when(F.col("cuisinecode").isNotNull(), F.struct("inspdate", "cuisinecode"))
    )
    return (
        cleaned_extract(spark, data_dir)
        .groupBy("camis")
        .agg(
            F.count("violcode").alias("violations"),
            F.min("inspdate").alias("first_date"),
            F.max("inspdate").alias("last_date"),
            latest_cuisine.alias("c"),
        )
        .filter(F.col("c").isNotNull())
        .select(F.col("c.cuisinecode").alias("cuisinecode"), "violations",
                days_between("first_date", "last_date").alias("span"))
    )


def cuisine_violation_rate(
    spark: SparkSession, data_dir: str, min_days: float = 30, min_events: int = 100
) -> DataFrame:
    """Violations per restaurant-year per cuisine, ascending by rate.

    Exposure is each restaurant's inspection span with a ``min_days`` floor.
    """
    cuisine = read_table(spark, data_dir, "cuisine")
    return (
        _exposed(spark, data_dir)
        .groupBy("cuisinecode")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.sum("violations").cast("bigint").alias("violations"),
            (F.sum(F.greatest("span", F.lit(float(min_days)))) / 365.0).alias("restaurant_years"),
        )
        .filter(F.col("violations") >= min_events)
        .withColumn("rate", F.try_divide(F.col("violations"), F.col("restaurant_years")))
        .join(cuisine, "cuisinecode", "left")
        .select("cuisinecode", "codedesc", "restaurants", "violations", "restaurant_years", "rate")
        .orderBy("rate", "cuisinecode")
    )


def cuisine_rate_with_floor_sensitivity(
    spark: SparkSession, data_dir: str, floors: Sequence[int] = (0, 30, 90, 365), min_events: int = 100
) -> DataFrame:
    """The violation rate of every cuisine under several exposure floors side by side."""
    rates = [
        F.try_divide(F.sum("violations"), F.sum(F.greatest("span", F.lit(float(d)))) / 365.0).alias(f"rate_{d}")
        for d in floors
    ]
    return (
        _exposed(spark, data_dir)
        .groupBy("cuisinecode")
        .agg(F.count(F.lit(1)).alias("restaurants"), F.sum("violations").alias("violations"), *rates)
        .filter(F.col("violations") >= min_events)
        .join(read_table(spark, data_dir, "cuisine"), "cuisinecode", "left")
        .select("cuisinecode", "codedesc", "restaurants", "violations", *[f"rate_{d}" for d in floors])
    )


def cuisine_violation_lift(
    spark: SparkSession,
    data_dir: str,
    more_than: int = 100,
    k: int = 20,
    after: dt.datetime = dt.datetime(2014, 1, 1),
) -> DataFrame:
    """Top ``k`` (cuisine, current code) pairs by lift among pairs seen more
    than ``more_than`` times; marginals count every row before the cutoff."""
    codes = current_codes(read_table(spark, data_dir, "violations"), after).select(
        F.col("violationcode").alias("violcode")
    )
    pairs = (
        cleaned_extract(spark, data_dir)
        .filter(F.col("cuisinecode").isNotNull())
        .join(codes, "violcode", "left_semi")
        .groupBy("cuisinecode", "violcode")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )
    top = (
        with_lift(pairs, "cuisinecode", "violcode", "pair_count")
        .filter(F.col("pair_count") > more_than)
        .orderBy(F.desc("lift"), "cuisinecode", "violcode")
        .limit(k)
    )
    cuisine = read_table(spark, data_dir, "cuisine")
    return (
        top.join(cuisine, "cuisinecode", "left")
        .select("cuisinecode", "codedesc", "violcode", "pair_count", "lift")
        .orderBy(F.desc("lift"), "cuisinecode", "violcode")
    )


def cuisine_conditional_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each violation code (null included) among a cuisine's rows."""
    rows = cleaned_extract(spark, data_dir).filter(F.col("cuisinecode").isNotNull())
    return group_share(rows, ["cuisinecode"], ["violcode"]).select(
        "cuisinecode", "violcode", "n", "share"
    )
