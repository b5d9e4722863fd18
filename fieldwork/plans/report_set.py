"""The whole inspection analysis as one published set of reports.

A run keeps its own inputs: the cleaned extract, written once, and the lookup
tables as they were. Every report is computed from those and saved as a table.
The run becomes visible by a last, single-row commit to the list of published
runs, so readers get all reports of a run or none, also after a stopped run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.plans import inspections
from fieldwork.session import fresh_path, input_tag, work_path
from fieldwork.sources.tables import read_table, table_path

LOOKUPS = ["boroughs", "cuisine", "violations"]


def _items(report: DataFrame, item: Column | str, value: str, n: str) -> DataFrame:
    item = F.col(item) if isinstance(item, str) else item
    return report.select(item.cast("string").alias("item"), F.col(value).cast("double").alias("value"), F.col(n).cast("bigint").alias("n"))


def inspection_report_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five reports on one cleaned extract: unscored inspections, scores by zip code and by
    borough, violation rates by cuisine and the violations typical of a cuisine.

    Returns the set just published: one row per report and item, with the
    report's measure as ``value`` and the number of things behind it as ``n``.
    """
    out = out_dir or work_path(spark, "inspections", f"reports-{input_tag(data_dir)}")
    run = fresh_path(spark, "inspections", "report_run")
    inputs = inspections.CleanedDir(f"{run}/inputs")
    unscored = inspections.unscored_inspections(spark, data_dir, cleaned_dir=table_path(inputs, "webextract"))
    for name in LOOKUPS:
        read_table(spark, data_dir, name).write.parquet(table_path(inputs, name))
    reports = {
        "null_entries": unscored.agg(F.lit("inspections").alias("item"), F.lit(None).cast("double").alias("value"),
                                     F.count(F.lit(1)).alias("n")),
        "score_by_zipcode": _items(inspections.zip_score_report(spark, inputs), "zipcode", "mean_score", "restaurants"),
        "score_by_borough": _items(inspections.borough_score_report(spark, inputs), "borough", "mean_score", "restaurants"),
        "score_by_cuisine": _items(inspections.cuisine_violation_rate(spark, inputs), "cuisinecode", "rate", "violations"),
        "violation_by_cuisine": _items(inspections.cuisine_violation_lift(spark, inputs),
                                       F.concat_ws("/", "cuisinecode", "violcode"), "lift", "pair_count"),
    }
    for name, report in reports.items():
        report.write.parquet(f"{run}/reports/report={name}")
    published = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    published.coalesce(1).write.mode("append").parquet(f"{out}/published")
    return published_reports(spark, out)


def published_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports of the latest published run."""
    run = spark.read.parquet(f"{out_dir}/published").agg(F.max_by("run", F.struct("published_at", "run"))).first()[0]
    return spark.read.parquet(f"{run}/reports").select("report", "item", "value", "n")
