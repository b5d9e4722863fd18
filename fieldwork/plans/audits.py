"""Checks of a new inspection extract, and violations that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.plans.inspections import INSPECTION, current_violation_codes
from fieldwork.session import checkpointed, fresh_path
from fieldwork.sources.tables import read_table


def inspection_extract_audit(spark: SparkSession, data_dir: str, faulty_dir: str | None = None) -> DataFrame:
    """Per rule, how many rows of the extract it applies to and how many break it.

    Every distinct faulty row is written to ``faulty_dir`` (or a new folder)
    with its number of copies and the names of the rules that it breaks.
    """
    extract = read_table(spark, data_dir, "webextract")
    rows = extract.groupBy(*extract.columns).agg(F.count(F.lit(1)).alias("copies"))
    known = lambda table, key, name: read_table(spark, data_dir, table).select(F.col(key).alias(name)).distinct().withColumn(f"_{name}", F.lit(True))
    versions = read_table(spark, data_dir, "violations").groupBy(F.col("violationcode").alias("violcode")).agg(
        F.collect_list(F.struct("startdate", "enddate")).alias("_versions"))
    scores = extract.groupBy(*INSPECTION).agg((F.min("score") != F.max("score")).alias("_differ"))
    rows = (rows.join(known("boroughs", "id", "boro"), "boro", "left").join(known("cuisine", "cuisinecode", "cuisinecode"), "cuisinecode", "left")
            .join(versions, "violcode", "left").join(scores, INSPECTION, "left"))
    valid = F.exists("_versions", lambda v: (v["startdate"] <= F.col("inspdate")) & (F.col("inspdate") <= v["enddate"]))
    everywhere = F.lit(True)
    rules = {
        "repeated": (everywhere, F.col("copies") > 1),
        "borough": (F.col("boro").isNotNull(), F.col("_boro").isNull()),
        "cuisine": (F.col("cuisinecode").isNotNull(), F.col("_cuisinecode").isNull()),
        "violation": (F.col("violcode").isNotNull(), F.col("_versions").isNull()),
        "wording": (F.col("_versions").isNotNull(), ~valid),
        "recorded": (everywhere, F.col("recorddate") < F.col("inspdate")),
        "score": (F.col("score").isNotNull(), F.col("_differ")),
    }
    judged = checkpointed(spark, rows.select(*extract.columns, "copies", F.array(*[
        F.struct(F.lit(name).alias("rule"), applies.alias("applies"), F.coalesce(applies & fails, F.lit(False)).alias("fails"))
        for name, (applies, fails) in rules.items()]).alias("_rules")))
    broken = F.transform(F.filter("_rules", lambda r: r["fails"]), lambda r: r["rule"])
    judged.withColumn("rules", broken).drop("_rules").filter(F.size("rules") > 0).write.parquet(
        faulty_dir or fresh_path(spark, "inspections", "faulty_rows"))
    # One copy of a repeated row is as it should be.
    faulty = F.when(F.col("rule") == "repeated", F.col("copies") - 1).otherwise(F.col("copies"))
    counts = judged.select("copies", F.inline("_rules")).groupBy("rule").agg(
        F.sum(F.when(F.col("applies"), F.col("copies"))).alias("checked"), F.sum(F.when(F.col("fails"), faulty)).alias("failed"))
    names = spark.createDataFrame([(name,) for name in rules], "rule string")
    return names.join(counts, "rule", "left").fillna(0)


def violations_cited_together(spark: SparkSession, data_dir: str, more_than: int = 100) -> DataFrame:
    """Sets of current violation codes that more than ``more_than`` inspections cite in full, with their lift."""
    cited = read_table(spark, data_dir, "webextract").groupBy(*INSPECTION).agg(
        F.count("score").alias("_scored"), F.collect_set("violcode").alias("cited")).filter("_scored > 0")
    current = current_violation_codes(spark, data_dir).agg(F.collect_set("violationcode").alias("current"))  # one row for all codes
    baskets = checkpointed(spark, cited.select(F.coalesce(F.array_intersect("cited", current.scalar()), F.array().cast("array<string>")).alias("items")))
    total = baskets.count()
    found = FPGrowth(minSupport=min(1.0, (more_than + 0.5) / max(total, 1))).fit(baskets).freqItemsets
    found = checkpointed(spark, found.filter(F.col("freq") > more_than).select(F.array_sort("items").alias("codes"), "freq"))
    single = found.filter(F.size("codes") == 1).select(F.col("codes")[0].alias("code"), (F.col("freq") / total).alias("share"))
    sets = found.filter(F.size("codes") > 1)
    return (sets.select("codes", "freq", F.explode("codes").alias("code")).join(single, "code")
            .groupBy("codes", "freq").agg(F.product("share").alias("by_chance"))
            .select("codes", F.size("codes").alias("size"), F.col("freq").alias("inspections"), (F.col("freq") / total / F.col("by_chance")).alias("lift")))
