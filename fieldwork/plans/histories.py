"""What happens at a restaurant from one inspection to the next.

Grade changes, violations that come back, and a forecast of the next score from
what was known on the day. Rows are first reduced to one per inspection (or per
inspection and day of recording), so the windows over a restaurant's history
grow with its inspections, not with the rows that report them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators.relational import days_between, sum_parts
from fieldwork.plans.inspections import INSPECTION, current_violation_codes
from fieldwork.session import checkpointed
from fieldwork.sources.tables import read_table

KNOWN = ["last_score", "mean_score", "known", "days_since"]


def _per_scored_inspection(spark: SparkSession, data_dir: str, *found: Column) -> DataFrame:
    """One row per inspection that has a score on any of its rows."""
    rows = read_table(spark, data_dir, "webextract").groupBy(*INSPECTION).agg(F.count("score").alias("_scored"), *found)
    return rows.filter("_scored > 0").drop("_scored")


def restaurant_grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's dated grades in order, next to the grade before."""
    dated = F.when(F.col("currentgrade").isNotNull() & F.col("gradedate").isNotNull(), F.struct("gradedate", "currentgrade"))
    grades = _per_scored_inspection(spark, data_dir, F.collect_set(dated).alias("grades"))
    in_order = Window.partitionBy("camis").orderBy("gradedate", "currentgrade")
    return (
        grades.select("camis", F.inline("grades")).distinct()
        .withColumn("position", F.row_number().over(in_order))
        .withColumn("previous_grade", F.lag("currentgrade").over(in_order))
        .select("camis", "position", "gradedate", "currentgrade", "previous_grade",
                (F.col("currentgrade") != F.col("previous_grade")).alias("changed"))
    )


def violation_recurrence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current violation code, how often the next inspection cites it again.

    A restaurant's last inspection does not count, as what follows is unknown.
    """
    cited = _per_scored_inspection(spark, data_dir, F.collect_set("violcode").alias("codes"))
    following = F.lead("codes").over(Window.partitionBy("camis").orderBy("inspdate"))
    return (
        cited.withColumn("following", following).filter(F.col("following").isNotNull())
        .select(F.explode("codes").alias("violcode"), "following")
        .groupBy("violcode")
        .agg(F.count(F.lit(1)).alias("citations"),
             F.count_if(F.array_contains("following", F.col("violcode"))).alias("repeated"))
        .join(current_violation_codes(spark, data_dir), F.col("violcode") == F.col("violationcode"))
        .select("violcode", "violationdesc", "citations", "repeated", (F.col("repeated") / F.col("citations")).alias("recurrence_rate"))
    )


# --------------------------------------------------------------- forecasts


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per inspection and day of recording, each row of the extract counted once."""
    rows = read_table(spark, data_dir, "webextract").distinct().filter(F.col("score").isNotNull())
    return rows.groupBy(*INSPECTION, "recorddate").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))


def inspection_known_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored inspection, and what the extract already showed of the restaurant on that day.

    An inspection's mean score changes as its rows arrive. Each arrival is an
    event that corrects the running sum of the restaurant's mean scores, so one
    window over events and inspections in time order gives every past at once.
    """
    scored = checkpointed(spark, _scored_rows(spark, data_dir))
    arrived = F.greatest("recorddate", "inspdate")
    so_far = Window.partitionBy(*INSPECTION).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.sum("total").over(so_far) / F.sum("n").over(so_far)
    before = F.lag("mean").over(Window.partitionBy(*INSPECTION).orderBy("time"))
    arrivals = (
        scored.groupBy(*INSPECTION, arrived.alias("time")).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .withColumn("mean", mean).withColumn("before", before)
        .select("camis", "time", F.lit(1).alias("kind"), F.col("before").isNull().cast("int").alias("new"),
                (F.col("mean") - F.coalesce("before", F.lit(0.0))).alias("change"), F.struct("inspdate", "time", "mean").alias("state"))
    )
    inspections = scored.groupBy(*INSPECTION).agg(
        (F.sum("total") / F.sum("n")).alias("score"), F.max("recorddate").alias("recorded"))
    # At one moment inspections come first: what arrives on the day is not known yet.
    events = arrivals.unionByName(inspections.withColumnRenamed("inspdate", "time").withColumn("kind", F.lit(0)), allowMissingColumns=True)
    past = Window.partitionBy("camis").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    known = F.coalesce(F.sum("new").over(past), F.lit(0))
    return (
        events.withColumn("known", known).withColumn("sum", F.sum("change").over(past)).withColumn("latest", F.max("state").over(past))
        .filter("kind = 0")
        .select("camis", F.col("time").alias("inspdate"), "score", "recorded", "known", F.col("latest.mean").alias("last_score"),
                (F.col("sum") / F.nullif("known", F.lit(0))).alias("mean_score"), days_between("latest.inspdate", "time").alias("days_since"))
    )


def _moments(rows: DataFrame, group: str) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Means of the forecast's inputs, and per group Z'Z of [1, inputs - means, score]."""
    means = rows.agg(*[F.avg(c) for c in KNOWN]).first()
    centre = np.array([m or 0.0 for m in means])
    size = len(KNOWN) + 2

    def products(batch: pd.DataFrame) -> dict[int, np.ndarray]:
        z = np.column_stack([np.ones(len(batch)), batch[KNOWN].to_numpy("float64") - centre, batch["score"]])
        groups = batch[group].to_numpy()
        return {int(g): (z[groups == g].T @ z[groups == g]).ravel() for g in np.unique(groups)}

    sums = sum_parts(rows.select(*KNOWN, "score", group), size * size, products)
    return centre, {g: m.reshape(size, size) for g, m in sums.items()}


def _coefficients(centre: np.ndarray, moments: np.ndarray) -> np.ndarray | None:
    """Intercept and slopes of least squares, or null if the rows do not determine them all."""
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    if not scale.all() or np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] < 1e-10:
        return None
    slopes = np.linalg.solve(gram / np.outer(scale, scale), target / scale) / scale
    return np.array([slopes[0] - slopes[1:] @ centre, *slopes[1:]])


def _forecast(coefficients: np.ndarray | None) -> Column:
    if coefficients is None:
        return F.lit(None).cast("double")
    return sum((F.lit(float(b)) * F.col(c) for b, c in zip(coefficients[1:], KNOWN)), F.lit(float(coefficients[0])))


def inspection_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected score of every restaurant at an inspection the day after the extract ends, worst first.

    Least squares on the last and the mean score, the number of inspections and
    the days since the last one. By then the whole extract is known.
    """
    history = inspection_known_history(spark, data_dir).filter("known > 0").withColumn("group", F.lit(0))
    centre, moments = _moments(checkpointed(spark, history), "group")
    next_day = read_table(spark, data_dir, "webextract").agg(
        (F.date_trunc("day", F.max("inspdate")) + F.expr("interval 1 day")).cast("timestamp_ntz")).scalar()
    inspections = _scored_rows(spark, data_dir).groupBy(*INSPECTION).agg((F.sum("total") / F.sum("n")).alias("score"))
    now = inspections.groupBy("camis").agg(
        F.count(F.lit(1)).alias("known"), F.max_by("score", "inspdate").alias("last_score"), F.avg("score").alias("mean_score"),
        F.max("inspdate").alias("latest"),
    ).withColumn("days_since", days_between(F.col("latest"), next_day))
    expected = _forecast(_coefficients(centre, moments[0]) if moments else None)
    return now.select("camis", "known", "last_score", expected.alias("expected_score")).orderBy(F.desc("expected_score"), "camis")


def next_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the forecast for each year, learned only from what was recorded before it.

    One pass sums the rows by the year in which they became known; each year's
    model is solved from the sums of the years before.
    """
    history = inspection_known_history(spark, data_dir).filter("known > 0")
    history = checkpointed(spark, history.withColumn("year", F.year("inspdate")).withColumn(
        "usable", F.year(F.greatest("inspdate", "recorded"))))
    centre, moments = _moments(history, "usable")
    years = sorted(r.year for r in history.select("year").distinct().collect())
    trained = {y: sum((m for u, m in moments.items() if u < y), np.zeros((len(KNOWN) + 2,) * 2)) for y in years}
    expected, training = F.lit(None).cast("double"), F.lit(None).cast("long")
    for y in years:
        expected = F.when(F.col("year") == y, _forecast(_coefficients(centre, trained[y]))).otherwise(expected)
        training = F.when(F.col("year") == y, F.lit(int(trained[y][0, 0]))).otherwise(training)
    off = lambda c: F.sqrt(F.avg(F.pow(F.col("score") - c, 2)))
    return history.groupBy("year").agg(F.count(F.lit(1)).alias("inspections"), off(expected).alias("rmse"),
                                       off(F.col("last_score")).alias("last_score_rmse")).select(
        "year", training.alias("training"), "inspections", "rmse", "last_score_rmse")
