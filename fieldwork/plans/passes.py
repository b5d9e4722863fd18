"""Pass networks: one weighted directed graph per match and team, its
measures, match outcomes and models of winning.

A graph is ``(matchid, teamid)`` with ``teamid`` the team in possession.
Rows equal in ``(matchid, eventnum)`` are copies of one pass; passes with a
missing passer or receiver are dropped. Every measure is computed for all
graphs in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.distributions import chi2_upper, normal_two_sided, t_p_value
from fieldwork.operators import graph
from fieldwork.operators.linear import (
    aliased,
    design,
    expand,
    fit_glm,
    fit_ols,
    safe_exp,
    safe_float,
    table,
    without,
)
from fieldwork.operators.ordinal import seeded_split
from fieldwork.operators.paired import paired_strengths
from fieldwork.operators.profile import profile_intervals
from fieldwork.operators.separation import finite_estimates
from fieldwork.session import checkpointed, input_tag, work_path
from fieldwork.sources.tables import read_table

GRAPH = ["matchid", "teamid"]
RESULT = ["hometeam", "awayteam", "homescore", "awayscore"]
NETWORK = ["incentr", "outcentr", "totcentr", "totaldegree", "reciprocity"]


def kept_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pass (copies removed), with the possessing team as teamid."""
    return (
        read_table(spark, data_dir, "passes")
        .dropDuplicates(["matchid", "eventnum"])
        .withColumnRenamed("id_t_br", "teamid")
    )


def edges(spark: SparkSession, data_dir: str, vertices: str = "all") -> DataFrame:
    """Edges of every graph. ``vertices='all'`` keeps every player who passes
    or receives; ``'senders'`` keeps only players who pass, dropping passes
    to players who only receive."""
    if vertices not in ("all", "senders"):
        raise ValueError("vertices must be 'all' or 'senders'")
    e = graph.edge_list(kept_passes(spark, data_dir), GRAPH, "id_p_adv", "id_p_pen")
    return graph.restrict_to_senders(e, GRAPH) if vertices == "senders" else e


def _strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.node_strength(edges(spark, data_dir), GRAPH)


# ------------------------------------------------------------------ graphs


def pass_edge_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted edge list per graph, written partitioned by match and team.

    Dynamic partition overwrite replaces exactly the graphs being written, so
    a rerun overwrites those graphs' partitions and leaves the others alone.
    The tasks put their files into place side by side, in a staging folder that
    only a finished run moves to the table. The rows written are returned, so
    the many small files need not be listed and read again.
    The default folder is specific to the input folder.
    """
    out = out_dir or work_path(spark, "passes", f"edge_lists-{input_tag(data_dir)}")
    current = checkpointed(spark, edges(spark, data_dir))
    (
        current.repartition(*GRAPH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy(*GRAPH)
        .parquet(out)
    )
    return current.select(*GRAPH, "passer", "receiver", "weight")


def pass_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense weight matrix of each graph as rows, zeros included."""
    e = edges(spark, data_dir)
    return graph.adjacency(e, graph.node_strength(e, GRAPH), GRAPH)


def match_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each graph with their passes made and received."""
    return _strength(spark, data_dir).select(
        *GRAPH, "player",
        F.col("out_strength").alias("passes_made"),
        F.col("in_strength").alias("passes_received"),
    )


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted in-, out- and total degree per player, with share of the max."""
    return graph.share_of_max(_strength(spark, data_dir), GRAPH).select(
        *GRAPH, "player", "in_strength", "out_strength", "total_strength", "share_of_max"
    )


def player_pass_importance(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """How central each player is to a team's passing in each match; passes
    from central players count for more."""
    return graph.importance(edges(spark, data_dir), GRAPH, damping)


def pass_sequence_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often three passes in a row take each path between players, per match and team.

    Letters name the players by first appearance, so ``ABAC`` is a pass, its
    return, and a pass to a third player.
    """
    played = F.struct("teamid", "period", F.col("id_p_adv").alias("a"), F.col("id_p_pen").alias("b"))
    in_order = Window.partitionBy("matchid").orderBy("eventnum")
    rows = kept_passes(spark, data_dir).select(
        "matchid", played.alias("x"), F.lead(played, 1).over(in_order).alias("y"), F.lead(played, 2).over(in_order).alias("z"))
    linked = lambda p, q: f"{p}.teamid = {q}.teamid and {p}.period = {q}.period and {p}.b = {q}.a"
    sequences = rows.filter(f"x.a <> x.b and y.a <> y.b and z.a <> z.b and {linked('x', 'y')} and {linked('y', 'z')}")
    motif = F.expr("""concat(if(y.b = x.a, 'ABA', 'ABC'),
                             case when z.b = x.a then 'A' when z.b = x.b then 'B' when y.b = x.a then 'C' else 'D' end)""")
    return sequences.groupBy("matchid", "x.teamid", motif.alias("motif")).agg(F.count(F.lit(1)).alias("n"))


def team_strength_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.strength_summary(_strength(spark, data_dir), GRAPH)


def team_centralization(spark: SparkSession, data_dir: str, nodes: str = "active") -> DataFrame:
    return graph.centralization(_strength(spark, data_dir), GRAPH, nodes).select(
        *GRAPH, "totcentr", "incentr", "outcentr"
    )


def team_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reciprocity(edges(spark, data_dir), GRAPH)


# ----------------------------------------------------------------- results


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "passes")
        .groupBy("matchid", *RESULT)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("matchid")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_rows").cast("bigint").alias("rows"),
            F.min(F.struct(*RESULT)).alias("result"),
        )
    )


def match_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose rows disagree on teams or final score."""
    return _versions(spark, data_dir).filter(F.col("versions") > 1).select("matchid", "versions", "rows")


def win_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win label per team of every match without conflicting results (lazy)."""
    versions = _versions(spark, data_dir)
    away_won = F.col("result.awayscore") > F.col("result.homescore")
    sides = F.array(
        F.struct(F.col("result.hometeam").alias("teamid"), F.lit(True).alias("is_home"),
                 F.when(away_won, 0).otherwise(1).alias("win")),
        F.struct(F.col("result.awayteam").alias("teamid"), F.lit(False).alias("is_home"),
                 F.when(away_won, 1).otherwise(0).alias("win")),
    )
    same_team = F.col("result.hometeam") == F.col("result.awayteam")
    one_side = F.array(
        F.struct(F.col("result.hometeam").alias("teamid"), F.lit(True).alias("is_home"),
                 F.lit(1).alias("win"))
    )
    return (
        versions.filter(F.col("versions") == 1)
        .select("matchid", F.explode(F.when(same_team, one_side).otherwise(sides)).alias("s"))
        .select("matchid", "s.teamid", "s.is_home", F.col("s.win").cast("int").alias("win"))
    )


def match_win_labels(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Win label per team and match; a draw is a home win. Matches with
    conflicting results are written to a quarantine table instead."""
    out = quarantine_dir or work_path(spark, "passes", f"conflicting_matches-{input_tag(data_dir)}")
    (
        _versions(spark, data_dir).filter(F.col("versions") > 1)
        .select("matchid", "versions", "rows", F.lit("conflicting results").alias("reason"))
        .write.mode("overwrite")
        .parquet(out)
    )
    return win_labels(spark, data_dir)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of every team from who beat whom, with one home factor for all.

    Matches of a team against itself say nothing about strength and are left out.
    """
    side = lambda home, value: F.max(F.when(F.col("is_home") == home, F.col(value)))
    results = (
        win_labels(spark, data_dir).groupBy("matchid")
        .agg(side(True, "teamid").alias("home"), side(False, "teamid").alias("away"), side(True, "win").alias("home_won"))
        .filter(F.col("away").isNotNull())
    )
    strengths, home_factor = paired_strengths(results, "home", "away", "home_won")
    played = results.select(F.explode(F.array(
        F.struct(F.col("home").alias("teamid"), F.col("home_won").alias("win")),
        F.struct(F.col("away").alias("teamid"), (1 - F.col("home_won")).alias("win")),
    )).alias("s")).groupBy("s.teamid").agg(F.count(F.lit(1)).alias("matches"), F.sum("s.win").cast("bigint").alias("wins"))
    return played.join(strengths.withColumnRenamed("side", "teamid"), "teamid").select(
        "teamid", "matches", "wins", "strength", F.lit(home_factor).alias("home_factor"))


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled graph: centralization, total degree,
    reciprocity and the win label (lazy; see :func:`team_network_features`)."""
    strength = _strength(spark, data_dir)
    cent = graph.centralization(strength, GRAPH, "active")
    summary = graph.strength_summary(strength, GRAPH).select(
        *GRAPH, F.col("strength_sum").alias("totaldegree")
    )
    recip = graph.reciprocity(edges(spark, data_dir), GRAPH)
    labels = win_labels(spark, data_dir).select(*GRAPH, "win")
    return (
        cent.join(summary, GRAPH)
        .join(recip, GRAPH)
        .join(labels, GRAPH)
        .select(*GRAPH, "incentr", "outcentr", "totcentr", "totaldegree", "reciprocity", "win")
    )


def team_network_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the modelling table; returns the written table."""
    out = out_dir or work_path(spark, "passes", f"team_features-{input_tag(data_dir)}")
    network_features(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _model_rows(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Feature rows complete in ``cols``, materialized once for the fits."""
    rows = network_features(spark, data_dir).dropna(subset=cols)
    return checkpointed(spark, rows)


def team_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team across its labelled matches: matches, win rate and the mean
    of each network measure (null measures are skipped by the means)."""
    return network_features(spark, data_dir).groupBy("teamid").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("win").alias("win_rate"),
        *[F.avg(c).alias(f"mean_{c}") for c in NETWORK],
    )


# ------------------------------------------------------------ split, logit


def win_stratified_split(
    spark: SparkSession, data_dir: str, seed: int = 42, p: float = 0.5
) -> DataFrame:
    """Exactly ceil(p * m) training rows within each outcome of m rows,
    drawn by a seeded hash of (matchid, teamid)."""
    feats = network_features(spark, data_dir)
    return seeded_split(feats, GRAPH, seed, p, group=["win"], flag="is_training").select(
        *GRAPH, "win", "is_training"
    )


def win_holdout_logit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Logit of win on incentr, outcentr, reciprocity fitted on the training
    half; confusion counts of its test predictions at the 0.5 cut."""
    cols = ["incentr", "outcentr", "reciprocity"]
    feats = network_features(spark, data_dir).dropna(subset=cols)
    split = checkpointed(
        spark, seeded_split(feats, GRAPH, seed, 0.5, group=["win"], flag="is_training")
    )
    train = design(split.filter("is_training"), cols, "win")
    drop = aliased(train)
    fit = fit_glm(train, "binomial", drop=drop)
    test = without(design(split.filter(~F.col("is_training")), cols, "win"), drop)
    scored = fit.model.transform(test.frame)
    pred = scored.select(
        F.when(F.col("prediction") > 0.5, 1).otherwise(0).alias("predicted"),
        F.col("label").cast("int").alias("actual"),
    )
    counts = pred.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    right = counts.agg(F.sum(F.when(F.col("predicted") == F.col("actual"), F.col("n")))).scalar()
    return counts.withColumn("accuracy", F.coalesce(right, F.lit(0)) / total)


# --------------------------------------------------------- full win models

FULL_TERMS = NETWORK


def _full_logit(spark: SparkSession, data_dir: str):
    rows = _model_rows(spark, data_dir, FULL_TERMS + ["teamid", "win"])
    d = design(rows, FULL_TERMS, "win", factor="teamid")
    drop = aliased(d)
    return rows, d, fit_glm(d, "binomial", drop=drop), drop


def _finite_logit(spark: SparkSession, data_dir: str) -> tuple[list[str], list, list]:
    """Terms, estimates and standard errors of the full logit, null where the
    data do not limit the estimate or the term is aliased."""
    _, d, fit, drop = _full_logit(spark, data_dir)
    kept = without(d, drop)
    start = dict(zip(fit.terms, fit.estimate))
    terms = ["intercept", *kept.terms]
    estimate, std_error = finite_estimates(kept, [start[t] for t in terms])
    return fit.terms, expand(fit.terms, terms, estimate), expand(fit.terms, terms, std_error)


def win_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the full logit of win on network measures and team.

    A team that only won or only lost has no finite coefficient and gets nulls.
    """
    rows = []
    for term, estimate, error in zip(*_finite_logit(spark, data_dir)):
        z = estimate / error if estimate is not None and error else None
        rows.append((term, estimate, error, z, None if z is None else normal_two_sided(z)))
    return table(spark, rows, "term string, estimate double, std_error double, z_value double, p_value double")


def win_model_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit, _ = _full_logit(spark, data_dir)
    k = fit.rank
    row = (fit.n, fit.null_deviance, fit.deviance, fit.n - 1, fit.n - k, fit.deviance + 2 * k)
    return table(
        spark, [row],
        "n bigint, null_deviance double, residual_deviance double, df_null bigint, "
        "df_residual bigint, aic double",
    )


def win_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentiated coefficients of the full logit; null where the coefficient is."""
    terms, estimate, _ = _finite_logit(spark, data_dir)
    return table(spark, [(t, safe_exp(e)) for t, e in zip(terms, estimate)], "term string, exp_estimate double")


def win_confidence_intervals(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Profile-likelihood intervals for every coefficient of the full logit."""
    _, d, fit, drop = _full_logit(spark, data_dir)
    reduced = without(d, drop)
    kept = ["intercept", *reduced.terms]
    by_term = dict(zip(fit.terms, zip(fit.estimate, fit.std_error)))
    bounds = profile_intervals(
        spark, reduced.frame, [by_term[t][0] for t in kept], [by_term[t][1] for t in kept],
        fit.deviance, level,
    )
    found = dict(zip(kept, bounds))
    rows = [
        (t, safe_float(found.get(t, (None, None))[0]), safe_float(found.get(t, (None, None))[1]), "profile")
        for t in fit.terms
    ]
    return table(spark, rows, "term string, lower double, upper double, method string")


def win_deviance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential analysis of deviance: terms added in order, the team factor
    as one term, chi-square test on each drop in deviance."""
    rows_df = _model_rows(spark, data_dir, FULL_TERMS + ["teamid", "win"])
    order = [*FULL_TERMS, "teamid"]
    full_design = design(rows_df, FULL_TERMS, "win", factor="teamid")
    # Terms enter in design order, so a prefix model's aliased columns are
    # the full design's aliased columns among its own.
    full_drop = aliased(full_design)
    full = fit_glm(full_design, "binomial", drop=full_drop)
    out = [(1, "NULL", None, None, full.df_null, full.null_deviance, None)]
    prev_dev, prev_df = full.null_deviance, full.df_null
    for i, term in enumerate(order, start=1):
        numeric = [t for t in order[:i] if t != "teamid"]
        factor = "teamid" if "teamid" in order[:i] else None
        fit = full if i == len(order) else fit_glm(
            design(rows_df, numeric, "win", factor=factor), drop=[j for j in full_drop if j < len(numeric)]
        )
        df = prev_df - fit.df_residual
        drop = prev_dev - fit.deviance
        p = chi2_upper(drop, df) if df > 0 else None
        out.append((i + 1, term, df, drop, fit.df_residual, fit.deviance, safe_float(p)))
        prev_dev, prev_df = fit.deviance, fit.df_residual
    return table(
        spark, out,
        "position int, term string, df bigint, deviance double, resid_df bigint, "
        "resid_dev double, p_value double",
    )


def team_win_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear probability model of win on team alone (Gaussian GLM)."""
    labels = checkpointed(spark, win_labels(spark, data_dir))
    fit = fit_ols(design(labels, [], "win", factor="teamid"))
    rows = [
        (t, safe_float(e), safe_float(s), safe_float(tv), safe_float(p), safe_exp(e))
        for t, e, s, tv, p in zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value)
    ]
    return table(
        spark, rows,
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "exp_estimate double",
    )


def win_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of win on network measures and team, with R squared."""
    rows_df = _model_rows(spark, data_dir, FULL_TERMS + ["teamid", "win"])
    fit = fit_ols(design(rows_df, FULL_TERMS, "win", factor="teamid"))
    rows = [
        (t, safe_float(e), safe_float(s), safe_float(tv), safe_float(p), fit.r2, fit.adj_r2)
        for t, e, s, tv, p in zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value)
    ]
    return table(
        spark, rows,
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "r2 double, adj_r2 double",
    )


# ------------------------------------------------------------- correlation

CORRELATED = [*NETWORK, "win"]


def network_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and its t-test p-value for each pair of network
    measures and the win label, from one aggregation of covariances."""
    rows = network_features(spark, data_dir).dropna(subset=CORRELATED)
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CORRELATED:
        aggs.append(F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}"))
    for a, b in pairs:
        aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cov_{a}_{b}"))
    stats = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("row_var"),
                F.lit(b).alias("col_var"),
                F.try_divide(F.col(f"cov_{a}_{b}"), F.col(f"sd_{a}") * F.col(f"sd_{b}")).alias("cor"),
            )
            for a, b in pairs
        ]
    )
    long = stats.select("n", F.inline(entries))
    cor = F.least(F.greatest(F.col("cor"), F.lit(-1.0)), F.lit(1.0))
    t = cor * F.sqrt(F.try_divide(F.col("n") - 2, 1 - cor * cor))
    return long.select(
        "row_var", "col_var", "n", F.col("cor"),
        F.when(F.abs(cor) >= 1, F.lit(0.0)).otherwise(t_p_value(t, F.col("n") - 2)).alias("p_value"),
    )
