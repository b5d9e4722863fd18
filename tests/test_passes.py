import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import graph
from fieldwork.plans import passes as q
from fieldwork.plans import passes_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (q.pass_edge_lists, sql.PASS_EDGE_LISTS_SQL),
    (q.pass_adjacency, sql.PASS_ADJACENCY_SQL),
    (q.match_players, sql.MATCH_PLAYERS_SQL),
    (q.player_strength, sql.PLAYER_STRENGTH_SQL),
    (q.team_strength_summary, sql.TEAM_STRENGTH_SUMMARY_SQL),
    (q.team_centralization, sql.TEAM_CENTRALIZATION_SQL),
    (q.team_reciprocity, sql.TEAM_RECIPROCITY_SQL),
    (q.match_result_conflicts, sql.MATCH_RESULT_CONFLICTS_SQL),
    (q.match_win_labels, sql.MATCH_WIN_LABELS_SQL),
    (q.team_network_features, sql.TEAM_NETWORK_FEATURES_SQL),
    (q.team_network_summary, sql.TEAM_NETWORK_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), reference)


KEYS = ["g"]
# The small graph A>B 4, B>A 1, B>C 2, C>A 1, A>D 1 where D only receives.
GOLDEN = [("A", "B", 4), ("B", "A", 1), ("B", "C", 2), ("C", "A", 1), ("A", "D", 1)]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(
        [("g1", a, b, w) for a, b, w in GOLDEN], "g string, passer string, receiver string, weight bigint"
    )


def test_golden_strength(golden):
    s = {r.player: r for r in graph.node_strength(golden, KEYS).collect()}
    assert {p: s[p].total_strength for p in s} == {"A": 7, "B": 7, "C": 3, "D": 1}
    assert sum(r.in_strength for r in s.values()) == sum(r.out_strength for r in s.values())
    summary = graph.strength_summary(graph.node_strength(golden, KEYS), KEYS).first()
    assert (summary.players, summary.strength_sum, summary.strength_mean) == (4, 18, 4.5)


@pytest.mark.parametrize("nodes,out", [("active", 3 / 5), ("all", 11 / 15)])
def test_golden_centralization(golden, nodes, out):
    c = graph.centralization(graph.node_strength(golden, KEYS), KEYS, nodes).first()
    assert c.totcentr == pytest.approx(10 / 21)
    assert c.incentr == pytest.approx(7 / 12)
    assert c.outcentr == pytest.approx(out)


def test_golden_senders_only(golden):
    e = graph.restrict_to_senders(golden, KEYS)
    s = graph.node_strength(e, KEYS)
    assert graph.strength_summary(s, KEYS).first().strength_sum == 16
    c = graph.centralization(s, KEYS).first()
    assert (c.totcentr, c.incentr, c.outcentr) == pytest.approx((5 / 14, 1 / 2, 1 / 2))
    assert graph.reciprocity(e, KEYS).first().reciprocity == pytest.approx(1 / 4)


def test_golden_reciprocity(golden):
    assert graph.reciprocity(golden, KEYS).first().reciprocity == pytest.approx(2 / 9)


def test_self_loops_only_graph_has_null_reciprocity(spark):
    e = spark.createDataFrame([("g1", "A", "A", 3)], "g string, passer string, receiver string, weight bigint")
    assert graph.reciprocity(e, KEYS).first().reciprocity is None
    s = graph.node_strength(e, KEYS).first()
    assert (s.in_strength, s.out_strength, s.total_strength) == (3, 3, 6)
    c = graph.centralization(graph.node_strength(e, KEYS), KEYS).first()
    assert c.totcentr is None


def test_adjacency_is_vertices_squared(golden):
    adj = graph.adjacency(golden, graph.node_strength(golden, KEYS), KEYS)
    assert adj.count() == 16
    assert adj.filter(F.col("weight") > 0).count() == len(GOLDEN)


def test_draw_goes_to_home_team(spark, sf001):
    labels = q.match_win_labels(spark, sf001)
    per_match = labels.groupBy("matchid").agg(F.sum("win").alias("w"), F.count("*").alias("n"))
    assert per_match.filter("w <> 1").count() == 0


def test_stratified_split_law(spark, sf001):
    split = q.win_stratified_split(spark, sf001, seed=7)
    rows = split.groupBy("win").agg(
        F.count("*").alias("m"), F.sum(F.col("is_training").cast("int")).alias("t")
    ).collect()
    for r in rows:
        assert r.t == math.ceil(0.5 * r.m)
    again = q.win_stratified_split(spark, sf001, seed=7)
    assert sorted(split.collect()) == sorted(again.collect())


def test_correlation_pairs_match_numpy(spark, sf001):
    feats = q.network_features(spark, sf001).dropna().toPandas()
    got = {(r.row_var, r.col_var): r for r in q.network_correlation_pairs(spark, sf001).collect()}
    assert len(got) == 15
    cols = q.CORRELATED
    m = np.corrcoef(feats[cols].astype(float).to_numpy().T)
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            assert got[(a, cols[j])].cor == pytest.approx(m[i, j], abs=1e-9)
            assert 0.0 <= got[(a, cols[j])].p_value <= 1.0


def test_linear_model_matches_numpy(spark, sf001):
    feats = q.network_features(spark, sf001).dropna().toPandas()
    teams = sorted(feats.teamid.unique())
    x = np.column_stack(
        [np.ones(len(feats))] + [feats[c].astype(float) for c in q.NETWORK]
        + [(feats.teamid == t).astype(float) for t in teams[1:]]
    )
    beta, *_ = np.linalg.lstsq(x, feats.win.astype(float), rcond=None)
    names = ["intercept", *q.NETWORK, *[f"teamid{t}" for t in teams[1:]]]
    got = {r.term: r.estimate for r in q.win_linear_model(spark, sf001).collect()}
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_deviance_table_adds_up(spark, sf001):
    rows = q.win_deviance_table(spark, sf001).orderBy("position").collect()
    fit = q.win_model_fit_statistics(spark, sf001).first()
    assert rows[0].resid_dev == pytest.approx(fit.null_deviance)
    assert rows[-1].resid_dev == pytest.approx(fit.residual_deviance, rel=1e-6)
    assert sum(r.deviance for r in rows[1:]) == pytest.approx(fit.null_deviance - fit.residual_deviance, rel=1e-6)


def _numpy_profile_deviance(x, y, j, b, iters=100):
    """Least deviance with coefficient j held at b (plain Newton in NumPy)."""
    beta = np.zeros(x.shape[1])
    beta[j] = b
    free = [k for k in range(x.shape[1]) if k != j]
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        g = x.T @ (y - mu)
        h = (x.T * (mu * (1 - mu))) @ x
        beta[free] += np.linalg.solve(h[np.ix_(free, free)], g[free])
    mu = 1 / (1 + np.exp(-(x @ beta)))
    return -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))


def test_win_confidence_intervals_rows(spark, sf001):
    rows = {r.term: r for r in q.win_confidence_intervals(spark, sf001).collect()}
    assert set(rows) == {r.term for r in q.win_model_coefficients(spark, sf001).collect()}
    assert {r.method for r in rows.values()} == {"profile"}
    # The network measures vary within teams, so both of their bounds exist.
    for term in q.FULL_TERMS:
        assert rows[term].lower < rows[term].upper
    assert abs(rows["incentr"].lower - 12.96) < 0.01 and abs(rows["incentr"].upper - 59.67) < 0.01


def test_edge_lists_hold_only_current_graphs(spark, sf001, tmp_path):
    passes = spark.read.parquet(f"{sf001}/passes.parquet")
    first, second = [r.matchid for r in passes.select("matchid").distinct().orderBy("matchid").limit(2).collect()]
    out = str(tmp_path / "edges")
    for name, matches in (("both", [first, second]), ("one", [second])):
        folder = str(tmp_path / name)
        passes.where(F.col("matchid").isin(matches)).write.parquet(f"{folder}/passes.parquet")
        found = q.pass_edge_lists(spark, folder, out_dir=out)
        assert {r.matchid for r in found.select("matchid").distinct().collect()} == set(matches)


def test_golden_importance(spark):
    from fieldwork.operators.graph import importance

    rows = [("m", "A", "B", 4), ("m", "B", "A", 1), ("m", "B", "C", 2), ("m", "C", "A", 1), ("m", "A", "D", 1), ("one", "X", "X", 3)]
    edges = spark.createDataFrame(rows, "match string, passer string, receiver string, weight long")
    for scale in (1, 7):
        got = importance(edges.withColumn("weight", F.col("weight") * scale), ["match"]).collect()
        assert {(r.match, r.player): round(r.importance, 6) for r in got} == {
            ("m", "A"): 0.346051, ("m", "B"): 0.298808, ("m", "C"): 0.232818, ("m", "D"): 0.122322, ("one", "X"): 1.0}


def test_importance_solves_its_equations(spark, sf0001):
    edges = q.edges(spark, sf0001).toPandas()
    got = q.player_pass_importance(spark, sf0001).toPandas()
    assert set(zip(got.matchid, got.teamid, got.player)) == {
        (r.matchid, r.teamid, r.player) for r in q.match_players(spark, sf0001).collect()}
    for key, g in got.groupby(["matchid", "teamid"]):
        e = edges[(edges.matchid == key[0]) & (edges.teamid == key[1])]
        players = list(g.player)
        w = np.zeros((len(players),) * 2)
        for a, b, n in zip(e.passer, e.receiver, e.weight):
            w[players.index(a), players.index(b)] = n
        walk = np.where(w.sum(axis=1, keepdims=True) > 0, w / np.maximum(w.sum(axis=1, keepdims=True), 1), 1 / len(players))
        want = np.linalg.solve(np.eye(len(players)) - 0.85 * walk.T, np.full(len(players), 0.15 / len(players)))
        np.testing.assert_allclose(g.importance, want, atol=1e-10)


def test_edge_lists_are_saved_per_graph_and_not_read_again(spark, sf0001, tmp_path):
    out = str(tmp_path / "edges")
    found = q.pass_edge_lists(spark, sf0001, out_dir=out)
    assert not any(f.startswith(f"file://{out}") for f in found.inputFiles())
    saved = spark.read.schema(found.schema).parquet(out).select(found.columns)
    assert saved.exceptAll(found).isEmpty() and found.exceptAll(saved).isEmpty()
