"""Logistic limits on made-up matches where some outcomes are separated."""

import numpy as np
import pytest
from fieldwork.plans import passes


def newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        mu = 1 / (1 + np.exp(-x @ beta))
        h = (x.T * (mu * (1 - mu))) @ x
        beta += np.linalg.solve(h, x.T @ (y - mu))
    return beta, np.sqrt(np.diag(np.linalg.inv(h)))


def made_up(teams, n=160, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(float(rng.normal()), teams[i % len(teams)]) for i in range(n)]
    return [(x, t, int(rng.random() < 1 / (1 + np.exp(-0.3 - x)))) for x, t in rows]


def test_win_model_terms(spark, sf001):
    results = {}
    for r in passes.match_win_labels(spark, sf001).collect():
        results.setdefault(r.teamid, set()).add(r.win)
    one_sided = {f"teamid{t}" for t, wins in results.items() if len(wins) == 1}
    got = {r.term: r for r in passes.win_model_coefficients(spark, sf001).collect()}
    bounds = {r.term: r for r in passes.win_confidence_intervals(spark, sf001).collect()}
    ratios = {r.term: r.exp_estimate for r in passes.win_odds_ratios(spark, sf001).collect()}
    assert one_sided and any(r.estimate is not None for r in got.values())
    for term, r in got.items():
        assert (ratios[term] is None) == (r.estimate is None)
        if term in one_sided:
            assert r.estimate is None and r.std_error is None
        if r.estimate is not None:
            assert bounds[term].lower < r.estimate < bounds[term].upper
            assert ratios[term] == pytest.approx(np.exp(r.estimate))
