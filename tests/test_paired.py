"""Team strengths against a Newton fit in NumPy."""

import numpy as np
import pytest
from fieldwork.plans import passes


def newton(games):
    names = sorted({t for home, away, _ in games for t in (home, away)})
    n = len(names)
    x, y = [], []
    for home, away, won in games:
        row = np.zeros(n + 1)
        row[names.index(home)], row[names.index(away)], row[n] = 1, -1, 1
        x.append(row)
        y.append(won)
    x, y = np.array(x + [r for r in np.eye(n + 1) for _ in (0, 1)]), np.array(y + [0, 1] * (n + 1))
    b = np.zeros(n + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return dict(zip(names, np.exp(b))), np.exp(b[n])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ratings_of_all_matches(spark, request, which):
    data_dir = request.getfixturevalue(which)
    sides = {}
    for r in passes.win_labels(spark, data_dir).collect():
        sides.setdefault(r.matchid, {})[r.is_home] = (r.teamid, r.win)
    games = [(s[True][0], s[False][0], s[True][1]) for s in sides.values() if len(s) == 2]
    want, home = newton(games)
    got = passes.team_strength_ratings(spark, data_dir).collect()
    assert {r.teamid: r.strength for r in got} == pytest.approx(want, rel=1e-6)
    assert all(r.home_factor == pytest.approx(home, rel=1e-6) for r in got)
    assert sum(r.wins for r in got) == len(games) and sum(r.matches for r in got) == 2 * len(games)
