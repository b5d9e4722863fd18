"""Restaurant histories against reference SQL, and forecasts against NumPy."""

import datetime as dt

import numpy as np
import pytest

from fieldwork.plans import histories as q
from fieldwork.plans import histories_sql as sql
from fieldwork.plans.inspections import restaurant_latest_inspection
from tests.compare import assert_same, duck

CASES = [(q.restaurant_grade_history, sql.RESTAURANT_GRADE_HISTORY_SQL),
         (q.violation_recurrence_report, sql.VIOLATION_RECURRENCE_REPORT_SQL),
         (q.inspection_known_history, sql.INSPECTION_KNOWN_HISTORY_SQL)]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), reference)


def test_two_grades_on_one_date(spark, tmp_path, sf0001):
    # Made-up entries of one restaurant: two grades on one day, one of them on two rows.
    first = spark.read.parquet(f"{sf0001}/webextract.parquet").first().asDict()
    day = lambda n: dt.datetime(2015, 1, n)
    rows = [first | {"camis": 1, "inspdate": day(d), "score": 5.0, "gradedate": day(g), "currentgrade": grade, "violcode": code}
            for d, g, grade, code in [(1, 2, "B", "a"), (1, 2, "B", "b"), (1, 2, "A", "a"), (3, 4, "B", "a"), (5, 1, None, "a")]]
    schema = spark.read.parquet(f"{sf0001}/webextract.parquet").schema
    spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/webextract.parquet")
    got = [tuple(r) for r in q.restaurant_grade_history(spark, str(tmp_path)).orderBy("position").collect()]
    assert got == [(1, 1, day(2), "A", None, None), (1, 2, day(2), "B", "A", True), (1, 3, day(4), "B", "B", False)]


@pytest.fixture(scope="module")
def history(spark, sf001):
    rows = duck(sf001).execute(sql.INSPECTION_KNOWN_HISTORY_SQL).fetchdf()
    return rows[rows.known > 0]


def fitted(train, test):
    z = lambda r: np.column_stack([np.ones(len(r)), r[q.KNOWN].to_numpy(float)])
    return z(test) @ np.linalg.lstsq(z(train), train.score.to_numpy(), rcond=None)[0]


def test_backtest_learns_only_from_earlier_years(spark, sf001, history):
    got = {r.year: r for r in q.next_score_backtest(spark, sf001).collect()}
    assert set(got) == set(history.inspdate.dt.year)
    for year, r in got.items():
        start = dt.datetime(year, 1, 1)
        train, test = history[(history.inspdate < start) & (history.recorded < start)], history[history.inspdate.dt.year == year]
        assert (r.training, r.inspections) == (len(train), len(test))
        assert r.last_score_rmse == pytest.approx(np.sqrt(((test.score - test.last_score) ** 2).mean()))
        if len(train) > 10:
            assert r.rmse == pytest.approx(np.sqrt(((test.score - fitted(train, test)) ** 2).mean()), rel=1e-8)
        elif len(train) == 0:
            assert r.rmse is None


def test_priority_list(spark, sf001, history):
    got = q.inspection_priority_list(spark, sf001).collect()
    latest = {r.camis: r.score for r in restaurant_latest_inspection(spark, sf001).collect()}
    assert {r.camis: r.last_score for r in got} == pytest.approx(latest)
    assert [(-r.expected_score, r.camis) for r in got] == sorted((-r.expected_score, r.camis) for r in got)
    now = duck(sf001).execute("""
        WITH i AS (SELECT camis, inspdate, avg(score) AS score FROM (SELECT DISTINCT * FROM webextract WHERE score IS NOT NULL) GROUP BY ALL)
        SELECT camis, count(*) AS known, arg_max(score, inspdate) AS last_score, avg(score) AS mean_score,
               date_diff('day', max(inspdate), (SELECT max(inspdate) FROM webextract)) + 1 AS days_since FROM i GROUP BY camis""").fetchdf()
    want = dict(zip(now.camis, fitted(history, now)))
    assert {r.camis: r.expected_score for r in got} == pytest.approx(want, rel=1e-8)
