"""The published set of inspection reports against the single reports."""

import pytest

from fieldwork.plans import inspections, report_set


def _single(spark, data_dir):
    rows = [("null_entries", "inspections", None, inspections.unscored_keys(spark, data_dir).count())]
    rows += [("score_by_zipcode", str(r.zipcode), r.mean_score, r.restaurants) for r in inspections.zip_score_report(spark, data_dir).collect()]
    rows += [("score_by_borough", r.borough, r.mean_score, r.restaurants) for r in inspections.borough_score_report(spark, data_dir).collect()]
    rows += [("score_by_cuisine", str(r.cuisinecode), r.rate, r.violations) for r in inspections.cuisine_violation_rate(spark, data_dir).collect()]
    rows += [("violation_by_cuisine", f"{r.cuisinecode}/{r.violcode}", r.lift, r.pair_count)
             for r in inspections.cuisine_violation_lift(spark, data_dir).collect()]
    return {(a, b): (v, n) for a, b, v, n in rows}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_equal_their_single_runs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.report, r.item): (r.value, r.n) for r in report_set.inspection_report_set(spark, data_dir).collect()}
    want = _single(spark, data_dir)
    assert set(got) == set(want)
    for key, (value, n) in want.items():
        assert got[key][1] == n and got[key][0] == (None if value is None else pytest.approx(value))


def test_a_stopped_run_leaves_the_published_reports(spark, sf0001, odd, scratch, monkeypatch):
    first = sorted(map(tuple, report_set.inspection_report_set(spark, sf0001, scratch).collect()), key=str)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(inspections, "cuisine_violation_lift", stop)
    with pytest.raises(RuntimeError):
        report_set.inspection_report_set(spark, odd, scratch)
    assert sorted(map(tuple, report_set.published_reports(spark, scratch).collect()), key=str) == first


def test_reports_take_the_cleaned_extract_as_it_is(spark, sf0001, capsys):
    inspections.cleaned_extract(spark, inspections.CleanedDir(sf0001)).explain()
    assert "Exchange" not in capsys.readouterr().out
