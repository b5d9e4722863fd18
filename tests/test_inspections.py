import pytest

from fieldwork.operators.relational import dealt
from fieldwork.plans import inspections as q
from fieldwork.plans import inspections_sql as sql
from fieldwork.plans import passes, venues
from tests.compare import assert_same, duck

CASES = [
    (q.unscored_inspections, sql.UNSCORED_INSPECTIONS_SQL),
    (q.null_score_summary, sql.NULL_SCORE_SUMMARY_SQL),
    (q.restaurant_latest_inspection, sql.RESTAURANT_LATEST_INSPECTION_SQL),
    (q.zip_score_report, sql.ZIP_SCORE_REPORT_SQL),
    (q.borough_score_report, sql.BOROUGH_SCORE_REPORT_SQL),
    (q.zip_score_history, sql.ZIP_SCORE_HISTORY_SQL),
    (q.restaurant_score_bands, sql.RESTAURANT_SCORE_BANDS_SQL),
    (q.restaurant_activity_span, sql.RESTAURANT_ACTIVITY_SPAN_SQL),
    (q.duplicate_entry_report, sql.DUPLICATE_ENTRY_REPORT_SQL),
    (q.current_violation_codes, sql.CURRENT_VIOLATION_CODES_SQL),
    (q.cuisine_violation_rate, sql.CUISINE_VIOLATION_RATE_SQL),
    (q.cuisine_violation_lift, sql.CUISINE_VIOLATION_LIFT_SQL),
    (q.cuisine_conditional_frequency, sql.CUISINE_CONDITIONAL_FREQUENCY_SQL),
    (q.cuisine_score_report, sql.CUISINE_SCORE_REPORT_SQL),
    (q.cuisine_rate_with_floor_sensitivity, sql.CUISINE_RATE_WITH_FLOOR_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, reference):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), reference)


def test_results_of_one_input_survive_a_run_on_another(spark, sf0001, sf001):
    for job in (q.inspection_extract_ingest, venues.venue_ingest, passes.team_network_features):
        first = job(spark, sf0001)
        size = first.count()
        assert job(spark, sf001).count() > size
        assert len(first.collect()) == size


def test_only_rows_without_a_score_are_compared_to_find_unscored_inspections(spark, sf0001, capsys):
    q.unscored_inspections(spark, sf0001).explain()
    whole_rows = [line for line in capsys.readouterr().out.splitlines() if "Scan parquet" in line and "dba" in line]
    assert whole_rows and all("IsNull(score)" in line for line in whole_rows)


def test_large_tables_are_dealt_to_more_tasks(spark):
    rows = spark.range(100)
    assert dealt(rows, ["id"], 100, rows_per_task=5).rdd.getNumPartitions() == 20
    assert dealt(rows, ["id"], 100) is rows
