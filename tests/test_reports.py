"""Summary and time-slice reports against DuckDB statements of the same results."""

import pytest

from conftest import assert_same_rows, duckdb_rows
from worklens.plans import reports as R

CASES = [
    (R.kpi_report, R.KPI_REPORT_SQL),
    (R.kpi_report_by_project, R.KPI_REPORT_BY_PROJECT_SQL),
    (R.items_by_assignee_stage, R.ITEMS_BY_ASSIGNEE_STAGE_SQL),
    (R.top_open_assignees, R.TOP_OPEN_ASSIGNEES_SQL),
    (R.day_slice_report, R.DAY_SLICE_SQL),
    (R.daily_status_report, R.DAILY_STATUS_SQL),
    (R.in_progress_points_report, R.IN_PROGRESS_POINTS_SQL),
    (R.rolling_hour_kpi, R.ROLLING_HOUR_KPI_SQL),
    (R.filter_recent, R.FILTER_RECENT_SQL),
    (R.manager_day_slice, R.MANAGER_DAY_SLICE_SQL),
    (R.hourly_status_counts, R.HOURLY_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def test_rest_of_hour_matches_duckdb(spark, tables_dir):
    got = R.rest_of_hour_kpi(R._workitems(spark, tables_dir)).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, R.REST_OF_HOUR_KPI_SQL))


def test_sql_count_matches_duckdb(spark, tables_dir):
    got = R.in_progress_by_creation(spark, R._workitems(spark, tables_dir)).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, R.IN_PROGRESS_BY_CREATION_DUCKDB_SQL))


def test_report_laws(spark, tables_dir):
    rows = R.kpi_report(spark, tables_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.metric, []).append(r)
    total = by["total_items"][0].item_count
    assert sum(r.item_count for r in by["items_by_stage"]) == total
    assert sum(r.item_count for r in by["items_by_assignee"]) == total
    null_stage = next((r.item_count for r in by["items_by_stage"] if r.group_key is None), 0)
    opened = sum(r.item_count for r in by["open_items_by_assignee"])
    assert by["completed_items"][0].item_count + opened + null_stage == total


def test_by_project_sums_to_report(spark, tables_dir):
    whole = {(r.metric, r.group_key): r.item_count for r in R.kpi_report(spark, tables_dir).collect()}
    summed = {}
    for r in R.kpi_report_by_project(spark, tables_dir).collect():
        summed[(r.metric, r.group_key)] = summed.get((r.metric, r.group_key), 0) + r.item_count
    assert summed == whole


def test_day_slice_equals_one_day_range(spark, tables_dir):
    day = R.day_slice_report(spark, tables_dir, day="2023-10-23")
    counts = {}
    for r in day.collect():
        counts[(r.status, r.date_column)] = counts.get((r.status, r.date_column), 0) + 1
    ranged = R.daily_status_report(spark, tables_dir, start="2023-10-23", end="2023-10-23")
    assert counts == {(r.status, r.date_column): r["count"] for r in ranged.collect()}


@pytest.mark.parametrize("bad", ["2023-9-4", "23-09-14", "2023-09-14junk", "2023-02-30",
                                 "2023/09/14", ""])
def test_invalid_days_are_refused_before_reading(spark, bad):
    with pytest.raises(ValueError):
        R.day_slice_report(spark, "/nonexistent-folder", day=bad)
    with pytest.raises(ValueError):
        R.daily_status_report(spark, "/nonexistent-folder", start=bad, end="2023-10-23")
    with pytest.raises(ValueError):
        R.in_progress_points_report(spark, "/nonexistent-folder", start="2023-10-23", end=bad)
    with pytest.raises(ValueError):
        R.manager_day_slice(spark, "/nonexistent-folder", day=bad)


def test_start_after_end_gives_no_rows(spark, tables_dir):
    assert R.daily_status_report(spark, tables_dir, start="2023-10-23", end="2023-09-14").count() == 0


def test_filter_counts_are_reported(spark, tables_dir):
    df = R._workitems(spark, tables_dir)
    from worklens.functions import timeslices as ts
    lo, hi = ts.day_bounds("2023-10-23")
    original, kept = R.report_filter_counts(df, ts.half_open(df, "updateddate", lo, hi), "t")
    assert original == df.count()
    assert kept == R.day_slice_report(spark, tables_dir).count()
