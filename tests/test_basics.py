"""Single-operator jobs against DuckDB statements of the same results."""

import pytest

from conftest import assert_same_rows, duckdb_rows
from worklens.plans import basics as B
from worklens.plans import exports as E
from worklens.plans import reports as R

CASES = [
    (B.total_items, B.TOTAL_ITEMS_SQL),
    (B.completed_items, B.COMPLETED_ITEMS_SQL),
    (B.items_by_stage, B.ITEMS_BY_STAGE_SQL),
    (B.items_by_assignee, B.ITEMS_BY_ASSIGNEE_SQL),
    (B.open_items_by_assignee, B.OPEN_ITEMS_BY_ASSIGNEE_SQL),
    (B.split_date_time, B.SPLIT_DATE_TIME_SQL),
    (B.filter_on_date, R.DAY_SLICE_SQL),
    (B.filter_date_range, B.FILTER_DATE_RANGE_SQL),
    (B.filter_rest_of_hour, B.FILTER_REST_OF_HOUR_SQL),
    (B.filter_rolling_hour, B.FILTER_ROLLING_HOUR_SQL),
    (B.filter_equals, B.FILTER_EQUALS_SQL),
    (B.filter_not_equals, B.FILTER_NOT_EQUALS_SQL),
    (B.project_columns, B.PROJECT_COLUMNS_SQL),
    (B.rest_of_hour_kpi, R.REST_OF_HOUR_KPI_SQL),
    (B.in_progress_sql, R.IN_PROGRESS_BY_CREATION_DUCKDB_SQL),
    (B.filter_audit, B.FILTER_AUDIT_SQL),
    (B.distinct_rows, B.DISTINCT_ROWS_SQL),
    (B.union_all, B.UNION_ALL_SQL),
    (B.merge_distinct, E.MERGE_DISTINCT_BATCH_SQL),
    (B.typed_ingest, E.TYPED_WORKITEM_LOAD_SQL),
    (B.sql_view, B.SQL_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_basic_job_matches_duckdb(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_basic_job_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def test_separate_kpis_equal_the_report(spark, tables_dir):
    report = {(r.metric, r.group_key): r.item_count for r in R.kpi_report(spark, tables_dir).collect()}
    assert report[("total_items", None)] == B.total_items(spark, tables_dir).first()[0]
    assert report[("completed_items", None)] == B.completed_items(spark, tables_dir).first()[0]
    for r in B.items_by_stage(spark, tables_dir).collect():
        assert report[("items_by_stage", r.stage)] == r.workitemsByStatus
    for r in B.open_items_by_assignee(spark, tables_dir).collect():
        assert report[("open_items_by_assignee", r.assignee)] == r.openWorkitemByAssignee


def test_projection_reads_only_its_columns(spark, tables_dir):
    import contextlib
    import io
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        B.project_columns(spark, tables_dir).explain()
    assert ("ReadSchema: struct<id:string,projectid:string,story_point:double,"
            "updateddate:timestamp,status:string>") in buffer.getvalue()
