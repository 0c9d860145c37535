"""Current-state KPIs and version history against DuckDB statements."""

import pytest

from conftest import assert_same_rows, duckdb_rows
from worklens.plans import state as S

CASES = [
    (S.current_workitems, S.CURRENT_WORKITEMS_SQL),
    (S.project_kpis, S.PROJECT_KPIS_SQL),
    (S.effort_variance_by_type, S.EFFORT_VARIANCE_SQL),
    (S.customfield_key_counts, S.CUSTOMFIELD_KEY_COUNTS_SQL),
    (S.project_status_pivot, S.PROJECT_STATUS_PIVOT_SQL),
    (S.tenant_project_rollup, S.TENANT_PROJECT_ROLLUP_SQL),
    (S.stale_open_items, S.STALE_OPEN_ITEMS_SQL),
    (S.assignee_workload, S.ASSIGNEE_WORKLOAD_SQL),
    (S.unassigned_open_items, S.UNASSIGNED_OPEN_ITEMS_SQL),
    (S.manager_open_tasks, S.MANAGER_OPEN_TASKS_SQL),
    (S.duplicate_row_audit, S.DUPLICATE_ROW_AUDIT_SQL),
    (S.status_transition_counts, S.STATUS_TRANSITION_COUNTS_SQL),
    (S.cycle_time_per_item, S.CYCLE_TIME_SQL),
    (S.daily_open_points, S.DAILY_OPEN_POINTS_SQL),
    (S.orphan_parents, S.ORPHAN_PARENTS_SQL),
    (S.stage_dwell_hours, S.STAGE_DWELL_HOURS_SQL),
    (S.reopened_items, S.REOPENED_ITEMS_SQL),
    (S.weekly_done_throughput, S.WEEKLY_DONE_THROUGHPUT_SQL),
    (S.assignee_throughput, S.ASSIGNEE_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_state_job_matches_duckdb(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_state_job_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def test_current_state_laws(spark, tables_dir):
    from worklens.operators.versions import latest_per_id
    current = S.current_frame(spark, tables_dir)
    assert current.count() == current.select("id").distinct().count()
    assert current.count() == S.workitems(spark, tables_dir).select("id").distinct().count()
    again = latest_per_id(current)
    assert_same_rows(again.collect(), current.collect())


def test_project_kpi_law(spark, tables_dir):
    current = S.current_frame(spark, tables_dir)
    null_stage = {r.projectid: r["count"] for r in
                  current.where("stage IS NULL").groupBy("projectid").count().collect()}
    for r in S.project_kpis(spark, tables_dir).collect():
        assert r.done_count + r.open_count + null_stage.get(r.projectid, 0) == r.item_count


def test_pivot_columns_sum_to_items(spark, tables_dir):
    counts = {r.projectid: r["count"] for r in
              S.current_frame(spark, tables_dir).groupBy("projectid").count().collect()}
    for r in S.project_status_pivot(spark, tables_dir).collect():
        assert r.active + r.in_progress + r.done + r.blocked + r.cancelled + r.other == \
            counts[r.projectid]


def test_transition_total_law(spark, tables_dir):
    from worklens.functions.rows import distinct_rows
    versions = distinct_rows(S.workitems(spark, tables_dir).where("updateddate IS NOT NULL"))
    per_id = versions.groupBy("id").count().collect()
    expected = sum(r["count"] - 1 for r in per_id)
    got = sum(r.transition_count for r in S.status_transition_counts(spark, tables_dir).collect())
    assert got == expected


def test_jobs_can_read_a_stored_current_state(spark, tables_dir, tmp_path):
    import contextlib
    import io
    target = str(tmp_path / "current")
    S.current_workitems(spark, tables_dir, target)
    stored = S.project_kpis(spark, tables_dir, current_table=target)
    assert_same_rows(stored.collect(), S.project_kpis(spark, tables_dir).collect())
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        stored.explain()
    assert "ReadSchema: struct<projectid:string,story_point:double,hours:double," in buffer.getvalue()
