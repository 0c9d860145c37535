"""Physical plans: pushed-down bounds, one scan per report, pruned columns, no Python UDFs."""

import contextlib
import io
import re

import pytest

from worklens.plans import profiles, reports, state, team


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_day_bounds_reach_the_scan(spark, tables_dir):
    text = plan_text(reports.day_slice_report(spark, tables_dir))
    assert "GreaterThanOrEqual(updateddate,2023-10-23" in text
    assert "LessThan(updateddate,2023-10-24" in text


def test_hour_bounds_reach_the_scan(spark, tables_dir):
    text = plan_text(reports.rolling_hour_kpi(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(updateddate), GreaterThanOrEqual(updateddate" in text


def test_kpi_report_scans_once(spark, tables_dir):
    text = plan_text(reports.kpi_report(spark, tables_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE)) == 1


def test_hourly_counts_read_only_needed_columns(spark, tables_dir):
    text = plan_text(reports.hourly_status_counts(spark, tables_dir))
    assert "ReadSchema: struct<story_point:double,updateddate:timestamp,status:string>" in text


@pytest.mark.parametrize("job", [
    reports.kpi_report, reports.daily_status_report, state.project_kpis,
    state.status_transition_counts, state.daily_open_points, team.manager_join_chain,
    profiles.raw_field_profile, profiles.story_point_quantiles])
def test_no_python_udfs(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("job", [
    reports.kpi_report, reports.kpi_report_by_project, reports.top_open_assignees,
    reports.daily_status_report, state.project_kpis, state.tenant_project_rollup,
    state.assignee_workload, state.unassigned_open_items, state.manager_open_tasks,
    state.orphan_parents, state.daily_open_points, state.weekly_done_throughput,
    state.assignee_throughput, team.join_on_condition, team.join_three_way,
    team.manager_join_chain, team.tasks_per_rank, profiles.exact_distinct_contributors,
    profiles.frequent_projects])
def test_no_cross_or_nested_loop_joins(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_share_of_projects_needs_no_window(spark, tables_dir):
    assert "Window" not in plan_text(profiles.frequent_projects(spark, tables_dir))
