"""Joins, contributor counts, quantiles, heavy projects and raw-data profiles."""

import bisect
import math

import pytest

from conftest import assert_same_rows, duckdb_rows
from worklens.plans import profiles as P
from worklens.plans import state as S
from worklens.plans import team as TM

CASES = [
    (TM.join_on_condition, TM.JOIN_ON_CONDITION_SQL),
    (TM.join_drop_key, TM.JOIN_DROP_KEY_SQL),
    (TM.join_three_way, TM.JOIN_THREE_WAY_SQL),
    (TM.manager_join_chain, TM.MANAGER_JOIN_CHAIN_SQL),
    (TM.tasks_per_rank, TM.TASKS_PER_RANK_SQL),
    (P.exact_distinct_contributors, P.EXACT_DISTINCT_CONTRIBUTORS_SQL),
    (P.frequent_projects, P.FREQUENT_PROJECTS_SQL),
    (P.due_date_validation, P.DUE_DATE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def test_join_column_names(spark, tables_dir):
    assert TM.join_on_condition(spark, tables_dir).columns == [
        "id", "task_id", "assigned_at", "id_right", "workitemid", "projectid", "stage", "assignee"]
    assert TM.join_drop_key(spark, tables_dir).columns == ["id", "manager_name", "timestamp", "rank"]
    assert TM.join_three_way(spark, tables_dir).columns == [
        "id", "manager_name", "timestamp", "rank", "rank_right", "rank_name"]
    assert TM.manager_join_chain(spark, tables_dir).columns == [
        "id", "manager_name", "timestamp", "task_id", "assigned_at", "rank", "rank_name"]


def test_join_keys_null_and_repeats(spark):
    from worklens.operators.joins import join_keys
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id int, r string")
    assert join_keys(left, right, "id").count() == 4


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_approx_contributors_within_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {r.projectid: r.contributors for r in P.exact_distinct_contributors(spark, tables).collect()}
    approx = {r.projectid: r.approx_contributors
              for r in P.approx_distinct_contributors(spark, tables).collect()}
    assert set(exact) == set(approx)
    for project, n in exact.items():
        if n <= 20:
            assert abs(approx[project] - n) <= 1
        else:
            assert abs(approx[project] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, tables_dir):
    values = {}
    for r in S.current_frame(spark, tables_dir).where("story_point IS NOT NULL") \
            .select("projectid", "story_point").collect():
        values.setdefault(r.projectid, []).append(r.story_point)
    rows = P.story_point_quantiles(spark, tables_dir).collect()
    assert {r.projectid for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.projectid])
        n = len(vs)
        assert r.value_count == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i + 1 for i, v in enumerate(vs) if i + 1 >= q * n)
            assert got in vs
            lo, hi = bisect.bisect_left(vs, got) + 1, bisect.bisect_right(vs, got)
            assert lo - tol <= exact_rank <= hi + tol


def test_frequent_projects_bounds(spark, tables_dir):
    rows = S.workitems(spark, tables_dir).groupBy("projectid").count().collect()
    total = sum(r["count"] for r in rows)
    share = {r.projectid: r["count"] / total for r in rows}
    got = {r.projectid: r.row_share for r in P.frequent_projects(spark, tables_dir).collect()}
    assert {p for p, s in share.items() if s >= 0.02} <= set(got)
    for p, s in got.items():
        assert share[p] >= 0.02 - 0.005
        assert abs(s - share[p]) <= 0.005 and s <= share[p] + 0.005


def test_raw_profile_counts(spark, tables_dir):
    rows = {r.column_name: r for r in P.raw_field_profile(spark, tables_dir).collect()}
    assert len(rows) == 17 and "loaded_from" not in rows
    n = duckdb_rows(tables_dir, "SELECT count(*) FROM workitem_raw")[0][0]
    nulls = duckdb_rows(tables_dir, "SELECT count(*) - count(tenantid) FROM workitem_raw")[0][0]
    assert all(r.row_count == n for r in rows.values())
    assert rows["tenantid"].null_count == nulls
    assert rows["name"].invalid_count == 0
    bad_points = duckdb_rows(tables_dir, """
        SELECT count(*) FROM workitem_raw WHERE story_point IS NOT NULL AND trim(story_point) <> ''
        AND NOT regexp_full_match(trim(story_point), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')""")[0][0]
    assert rows["story_point"].invalid_count == bad_points
    bad_days = duckdb_rows(tables_dir, """
        SELECT count(*) FROM workitem_raw WHERE due_day IS NOT NULL AND trim(due_day) <> ''
        AND NOT coalesce(regexp_full_match(due_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(due_day, '%Y-%m-%d') IS NOT NULL, false)""")[0][0]
    assert rows["due_day"].invalid_count == bad_days
