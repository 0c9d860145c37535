"""Join jobs over managers, task assignments, ranks and grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import team
from worklens.operators.joins import join_on, key_equals
from worklens.session import use_utc
from worklens.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def join_on_condition(spark: SparkSession, tables_dir: str, condition=None) -> DataFrame:
    """Task assignments inner-joined to the summary on a caller's condition.

    The default condition matches an assignment's task id with the summary
    id. Every column of both sides is kept; clashing right-hand names get
    the suffix ``_right``.
    """
    assignments, summary = _read(spark, tables_dir, "employee_output", "workitem_summary")
    return join_on(assignments, summary, condition or key_equals("task_id", "id_right"))


def join_drop_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    managers, ranks = _read(spark, tables_dir, "manager", "manager_rank")
    return team.manager_ranks(managers, ranks)


def join_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    managers, ranks, grades = _read(spark, tables_dir, "manager", "manager_rank", "rank_grade")
    return team.manager_rank_grades(managers, ranks, grades)


def manager_join_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    managers, tasks, ranks, grades = _read(
        spark, tables_dir, "manager", "employee_output", "manager_rank", "rank_grade")
    return team.manager_task_chain(managers, tasks, ranks, grades)


def tasks_per_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks, ranks, grades = _read(spark, tables_dir, "employee_output", "manager_rank", "rank_grade")
    return team.tasks_per_rank(tasks, ranks, grades)


# DuckDB statements of the same joins, for tests.
JOIN_ON_CONDITION_SQL = """
SELECT e.id, e.task_id, e.assigned_at, s.id AS id_right, s.workitemid, s.projectid, s.stage, s.assignee
FROM employee_output e JOIN workitem_summary s ON e.task_id = s.id
"""

JOIN_DROP_KEY_SQL = """
SELECT m.id, m.manager_name, m."timestamp", r.rank FROM manager m JOIN manager_rank r ON m.id = r.id
"""

JOIN_THREE_WAY_SQL = """
SELECT m.id, m.manager_name, m."timestamp", r.rank, g.rank AS rank_right, g.rank_name
FROM manager m JOIN manager_rank r ON m.id = r.id JOIN rank_grade g ON m.id = g.rank
"""

MANAGER_JOIN_CHAIN_SQL = """
SELECT m.id, m.manager_name, m."timestamp", e.task_id, e.assigned_at, r.rank, g.rank_name
FROM manager m JOIN employee_output e ON m.id = e.id JOIN manager_rank r ON m.id = r.id
JOIN rank_grade g ON r.rank = g.rank
"""

TASKS_PER_RANK_SQL = """
SELECT g.rank_name, count(*)::BIGINT AS task_count, count(DISTINCT e.id)::BIGINT AS manager_count
FROM employee_output e LEFT JOIN manager_rank r ON e.id = r.id LEFT JOIN rank_grade g ON r.rank = g.rank
GROUP BY g.rank_name
"""
