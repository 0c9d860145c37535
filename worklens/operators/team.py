"""Managers, their teams' task assignments, ranks and open work.

Assignment tables are skewed (one manager may hold a large share of all
assignments), so every job here aggregates assignments per manager first
and only then joins the much smaller per-manager result with other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.joins import JoinStep, join_chain, join_keys
from worklens.operators.kpis import is_open


def manager_ranks(manager: DataFrame, manager_rank: DataFrame) -> DataFrame:
    """Managers inner-joined to their rank rows on id; the right-hand id is dropped."""
    return join_keys(manager, manager_rank, "id")


def manager_rank_grades(manager: DataFrame, manager_rank: DataFrame,
                        rank_grade: DataFrame) -> DataFrame:
    """:func:`manager_ranks` joined to rank grades on manager id = grade rank, both keys kept.

    The grade's ``rank`` clashes with the manager's ``rank`` and becomes ``rank_right``.
    Spark broadcasts the grade list if it is small.
    """
    left = manager_ranks(manager, manager_rank)
    grades = rank_grade.withColumnRenamed("rank", "rank_right")
    return left.join(grades, left["id"] == grades["rank_right"], "inner")


def manager_task_chain(manager: DataFrame, employee_output: DataFrame, manager_rank: DataFrame,
                       rank_grade: DataFrame) -> DataFrame:
    """manager -> tasks (id) -> ranks (id) -> grades (rank), each dropping its right key."""
    return join_chain(manager, [
        JoinStep(employee_output, "id"),
        JoinStep(manager_rank, "id"),
        JoinStep(rank_grade, "rank"),
    ])


def manager_open_tasks(manager: DataFrame, employee_output: DataFrame,
                       current: DataFrame) -> DataFrame:
    """Per manager: matched task assignments, how many are open, and their open points.

    Assignments are matched to the current state on task id, reduced to one
    row per manager id, and only then joined to the manager table.
    """
    tasks = employee_output.select("id", "task_id").where(F.col("task_id").isNotNull())
    cur = current.select(F.col("id").alias("_task"), "stage", "story_point")
    matched = tasks.join(cur, tasks["task_id"] == cur["_task"], "inner")
    opened = is_open(F.col("stage"))
    per_manager = matched.groupBy("id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.count_if(opened).alias("open_tasks"),
        F.sum(F.when(opened, F.col("story_point"))).alias("open_story_points"))
    return (per_manager.join(manager.select("id", "manager_name"), "id", "inner")
            .select("id", "manager_name", "task_count", "open_tasks", "open_story_points"))


def unassigned_open_items(current: DataFrame, employee_output: DataFrame) -> DataFrame:
    """Open current items that no (non-NULL) task assignment refers to."""
    # Distinct first (map-side): a task assigned many times is one build-side key.
    assigned = employee_output.select(F.col("task_id").alias("_task")).where(
        F.col("_task").isNotNull()).distinct()
    open_items = current.where(is_open(F.col("stage"))).select(
        "id", "projectid", "stage", "updateddate")
    return open_items.join(assigned, open_items["id"] == assigned["_task"], "left_anti")


def tasks_per_rank(employee_output: DataFrame, manager_rank: DataFrame,
                   rank_grade: DataFrame) -> DataFrame:
    """Assigned tasks and distinct managers per rank grade name.

    Each assignment pairs with every rank row of its manager (or none); the
    grade name is NULL without a rank row, with a NULL rank or an unknown
    rank. Assignments are counted per manager before the joins.
    """
    per_manager = employee_output.groupBy("id").agg(F.count(F.lit(1)).alias("_tasks"))
    ranked = per_manager.join(manager_rank.select("id", "rank"), "id", "left")
    graded = ranked.join(rank_grade.select("rank", "rank_name"), "rank", "left")
    return graded.groupBy("rank_name").agg(
        F.sum("_tasks").alias("task_count"),
        F.count_distinct("id").alias("manager_count"))
