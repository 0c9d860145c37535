"""Count and sum KPIs over the work-item summary and over time slices.

Conventions shared by every KPI: NULL group keys form their own group, text
is compared exactly (``'done'`` and ``'Done '`` are not ``'Done'``), repeated
rows count each time, and ``sum`` skips NULLs (NULL when every input is NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.sources.schema import STAGE_DONE, STATUS_IN_PROGRESS

def is_done(stage: Column) -> Column:
    """Stage exactly 'Done'. NULL stays NULL, so NULL rows are neither done nor open."""
    return stage == F.lit(STAGE_DONE)


def is_open(stage: Column) -> Column:
    """Stage present and not exactly 'Done'."""
    return F.coalesce(stage.isNotNull() & (stage != F.lit(STAGE_DONE)), F.lit(False))


def _kpi_contributions(stage: Column, assignee: Column) -> Column:
    """Per input row, its contribution to each of the five report metrics."""
    null_key = F.lit(None).cast(T.StringType())
    one = F.lit(1).cast(T.LongType())

    def flag(condition: Column) -> Column:
        return F.when(condition, one).otherwise(F.lit(0).cast(T.LongType()))

    return F.array(
        F.struct(F.lit("total_items").alias("metric"), null_key.alias("group_key"), one.alias("n")),
        F.struct(F.lit("completed_items").alias("metric"), null_key.alias("group_key"),
                 flag(F.coalesce(is_done(stage), F.lit(False))).alias("n")),
        F.struct(F.lit("items_by_stage").alias("metric"), stage.alias("group_key"), one.alias("n")),
        F.struct(F.lit("items_by_assignee").alias("metric"), assignee.alias("group_key"),
                 one.alias("n")),
        F.struct(F.lit("open_items_by_assignee").alias("metric"), assignee.alias("group_key"),
                 flag(is_open(stage)).alias("n")),
    )


def kpi_contribution_rows(summary: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per (input row, metric) that can contribute to the report.

    Rows of ``open_items_by_assignee`` are only emitted for open items, so an
    assignee with nothing open gets no row.
    """
    by = by or []
    rows = summary.select(*by, F.inline(_kpi_contributions(F.col("stage"), F.col("assignee"))))
    return rows.where((F.col("metric") != F.lit("open_items_by_assignee")) | (F.col("n") > 0))


def kpi_report(summary: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The five summary KPIs as one table ``[by...,] metric, group_key, item_count``.

    One scan and one shuffle: every row is expanded into its five metric
    contributions and a single hash aggregate (partial map-side, then final)
    sums them. Without ``by``, the two scalar metrics are present even on
    empty input, with count 0.
    """
    by = by or []
    contributions = kpi_contribution_rows(summary, by)
    if not by:
        zero = summary.sparkSession.createDataFrame(
            [("total_items", None, 0), ("completed_items", None, 0)],
            "metric string, group_key string, n bigint")
        contributions = contributions.unionByName(zero)
    return (contributions.groupBy(*by, "metric", "group_key")
            .agg(F.sum("n").alias("item_count")))


def total_items(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count(F.lit(1)).alias("total_items"))


def completed_items(summary: DataFrame) -> DataFrame:
    return summary.where(is_done(F.col("stage"))).agg(F.count(F.lit(1)).alias("completed_items"))


def items_by_stage(summary: DataFrame) -> DataFrame:
    return summary.groupBy("stage").agg(F.count(F.lit(1)).alias("workitemsByStatus"))


def items_by_assignee(summary: DataFrame) -> DataFrame:
    return summary.groupBy("assignee").agg(F.count(F.lit(1)).alias("totalWorkitemByAssignee"))


def open_items_by_assignee(summary: DataFrame) -> DataFrame:
    return (summary.where(is_open(F.col("stage")))
            .groupBy("assignee").agg(F.count(F.lit(1)).alias("openWorkitemByAssignee")))


def items_by_assignee_stage(summary: DataFrame) -> DataFrame:
    """Rows per (assignee, stage) pair; NULLs are values of their own."""
    return summary.groupBy("assignee", "stage").agg(F.count(F.lit(1)).alias("item_count"))


def top_open_assignees(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` assignees with the most open items (NULL assignee left out).

    Ties go to the smaller assignee text. The top-k runs as a per-partition
    bounded heap merged into one small result, never a global sort.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = (summary.where(is_open(F.col("stage")) & F.col("assignee").isNotNull())
              .groupBy("assignee").agg(F.count(F.lit(1)).alias("open_items")))
    top = counts.orderBy(F.col("open_items").desc(), F.col("assignee").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("open_items").desc(), F.col("assignee").asc()))
    return top.select(rank.cast(T.IntegerType()).alias("rank_no"), "assignee", "open_items")


def time_slice_kpi(df: DataFrame) -> DataFrame:
    """Per status and second: story points, row count and estimated hours.

    Expects ``date_column``/``time_column`` from ``split_date_time``.
    """
    return (df.groupBy("status", "time_column", "date_column")
            .agg(F.sum("story_point").alias("total_story_points"),
                 F.count(F.lit(1)).alias("status_count"),
                 F.sum("hours").alias("estimated_time")))


def daily_status_counts(df: DataFrame) -> DataFrame:
    """Rows per status and ``date_column``; days without rows are absent."""
    return df.groupBy("status", "date_column").agg(F.count(F.lit(1)).alias("count"))


def in_progress_points(df: DataFrame, status: str = STATUS_IN_PROGRESS) -> DataFrame:
    """Zero rows or one: total story points and count of rows with that exact status."""
    return (df.where(F.col("status") == F.lit(status)).groupBy("status")
            .agg(F.sum("story_point").alias("total_story_points"),
                 F.count(F.lit(1)).alias("status_count")))


# Spark SQL of the in-progress count per creation time, name and description.
IN_PROGRESS_BY_CREATION_SQL = """
SELECT createddate, name, description, status, count(1) AS item_count
FROM {view}
WHERE status = :status
GROUP BY createddate, name, description, status
"""


def in_progress_by_creation_sql(spark: SparkSession, df: DataFrame, view: str = "workitem",
                                status: str = STATUS_IN_PROGRESS) -> DataFrame:
    """Register ``df`` as a temporary view and count rows of one status in SQL.

    The status is a bound parameter, never pasted into the query text.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(IN_PROGRESS_BY_CREATION_SQL.format(view=view), args={"status": status})


def hourly_status_counts(df: DataFrame, column: str = "updateddate") -> DataFrame:
    """Rows and story points per status and clock hour (session time zone) of ``column``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy("status", F.date_trunc("hour", F.col(column)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("story_point").alias("story_points")))
