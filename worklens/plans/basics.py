"""Single-operator jobs: each applies one library operator to a whole table.

These expose the building blocks (the separate report KPIs, the slices,
projections, set operations and the SQL view) as jobs of their own, over
the same named tables as the composite jobs, so each can be run, checked
and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions import timeslices as ts
from worklens.functions.rows import distinct_rows as distinct_over_all_columns
from worklens.operators import filters, kpis, quality, versions
from worklens.plans.reports import DEFAULT_ANCHOR, DEFAULT_DAY, DEFAULT_RANGE
from worklens.session import use_utc
from worklens.sources.schema import STAGE_DONE, STATUS_IN_PROGRESS
from worklens.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def total_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.total_items(_table(spark, tables_dir, "workitem_summary"))


def completed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.completed_items(_table(spark, tables_dir, "workitem_summary"))


def items_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.items_by_stage(_table(spark, tables_dir, "workitem_summary"))


def items_by_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.items_by_assignee(_table(spark, tables_dir, "workitem_summary"))


def open_items_by_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.open_items_by_assignee(_table(spark, tables_dir, "workitem_summary"))


def split_date_time(spark: SparkSession, tables_dir: str, column: str = "updateddate") -> DataFrame:
    """Every work item with its update time as 'yyyy-MM-dd' and 'HH:mm:ss' text."""
    return filters.split_date_time(_table(spark, tables_dir, "workitem"), column)


def filter_on_date(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                   column: str = "updateddate") -> DataFrame:
    """Work items of one day with the text date and time columns."""
    ts.parse_day(day)
    df = _table(spark, tables_dir, "workitem")
    return filters.split_date_time(filters.on_day(df, column, day), column)


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                      end: str = DEFAULT_RANGE[1], column: str = "updateddate") -> DataFrame:
    """Work items from the start day through the whole end day, with text columns."""
    ts.parse_day(start)
    ts.parse_day(end)
    df = _table(spark, tables_dir, "workitem")
    return filters.split_date_time(filters.date_range(df, column, start, end), column)


def filter_rest_of_hour(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR,
                        column: str = "updateddate") -> DataFrame:
    return filters.rest_of_hour(_table(spark, tables_dir, "workitem"), column, anchor)


def filter_rolling_hour(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR,
                        column: str = "updateddate") -> DataFrame:
    return filters.rolling_hour(_table(spark, tables_dir, "workitem"), column, anchor)


def filter_equals(spark: SparkSession, tables_dir: str, column: str = "status",
                  value: object = STATUS_IN_PROGRESS) -> DataFrame:
    """Work items whose ``column`` equals ``value`` exactly (the literal takes the column's type)."""
    df = _table(spark, tables_dir, "workitem")
    return df.where(F.col(column) == F.lit(value).cast(df.schema[column].dataType))


def filter_not_equals(spark: SparkSession, tables_dir: str, column: str = "stage",
                      value: str = STAGE_DONE) -> DataFrame:
    """Summary rows whose ``column`` differs from ``value``; NULL rows are dropped."""
    return _table(spark, tables_dir, "workitem_summary").where(F.col(column) != F.lit(value))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A narrow projection with renamed columns: only these columns are read."""
    return _table(spark, tables_dir, "workitem").select(
        "id", "projectid", F.col("status").alias("workitem_status"),
        F.col("story_point").alias("points"), F.col("updateddate").alias("updated_at"))


def rest_of_hour_kpi(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    df = _table(spark, tables_dir, "workitem")
    return kpis.time_slice_kpi(filters.split_date_time(
        filters.rest_of_hour(df, "updateddate", anchor), "updateddate"))


def in_progress_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-progress rows per creation time, name and description, counted in SQL."""
    return kpis.in_progress_by_creation_sql(spark, _table(spark, tables_dir, "workitem"))


def filter_audit(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                 end: str = DEFAULT_RANGE[1], column: str = "updateddate") -> DataFrame:
    """Row counts before and after the day-range filter, in one pass over one column."""
    df = _table(spark, tables_dir, "workitem")
    return filters.filter_audit(df, filters.day_range_predicate(df, column, start, end))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored work-item rows with exact repeats removed (maps compared as sets)."""
    return distinct_over_all_columns(_table(spark, tables_dir, "workitem"))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and incoming work-item rows together, matched by position, repeats kept."""
    return _table(spark, tables_dir, "workitem").union(_table(spark, tables_dir, "workitem_batch"))


def merge_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DISTINCT(stored UNION ALL incoming), without writing anything."""
    return versions.merge_distinct(_table(spark, tables_dir, "workitem"),
                                   _table(spark, tables_dir, "workitem_batch"))


def typed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records converted to the typed work-item schema; accepted rows only, not written."""
    return quality.accepted_rows(quality.conform(_table(spark, tables_dir, "workitem_raw")))


def sql_view(spark: SparkSession, tables_dir: str, view: str = "workitem") -> DataFrame:
    """The work-item table registered as a temporary view and read back with SQL."""
    _table(spark, tables_dir, "workitem").createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


# DuckDB statements of the same results, for tests.
TOTAL_ITEMS_SQL = "SELECT count(*)::BIGINT AS total_items FROM workitem_summary"
COMPLETED_ITEMS_SQL = ("SELECT count(*)::BIGINT AS completed_items FROM workitem_summary "
                       "WHERE stage = 'Done'")
ITEMS_BY_STAGE_SQL = ("SELECT stage, count(*)::BIGINT AS workitemsByStatus FROM workitem_summary "
                      "GROUP BY stage")
ITEMS_BY_ASSIGNEE_SQL = ("SELECT assignee, count(*)::BIGINT AS totalWorkitemByAssignee "
                         "FROM workitem_summary GROUP BY assignee")
OPEN_ITEMS_BY_ASSIGNEE_SQL = ("SELECT assignee, count(*)::BIGINT AS openWorkitemByAssignee "
                              "FROM workitem_summary WHERE stage <> 'Done' GROUP BY assignee")
SPLIT_DATE_TIME_SQL = """
SELECT *, strftime(updateddate AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_column,
       strftime(updateddate AT TIME ZONE 'UTC', '%H:%M:%S') AS time_column
FROM workitem
"""
FILTER_DATE_RANGE_SQL = SPLIT_DATE_TIME_SQL + """
WHERE updateddate >= TIMESTAMPTZ '2023-09-14 00:00:00+00'
  AND updateddate < TIMESTAMPTZ '2023-10-24 00:00:00+00'
"""
FILTER_REST_OF_HOUR_SQL = """
SELECT * FROM workitem WHERE updateddate BETWEEN TIMESTAMPTZ '2023-10-24 14:35:00.784+00'
                                           AND TIMESTAMPTZ '2023-10-24 14:59:59.784+00'
"""
FILTER_ROLLING_HOUR_SQL = """
SELECT * FROM workitem WHERE updateddate BETWEEN TIMESTAMPTZ '2023-10-24 14:35:36.784+00'
                                           AND TIMESTAMPTZ '2023-10-24 15:35:36.784+00'
"""
FILTER_EQUALS_SQL = "SELECT * FROM workitem WHERE status = 'In-Progress'"
FILTER_NOT_EQUALS_SQL = "SELECT * FROM workitem_summary WHERE stage <> 'Done'"
PROJECT_COLUMNS_SQL = """
SELECT id, projectid, status AS workitem_status, story_point AS points, updateddate AS updated_at
FROM workitem
"""
FILTER_AUDIT_SQL = """
SELECT count(*)::BIGINT AS original_count,
       count(*) FILTER (WHERE updateddate >= TIMESTAMPTZ '2023-09-14 00:00:00+00'
                          AND updateddate < TIMESTAMPTZ '2023-10-24 00:00:00+00')::BIGINT
         AS filtered_count
FROM workitem
"""
DISTINCT_ROWS_SQL = """
SELECT * REPLACE (map_from_entries(customfields) AS customfields) FROM (
  SELECT DISTINCT * REPLACE (list_sort(map_entries(customfields)) AS customfields) FROM workitem)
"""
UNION_ALL_SQL = "SELECT * FROM workitem UNION ALL SELECT * FROM workitem_batch"
SQL_VIEW_SQL = "SELECT * FROM workitem"
