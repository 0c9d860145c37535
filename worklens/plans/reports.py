"""Report jobs over the summary table and over day and hour slices of work items.

Each job reads the named tables from ``tables_dir`` (one Parquet folder or
file per table), pins the session to UTC and returns a lazy DataFrame.
Jobs that must report counts before and after a filter compute them in one
extra pass that reads only the filtered column, and log them.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions import timeslices as ts
from worklens.operators import filters, kpis
from worklens.session import use_utc
from worklens.sources.tables import read_table

log = logging.getLogger(__name__)

# Default parameters of the reports.
DEFAULT_DAY = "2023-10-23"
DEFAULT_RANGE = ("2023-09-14", "2023-10-23")
DEFAULT_MANAGER_DAY = "2023-09-14"
DEFAULT_ANCHOR = "2023-10-24T14:35:36.784"


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "workitem_summary")


def _workitems(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "workitem")


def report_filter_counts(df: DataFrame, predicate, label: str) -> tuple[int, int]:
    """Log and return the row counts before and after a filter (one pass)."""
    row = filters.filter_audit(df, predicate).first()
    original, kept = int(row["original_count"]), int(row["filtered_count"])
    log.info("%s: %d rows before the filter, %d after", label, original, kept)
    return original, kept


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, completed, per-stage, per-assignee and open-per-assignee counts as one table."""
    return kpis.kpi_report(_summary(spark, tables_dir))


def kpi_report_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's five KPIs within every project of the summary table."""
    report = kpis.kpi_report(_summary(spark, tables_dir), by=["projectid"])
    return report.select("projectid", "metric", "group_key", "item_count")


def items_by_assignee_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows per (assignee, stage)."""
    return kpis.items_by_assignee_stage(_summary(spark, tables_dir))


def top_open_assignees(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` assignees with the most open summary items."""
    return kpis.top_open_assignees(_summary(spark, tables_dir), k)


def day_slice_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                     column: str = "updateddate") -> DataFrame:
    """Work items of one calendar day with date and time text columns.

    The day is validated before any read; the row counts before and after the
    filter are logged.
    """
    ts.parse_day(day)
    df = _workitems(spark, tables_dir)
    lo, hi = ts.day_bounds(day)
    report_filter_counts(df.select(column), ts.half_open(df, column, lo, hi), "day slice")
    return filters.split_date_time(filters.on_day(df, column, day), column)


def daily_status_report(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                        end: str = DEFAULT_RANGE[1], column: str = "updateddate") -> DataFrame:
    """Rows per status and update day over a day range, the whole end day included."""
    ts.parse_day(start)
    ts.parse_day(end)
    df = _workitems(spark, tables_dir)
    report_filter_counts(df.select(column), filters.day_range_predicate(df, column, start, end),
                         "date range")
    sliced = filters.split_date_time(filters.date_range(df, column, start, end), column)
    return kpis.daily_status_counts(sliced).select("status", "date_column", "count")


def in_progress_points_report(spark: SparkSession, tables_dir: str,
                              start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1],
                              column: str = "updateddate") -> DataFrame:
    """Story points and count of in-progress items updated within a day range."""
    ts.parse_day(start)
    ts.parse_day(end)
    df = _workitems(spark, tables_dir)
    return kpis.in_progress_points(filters.date_range(df, column, start, end))


def rest_of_hour_kpi(df: DataFrame, anchor: str | datetime = DEFAULT_ANCHOR,
                     column: str = "updateddate") -> DataFrame:
    """Per status and second: totals for the rest of the anchor's hour."""
    sliced = filters.split_date_time(filters.rest_of_hour(df, column, anchor), column)
    return kpis.time_slice_kpi(sliced)


def rolling_hour_kpi(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR,
                     column: str = "updateddate") -> DataFrame:
    """Per status and second: totals for the hour starting at the anchor, ends included."""
    df = _workitems(spark, tables_dir)
    sliced = filters.split_date_time(filters.rolling_hour(df, column, anchor), column)
    return kpis.time_slice_kpi(sliced)


def filter_recent(spark: SparkSession, tables_dir: str, now: str | None = DEFAULT_ANCHOR,
                  lookback: timedelta | None = None, column: str = "updateddate") -> DataFrame:
    """Work items updated from midnight of ``now``'s day (or ``now - lookback``) to ``now``.

    ``now`` defaults to the reports' configured anchor, like the hour
    windows; pass ``now=None`` for the current time.
    """
    return filters.recent(_workitems(spark, tables_dir), column, now, lookback)


def manager_day_slice(spark: SparkSession, tables_dir: str, day: str = DEFAULT_MANAGER_DAY,
                      column: str = "timestamp") -> DataFrame:
    """Manager rows whose event time falls on one day, with date and time text columns."""
    ts.parse_day(day)
    use_utc(spark)
    managers = read_table(spark, tables_dir, "manager")
    return filters.split_date_time(filters.on_day(managers, column, day), column)


def hourly_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and story points per status and clock hour of update."""
    return kpis.hourly_status_counts(_workitems(spark, tables_dir))


def in_progress_by_creation(spark: SparkSession, df: DataFrame) -> DataFrame:
    """In-progress rows per creation time, name and description, counted in SQL."""
    return kpis.in_progress_by_creation_sql(spark, df)


def latest_update_day(df: DataFrame, column: str = "updateddate"):
    """The UTC date of the latest ``column`` value (one small aggregate), or None."""
    return df.agg(F.max(F.to_date(column)).alias("d")).first()["d"]


# DuckDB statements that state the same results over the raw tables; tests
# compare the jobs above with them (timestamps are converted to UTC text).
KPI_REPORT_SQL = """
SELECT 'total_items' AS metric, CAST(NULL AS VARCHAR) AS group_key, count(*)::BIGINT AS item_count
FROM workitem_summary
UNION ALL
SELECT 'completed_items', NULL, count(*) FILTER (WHERE stage = 'Done')::BIGINT FROM workitem_summary
UNION ALL
SELECT 'items_by_stage', stage, count(*)::BIGINT FROM workitem_summary GROUP BY stage
UNION ALL
SELECT 'items_by_assignee', assignee, count(*)::BIGINT FROM workitem_summary GROUP BY assignee
UNION ALL
SELECT 'open_items_by_assignee', assignee, count(*)::BIGINT FROM workitem_summary
WHERE stage IS NOT NULL AND stage <> 'Done' GROUP BY assignee
"""

KPI_REPORT_BY_PROJECT_SQL = """
SELECT projectid, 'total_items' AS metric, CAST(NULL AS VARCHAR) AS group_key, count(*)::BIGINT AS item_count
FROM workitem_summary GROUP BY projectid
UNION ALL
SELECT projectid, 'completed_items', NULL, count(*) FILTER (WHERE stage = 'Done')::BIGINT
FROM workitem_summary GROUP BY projectid
UNION ALL
SELECT projectid, 'items_by_stage', stage, count(*)::BIGINT FROM workitem_summary GROUP BY projectid, stage
UNION ALL
SELECT projectid, 'items_by_assignee', assignee, count(*)::BIGINT FROM workitem_summary GROUP BY projectid, assignee
UNION ALL
SELECT projectid, 'open_items_by_assignee', assignee, count(*)::BIGINT FROM workitem_summary
WHERE stage IS NOT NULL AND stage <> 'Done' GROUP BY projectid, assignee
"""

ITEMS_BY_ASSIGNEE_STAGE_SQL = """
SELECT assignee, stage, count(*)::BIGINT AS item_count FROM workitem_summary GROUP BY assignee, stage
"""

TOP_OPEN_ASSIGNEES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY open_items DESC, assignee) AS INTEGER) AS rank_no,
       assignee, open_items
FROM (SELECT assignee, count(*)::BIGINT AS open_items FROM workitem_summary
      WHERE stage IS NOT NULL AND stage <> 'Done' AND assignee IS NOT NULL GROUP BY assignee)
ORDER BY rank_no LIMIT 10
"""

DAY_SLICE_SQL = """
SELECT *, strftime(updateddate AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_column,
       strftime(updateddate AT TIME ZONE 'UTC', '%H:%M:%S') AS time_column
FROM workitem
WHERE updateddate >= TIMESTAMPTZ '2023-10-23 00:00:00+00'
  AND updateddate < TIMESTAMPTZ '2023-10-24 00:00:00+00'
"""

DAILY_STATUS_SQL = """
SELECT status, strftime(updateddate AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_column, count(*)::BIGINT AS count
FROM workitem
WHERE updateddate >= TIMESTAMPTZ '2023-09-14 00:00:00+00'
  AND updateddate < TIMESTAMPTZ '2023-10-24 00:00:00+00'
GROUP BY 1, 2
"""

IN_PROGRESS_POINTS_SQL = """
SELECT status, sum(story_point) AS total_story_points, count(*)::BIGINT AS status_count
FROM workitem
WHERE updateddate >= TIMESTAMPTZ '2023-09-14 00:00:00+00'
  AND updateddate < TIMESTAMPTZ '2023-10-24 00:00:00+00'
  AND status = 'In-Progress'
GROUP BY status
"""

ROLLING_HOUR_KPI_SQL = """
SELECT status, strftime(updateddate AT TIME ZONE 'UTC', '%H:%M:%S') AS time_column,
       strftime(updateddate AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_column,
       sum(story_point) AS total_story_points, count(*)::BIGINT AS status_count,
       sum(hours) AS estimated_time
FROM workitem
WHERE updateddate BETWEEN TIMESTAMPTZ '2023-10-24 14:35:36.784+00'
                      AND TIMESTAMPTZ '2023-10-24 15:35:36.784+00'
GROUP BY 1, 2, 3
"""

REST_OF_HOUR_KPI_SQL = """
SELECT status, strftime(updateddate AT TIME ZONE 'UTC', '%H:%M:%S') AS time_column,
       strftime(updateddate AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_column,
       sum(story_point) AS total_story_points, count(*)::BIGINT AS status_count,
       sum(hours) AS estimated_time
FROM workitem
WHERE updateddate BETWEEN TIMESTAMPTZ '2023-10-24 14:35:00.784+00'
                      AND TIMESTAMPTZ '2023-10-24 14:59:59.784+00'
GROUP BY 1, 2, 3
"""

FILTER_RECENT_SQL = """
SELECT * FROM workitem
WHERE updateddate BETWEEN TIMESTAMPTZ '2023-10-24 00:00:00+00'
                      AND TIMESTAMPTZ '2023-10-24 14:35:36.784+00'
"""

MANAGER_DAY_SLICE_SQL = """
SELECT id, manager_name, "timestamp",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_column,
       strftime("timestamp" AT TIME ZONE 'UTC', '%H:%M:%S') AS time_column
FROM manager
WHERE "timestamp" >= TIMESTAMPTZ '2023-09-14 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2023-09-15 00:00:00+00'
"""

HOURLY_STATUS_COUNTS_SQL = """
SELECT status, date_trunc('hour', updateddate AT TIME ZONE 'UTC') AS hour_start,
       count(*)::BIGINT AS row_count, sum(story_point) AS story_points
FROM workitem WHERE updateddate IS NOT NULL
GROUP BY 1, 2
"""

IN_PROGRESS_BY_CREATION_DUCKDB_SQL = """
SELECT createddate, name, description, status, count(*)::BIGINT AS item_count
FROM workitem WHERE status = 'In-Progress'
GROUP BY createddate, name, description, status
"""
