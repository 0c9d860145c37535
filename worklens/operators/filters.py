"""Row slices by day, date range, hour window and recency, plus text date columns.

Every slice is a range predicate on the bare timestamp column with typed
literal bounds, so it reaches the scan as ``PushedFilters`` and prunes Parquet
row groups; no formatting or cast is applied to the column before the test.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions import timeslices as ts


def split_date_time(df: DataFrame, column: str) -> DataFrame:
    """Add text columns ``date_column`` ('yyyy-MM-dd') and ``time_column``
    ('HH:mm:ss', fraction dropped) in the session time zone. NULL in, NULL out."""
    c = F.col(column)
    return df.withColumns({
        "date_column": F.date_format(c, "yyyy-MM-dd"),
        "time_column": F.date_format(c, "HH:mm:ss"),
    })


def on_day(df: DataFrame, column: str, day: str | date) -> DataFrame:
    """Rows whose ``column`` lies in [day 00:00, next day 00:00)."""
    lo, hi = ts.day_bounds(day)
    return df.where(ts.half_open(df, column, lo, hi))


def day_range_predicate(df: DataFrame, column: str, start: str | date, end: str | date) -> Column:
    lo, hi = ts.range_bounds(start, end)
    return ts.half_open(df, column, lo, hi)


def date_range(df: DataFrame, column: str, start: str | date, end: str | date) -> DataFrame:
    """Rows from ``start`` 00:00 through the whole ``end`` day; none when start > end."""
    return df.where(day_range_predicate(df, column, start, end))


def rest_of_hour(df: DataFrame, column: str, anchor: str | datetime) -> DataFrame:
    """Rows from the anchor's minute (seconds zeroed, fraction kept) to :59:59 of its hour."""
    lo, hi = ts.rest_of_hour_bounds(anchor)
    return df.where(ts.between_inclusive(df, column, lo, hi))


def rolling_hour(df: DataFrame, column: str, anchor: str | datetime) -> DataFrame:
    """Rows in [anchor, anchor + 1 hour], both ends inclusive."""
    lo, hi = ts.rolling_hour_bounds(anchor)
    return df.where(ts.between_inclusive(df, column, lo, hi))


def recent(df: DataFrame, column: str, now: str | datetime | None = None,
           lookback: timedelta | None = None) -> DataFrame:
    """Rows from midnight of ``now``'s day (or ``now - lookback``) to ``now``, inclusive.

    ``now`` defaults to the current UTC time, fixed once on the driver so the
    whole plan sees one value.
    """
    lo, hi = ts.recent_bounds(now if now is not None else ts.utc_now(), lookback)
    return df.where(ts.between_inclusive(df, column, lo, hi))


def updated_after(df: DataFrame, column: str, mark: datetime | None) -> DataFrame:
    """Rows with ``column`` strictly after ``mark`` (all non-NULL rows when no mark)."""
    c = F.col(column)
    if mark is None:
        return df.where(c.isNotNull())
    return df.where(c > ts.ts_literal(mark, df.schema[column].dataType))


def filter_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """Row counts before and after a filter in one pass: ``original_count, filtered_count``.

    Only the columns the predicate uses are read.
    """
    return df.agg(F.count(F.lit(1)).alias("original_count"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("filtered_count"))
