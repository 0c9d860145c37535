"""Time-slice bounds and typed timestamp literals.

All slices are computed on the driver from the caller's parameters and
enter the plan as typed literals of the column's own timestamp type, so no
cast lands on the column and Catalyst can push the bounds into the scan
(Parquet row-group skipping, JDBC WHERE clauses).
"""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_day(text: str) -> date:
    """A real, zero-padded ``yyyy-MM-dd`` calendar day, else ``ValueError``.

    '2023-9-4', '23-09-14', '2023-09-14junk' and '2023-02-30' are refused.
    """
    if not isinstance(text, str) or not _DAY_PATTERN.fullmatch(text):
        raise ValueError(f"not a zero-padded yyyy-MM-dd day: {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {text!r}") from exc


def parse_local_datetime(value: str | datetime) -> datetime:
    """An ISO local date-time ('2023-10-24T14:35:36.784' or with a space), read as UTC."""
    if isinstance(value, datetime):
        parsed = value
    else:
        parsed = datetime.fromisoformat(value.strip())
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return parsed


def ts_literal(value: datetime, dtype: T.DataType) -> Column:
    """A literal for a naive UTC ``value`` typed like the column it is compared with."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())
    if isinstance(dtype, T.DateType):
        return F.lit(value.date())
    return F.lit(value.replace(tzinfo=timezone.utc))


def column_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def day_start(day: date) -> datetime:
    return datetime.combine(day, time.min)


def between_inclusive(df: DataFrame, column: str, lo: datetime, hi: datetime) -> Column:
    dtype = column_type(df, column)
    c = F.col(column)
    return (c >= ts_literal(lo, dtype)) & (c <= ts_literal(hi, dtype))


def half_open(df: DataFrame, column: str, lo: datetime | None, hi: datetime | None) -> Column:
    """``lo <= column < hi``; a missing bound is left out. NULL never qualifies."""
    dtype = column_type(df, column)
    c = F.col(column)
    pred = c.isNotNull()
    if lo is not None:
        pred = pred & (c >= ts_literal(lo, dtype))
    if hi is not None:
        pred = pred & (c < ts_literal(hi, dtype))
    return pred


def day_bounds(day: str | date) -> tuple[datetime, datetime]:
    d = parse_day(day) if isinstance(day, str) else day
    start = day_start(d)
    return start, start + timedelta(days=1)


def range_bounds(start: str | date, end: str | date) -> tuple[datetime, datetime]:
    """[start 00:00, end + 1 day 00:00): the whole end day is included."""
    s = parse_day(start) if isinstance(start, str) else start
    e = parse_day(end) if isinstance(end, str) else end
    return day_start(s), day_start(e) + timedelta(days=1)


def rest_of_hour_bounds(anchor: str | datetime) -> tuple[datetime, datetime]:
    """From the anchor with seconds zeroed (fraction kept) to minute 59, second 59
    of the same hour with the same fraction; both ends inclusive.

    '2023-10-24T14:35:36.784' gives [14:35:00.784, 14:59:59.784].
    """
    a = parse_local_datetime(anchor)
    return a.replace(second=0), a.replace(minute=59, second=59)


def rolling_hour_bounds(anchor: str | datetime) -> tuple[datetime, datetime]:
    """[anchor, anchor + 1 hour], both ends inclusive; may cross midnight."""
    a = parse_local_datetime(anchor)
    return a, a + timedelta(hours=1)


def recent_bounds(now: str | datetime, lookback: timedelta | None = None) -> tuple[datetime, datetime]:
    """[midnight of now's day, now], or [now - lookback, now] when a lookback is given."""
    n = parse_local_datetime(now)
    lo = n - lookback if lookback is not None else datetime.combine(n.date(), time.min)
    return lo, n


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
