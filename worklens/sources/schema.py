"""Declared table schemas of the work-item domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 declared fields of a stored work item, in table order.
WORKITEM_FIELDS: list[tuple[str, T.DataType, bool]] = [
    ("id", T.StringType(), False),
    ("projectid", T.StringType(), False),
    ("tenantid", T.StringType(), False),
    ("workitemid", T.StringType(), False),
    ("parentid", T.StringType(), True),
    ("budget_type", T.StringType(), True),
    ("story_point", T.DoubleType(), True),
    ("progress", T.IntegerType(), True),
    ("name", T.StringType(), True),
    ("description", T.StringType(), True),
    ("start_date", T.TimestampType(), True),
    ("due_date", T.TimestampType(), True),
    ("createdby", T.StringType(), False),
    ("createddate", T.TimestampType(), True),
    ("updatedby", T.StringType(), True),
    ("updateddate", T.TimestampType(), True),
    ("prioritiesid", T.StringType(), True),
    ("sectionid", T.StringType(), True),
    ("hours", T.DoubleType(), True),
    ("workitemtypeid", T.StringType(), True),
    ("workitemstatusid", T.StringType(), True),
    ("workflowid", T.StringType(), True),
    ("stage", T.StringType(), True),
    ("display_order", T.IntegerType(), True),
    ("overdue", T.BooleanType(), False),
    ("logged_time", T.DoubleType(), True),
    ("subworkitem_logged_time", T.DoubleType(), True),
    ("time_entry_count", T.IntegerType(), True),
    ("subworkitem_time_entry_count", T.IntegerType(), True),
    ("status", T.StringType(), True),
    ("customfields", T.MapType(T.StringType(), T.StringType(), True), True),
]

WORKITEM_SCHEMA = T.StructType(
    [T.StructField(name, dtype, nullable) for name, dtype, nullable in WORKITEM_FIELDS])

WORKITEM_COLUMNS: list[str] = [name for name, _, _ in WORKITEM_FIELDS]

# Fields that may never be NULL in a stored work item.
REQUIRED_COLUMNS: list[str] = [name for name, _, nullable in WORKITEM_FIELDS if not nullable]

# Columns of a raw, all-text work-item export as a loader receives it.
RAW_COLUMNS: list[str] = [
    "id", "projectid", "tenantid", "workitemid", "story_point", "progress", "name",
    "createdby", "createddate", "updateddate", "due_date", "hours", "stage", "overdue",
    "status", "customfields", "due_day", "loaded_from",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("workitemid", T.StringType(), True),
    T.StructField("projectid", T.StringType(), True),
    T.StructField("stage", T.StringType(), True),
    T.StructField("assignee", T.StringType(), True),
])

# Literal workflow values. Comparisons against them are exact: case and
# surrounding spaces matter, so 'done' or 'Done ' is not 'Done'.
STAGE_DONE = "Done"
STATUS_IN_PROGRESS = "In-Progress"
KNOWN_STATUSES = ["Active", "In-Progress", "Done", "Blocked", "Cancelled"]
