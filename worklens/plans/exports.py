"""ETL jobs that write: KPI exports, typed loads, merges, upserts and extracts.

Every job reads its inputs, writes its output table, and returns the
output as read back, so callers see exactly what was stored. Output
locations default to folders under the shared work root (see
:func:`worklens.session.work_path`); deployments pass their own paths.
Whenever a job replaces a table that its own input reads, the new contents
are staged durably first (:func:`worklens.sources.sinks.replace_table`).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.operators import quality, versions
from worklens.operators.filters import updated_after
from worklens.plans.reports import DEFAULT_ANCHOR, in_progress_by_creation, rest_of_hour_kpi
from worklens.plans.state import current_frame, version_order_sql
from worklens.session import new_run_path, use_utc, work_path
from worklens.sources import storage, versioned
from worklens.sources.jdbc import write_jdbc
from worklens.sources.schema import WORKITEM_COLUMNS, WORKITEM_SCHEMA
from worklens.sources.sinks import (append_table, materialize, overwrite_table, read_back,
                                    replace_table, require_table)
from worklens.sources.tables import read_table, read_with_retry, table_path

log = logging.getLogger(__name__)


def hourly_kpi_export(spark: SparkSession, tables_dir: str, output: str | None = None,
                      anchor: str = DEFAULT_ANCHOR, input_table: str = "workitem") -> DataFrame:
    """Rest-of-hour KPIs of the named input table, written over the output table."""
    use_utc(spark)
    output = output or work_path(spark, "hourly_kpi")
    result = rest_of_hour_kpi(read_table(spark, tables_dir, input_table), anchor)
    overwrite_table(result, output)
    return read_back(spark, output)


def sql_kpi_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """In-progress counts per creation time, name and description, computed in SQL over a
    named view, written over the output table and read back."""
    use_utc(spark)
    output = output or work_path(spark, "in_progress_by_creation")
    result = in_progress_by_creation(spark, read_table(spark, tables_dir, "workitem"))
    overwrite_table(result, output)
    return read_back(spark, output)


def partitioned_day_export(spark: SparkSession, tables_dir: str,
                           folder: str | None = None) -> DataFrame:
    """Export work items to a folder partitioned by UTC update day, replacing its contents.

    Rows are written without a shuffle: each task sorts its own rows by day
    and writes one file per day it holds. NULL days land in Spark's default
    NULL partition and read back as NULL.
    """
    use_utc(spark)
    folder = folder or work_path(spark, "workitem_by_update_day")
    rows = read_table(spark, tables_dir, "workitem").withColumn(
        "update_day", F.to_date("updateddate"))
    overwrite_table(rows, folder, partition_by=["update_day"])
    schema = T.StructType(WORKITEM_SCHEMA.fields + [T.StructField("update_day", T.DateType())])
    return read_back(spark, folder, schema)


def read_workitems_with_retry(spark: SparkSession, tables_dir: str, attempts: int = 1,
                              table: str = "workitem") -> DataFrame:
    """Read a whole table, trying to open it up to ``attempts`` times (at least one)."""
    return read_with_retry(spark, table_path(tables_dir, table), attempts)


def load_typed_workitems(spark: SparkSession, raw: DataFrame, target: str,
                         quarantine: str | None = None, sink: str = "parquet",
                         jdbc_options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Convert raw records, append accepted rows to the work-item table, set rejects aside.

    Accepted rows and rejects are written by two map-only jobs that each
    convert the raw records again: re-reading the input is cheaper than
    writing and re-reading a converted copy of it. With ``sink='jdbc'`` the
    accepted rows are appended over JDBC (``target`` is the table name) and
    the map column travels as JSON text with sorted keys. Returns the lazy
    (accepted, rejected) frames.
    """
    conformed = quality.conform(raw)
    accepted = quality.accepted_rows(conformed)
    rejected = quality.rejected_rows(conformed)
    if sink == "jdbc":
        write_jdbc(accepted, table=target, mode="append", **(jdbc_options or {}))
    else:
        append_table(accepted, target)
    if quarantine:
        append_table(rejected, quarantine)
    return accepted, rejected


def typed_workitem_load(spark: SparkSession, tables_dir: str, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Load the raw work-item export into the typed work-item table; returns accepted rows."""
    use_utc(spark)
    target = target or work_path(spark, "typed_workitem")
    quarantine = quarantine or work_path(spark, "typed_workitem_rejects")
    raw = read_table(spark, tables_dir, "workitem_raw")
    accepted, _ = load_typed_workitems(spark, raw, target, quarantine)
    return accepted


def merge_into(spark: SparkSession, incoming: DataFrame, target: str,
               target_is_distinct: bool = False) -> DataFrame:
    """Make ``target``'s contents DISTINCT(target UNION ALL incoming).

    The target must exist. By default the whole table is deduplicated: the
    merged rows are staged durably before the target is replaced, and the
    staged copy is kept until that succeeds. When the caller knows the
    target holds no repeated rows (for instance because every write to it
    went through this merge), the result equals the target plus the unseen
    incoming rows, so only those are appended and the stored rows are
    neither shuffled nor rewritten.
    """
    require_table(spark, target)
    stored = read_back(spark, target)
    if target_is_distinct:
        append_unseen(spark, incoming, target)
        return read_back(spark, target, stored.schema)
    merged = versions.merge_distinct(stored, incoming.select(*stored.columns))
    return replace_table(spark, merged, target, new_run_path(spark, "staging", "merge"),
                         stored.schema)


def select_by_id(incoming: DataFrame, value: object, column: str = "id") -> DataFrame:
    """Rows whose ``column`` equals ``value``; the literal takes the column's type."""
    return incoming.where(F.col(column) == F.lit(value).cast(incoming.schema[column].dataType))


def filter_merge_into(spark: SparkSession, incoming: DataFrame, target: str, chosen: object,
                      column: str = "id") -> DataFrame:
    """Merge the chosen incoming rows into ``target`` without duplicates.

    ``chosen`` is any condition on an incoming row, as a ``Column``, or a value that ``column`` has to equal.
    """
    rows = incoming.where(chosen) if isinstance(chosen, Column) else select_by_id(incoming, chosen, column)
    return merge_into(spark, rows, target)


def append_unseen(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Append to ``target`` the distinct incoming rows it does not hold; return them.

    The rows to append are staged first, so the append never reads the
    table it is writing.
    """
    require_table(spark, target)
    stored = read_back(spark, target)
    unseen = materialize(versions.unseen_rows(stored, incoming.select(*stored.columns)),
                         "append_unseen")
    append_table(unseen, target)
    return unseen


def upsert_into(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Upsert incoming rows into the current-state table at ``target`` by id.

    The new contents are staged before the target is replaced, so a failure
    never loses a stored row. Returns the target as read back.
    """
    require_table(spark, target)
    stored = read_back(spark, target, WORKITEM_SCHEMA)
    updated = versions.upsert_latest(stored, incoming.select(*WORKITEM_COLUMNS))
    return replace_table(spark, updated, target, new_run_path(spark, "staging", "upsert"),
                         WORKITEM_SCHEMA)


def upsert_latest_by_id(spark: SparkSession, tables_dir: str,
                        root: str | None = None) -> DataFrame:
    """Upsert the incoming batch into the current-state table by id, latest version winning.

    The table is kept merge-on-read (:mod:`worklens.sources.versioned`): it
    is initialised once from the stored work items, the upsert records the
    batch as a new change group (writing only the batch), and the result is
    the table as read back. A failure never touches a stored row.
    """
    use_utc(spark)
    root = root or new_run_path(spark, "current_state")
    versioned.initialise_current_state(spark, current_frame(spark, tables_dir), root)
    group = versioned.next_change_group(spark, root)
    versioned.record_changes(read_table(spark, tables_dir, "workitem_batch"), root, group)
    return versioned.read_current_state(spark, root)


def _format_mark(mark: datetime) -> str:
    return mark.strftime("%Y-%m-%dT%H:%M:%S.%f")


def read_mark(spark: SparkSession, mark_file: str) -> datetime | None:
    text = storage.read_text(spark, mark_file)
    if text is None:
        return None
    if not text.strip():
        raise ValueError(f"the mark in {mark_file} is empty; restore it, or remove the file to start over")
    return datetime.fromisoformat(text.strip())


def extract_since_mark(spark: SparkSession, rows: DataFrame, sink: str, mark_file: str,
                       column: str = "updateddate") -> tuple[DataFrame, datetime | None]:
    """Write rows with ``column`` after the stored mark, then advance the mark.

    Each run writes its rows to ``sink/extract_from=<mark>``, replacing that
    folder, so a rerun after a failed write (or after a failure between the
    write and storing the mark) rewrites the same rows instead of
    duplicating them. The mark is stored only after the write succeeded.
    Returns the extracted rows as read back and the new mark.
    """
    mark = read_mark(spark, mark_file)
    label = _format_mark(mark).replace(":", "-") if mark else "start"
    part = f"{sink.rstrip('/')}/extract_from={label}"
    overwrite_table(updated_after(rows, column, mark), part)
    written = read_back(spark, part, rows.schema)
    newest_text = written.agg(
        F.date_format(F.max(column), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).first()[0]
    if newest_text is not None:
        newest = datetime.fromisoformat(newest_text)
        new_mark = newest if mark is None or newest > mark else mark
        storage.write_text(spark, mark_file, _format_mark(new_mark))
    else:
        new_mark = mark
    log.info("extracted rows after %s; mark is now %s", mark, new_mark)
    return written, new_mark


def incremental_extract(spark: SparkSession, tables_dir: str, sink: str | None = None,
                        mark_file: str | None = None) -> DataFrame:
    """Extract work-item rows updated after the stored high-water mark; advance the mark.

    Without a sink and mark the job starts a fresh extract (no lower bound).
    """
    use_utc(spark)
    base = new_run_path(spark, "extract")
    sink = sink or f"{base}/rows"
    mark_file = mark_file or f"{base}/mark.txt"
    written, _ = extract_since_mark(spark, read_table(spark, tables_dir, "workitem"), sink,
                                    mark_file)
    return written


def _typed_sql() -> str:
    """DuckDB statement of the raw -> typed conversion, accepted rows only."""
    number = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
              "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
    integer = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
               "THEN TRY_CAST(trim({c}) AS INTEGER) END")
    stamp = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
             "([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
             "THEN TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP) END")
    boolean = ("CASE WHEN lower(trim({c})) IN ('true', 't', 'yes', 'y', '1') THEN true "
               "WHEN lower(trim({c})) IN ('false', 'f', 'no', 'n', '0') THEN false END")
    fields = ("CASE WHEN json_valid({c}) AND json_type({c}::JSON) = 'OBJECT' AND "
              "coalesce(list_bool_and(list_transform(json_keys({c}::JSON), lambda k: "
              "coalesce(json_type({c}::JSON, '$.\"' || k || '\"'), 'NULL') IN ('VARCHAR', 'NULL'))), true) "
              "THEN CAST({c}::JSON AS MAP(VARCHAR, VARCHAR)) END")
    conv = {"story_point": number, "hours": number, "progress": integer, "overdue": boolean,
            "createddate": stamp, "updateddate": stamp, "due_date": stamp, "customfields": fields}
    raw = {"id", "projectid", "tenantid", "workitemid", "story_point", "progress", "name",
           "createdby", "createddate", "updateddate", "due_date", "hours", "stage", "overdue",
           "status", "customfields"}
    duck_types = {"string": "VARCHAR", "double": "DOUBLE", "int": "INTEGER",
                  "timestamp": "TIMESTAMP", "boolean": "BOOLEAN",
                  "map<string,string>": "MAP(VARCHAR, VARCHAR)"}
    cols = []
    for field in WORKITEM_SCHEMA.fields:
        name = field.name
        if name in conv:
            expr = conv[name].format(c=name)
        elif name in raw:
            expr = name
        else:
            expr = f"CAST(NULL AS {duck_types[field.dataType.simpleString()]})"
        cols.append(f"{expr} AS {name}")
    required = " AND ".join(f"{c} IS NOT NULL" for c in
                            ["id", "projectid", "tenantid", "workitemid", "createdby", "overdue"])
    return f"SELECT * FROM (SELECT {', '.join(cols)} FROM workitem_raw) WHERE {required}"


# DuckDB statements of the export results, for tests.
TYPED_WORKITEM_LOAD_SQL = _typed_sql()

PARTITIONED_DAY_EXPORT_SQL = """
SELECT *, CAST(updateddate AT TIME ZONE 'UTC' AS DATE) AS update_day FROM workitem
"""

READ_WITH_RETRY_SQL = "SELECT * FROM workitem"

INCREMENTAL_EXTRACT_FIRST_RUN_SQL = "SELECT * FROM workitem WHERE updateddate IS NOT NULL"

UPSERT_LATEST_BY_ID_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {version_order_sql()}) AS _rn
  FROM (SELECT * FROM workitem UNION ALL SELECT * FROM workitem_batch)) WHERE _rn = 1
"""

_CANONICAL = "SELECT * REPLACE (list_sort(map_entries(customfields)) AS customfields) FROM {}"
_RESTORED = "SELECT * REPLACE (map_from_entries(customfields) AS customfields) FROM ({})"

# DuckDB statement of a whole-batch merge: distinct rows of the stored and incoming rows.
MERGE_DISTINCT_BATCH_SQL = _RESTORED.format(
    "SELECT DISTINCT * FROM (" + _CANONICAL.format("workitem") + " UNION ALL "
    + _CANONICAL.format("workitem_batch") + ")")

# DuckDB statement of the rows an append of the batch adds: distinct and not yet stored.
APPEND_UNSEEN_ROWS_SQL = _RESTORED.format(
    "(SELECT DISTINCT * FROM (" + _CANONICAL.format("workitem_batch") + ")) EXCEPT ("
    + _CANONICAL.format("workitem") + ")")
