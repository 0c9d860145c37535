"""Jobs over the whole version history of work items, and the forecast drawn from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import forecast, history
from worklens.plans.state import current_frame, version_order_sql, workitems
from worklens.session import new_run_path
from worklens.sources.sinks import overwrite_table, read_back
from worklens.sources.tables import read_table


def workitem_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the history table, replacing the previous one, and return it read back."""
    target = target or new_run_path(spark, "workitem_history")
    rows = history.version_history(workitems(spark, tables_dir))
    overwrite_table(rows, target)
    return read_back(spark, target, rows.schema)


def field_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of which items changed, when, by whom, from what to what."""
    return history.field_changes(workitems(spark, tables_dir))


def stage_dwell_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and stage, the median hours that items stay there."""
    return history.stage_dwell_median(workitems(spark, tables_dir))


def handover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manager, how tasks stood when they were handed over and how long until their next update."""
    return history.handover_report(read_table(spark, tables_dir, "employee_output"), workitems(spark, tables_dir))


def completion_forecast(spark: SparkSession, tables_dir: str, current_table: str | None = None) -> DataFrame:
    """Per project, in how many weeks its open items will be done with a chance of 50 and 85 %."""
    rows = workitems(spark, tables_dir)
    day = [F.date_format(F.date_trunc("week", f("updateddate")), "yyyy-MM-dd").cast("date") for f in (F.min, F.max)]
    first, last = rows.agg(*day).first()
    if first is None:
        first = last = date(1970, 1, 5)  # no times, no past weeks
    return forecast.completion_forecast(rows, current_frame(spark, tables_dir, current_table), first, last)


# DuckDB statements of the same results, for tests.
_OLDEST_FIRST = version_order_sql().replace(" DESC NULLS LAST", " ASC NULLS FIRST")
_VERSIONS = ("(SELECT * REPLACE (map_from_entries(customfields) AS customfields) FROM (SELECT DISTINCT * REPLACE "
             "(list_sort(map_entries(customfields)) AS customfields) FROM workitem))")

WORKITEM_HISTORY_SQL = f"""
SELECT *, row_number() OVER w AS version_no, updateddate AS valid_from, lead(updateddate) OVER w AS valid_to,
       lead(id) OVER w IS NULL AS is_current
FROM {_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY {_OLDEST_FIRST})
"""

STAGE_DWELL_MEDIAN_SQL = f"""
WITH v AS (SELECT id, projectid, stage, updateddate, row_number() OVER (PARTITION BY id ORDER BY {_OLDEST_FIRST}) AS n
           FROM {_VERSIONS} WHERE updateddate IS NOT NULL),
c AS (SELECT *, n = 1 OR lag(projectid) OVER w IS DISTINCT FROM projectid OR lag(stage) OVER w IS DISTINCT FROM stage AS starts
      FROM v WINDOW w AS (PARTITION BY id ORDER BY n)),
s AS (SELECT projectid, stage, (epoch_us(lead(updateddate) OVER (PARTITION BY id ORDER BY n)) - epoch_us(updateddate)) / 3.6e9 AS hours
      FROM c WHERE starts)
SELECT projectid, stage, count(*) AS stay_count, quantile_disc(hours, 0.5) AS median_hours
FROM s WHERE hours IS NOT NULL GROUP BY projectid, stage
"""

HANDOVER_REPORT_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS row, * FROM employee_output),
v AS (SELECT id, updateddate AS at, stage, row_number() OVER (PARTITION BY id ORDER BY {_OLDEST_FIRST}) AS n
      FROM workitem WHERE updateddate IS NOT NULL),
j AS (SELECT e.row, any_value(e.id) AS id, any_value(e.assigned_at) AS assigned_at, count(v.n) FILTER (WHERE v.at <= e.assigned_at) > 0 AS seen,
             arg_max(coalesce(v.stage, ''), v.n) FILTER (WHERE v.at <= e.assigned_at) AS stage, min(v.at) FILTER (WHERE v.at > e.assigned_at) AS next_at
      FROM e LEFT JOIN v ON v.id = e.task_id GROUP BY e.row)
SELECT id, count(*) AS task_count, count(*) FILTER (WHERE stage = 'Done') AS done_at_handover, count(*) FILTER (WHERE NOT seen) AS unseen_at_handover,
       count(next_at) AS updated_later, avg((epoch_us(next_at) - epoch_us(assigned_at)) / 3.6e9) AS average_hours_to_update
FROM j GROUP BY id
"""
