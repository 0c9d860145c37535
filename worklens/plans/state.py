"""Jobs over the current state of work items and over their version history.

The current state (latest stored version per id) is derived with one
partial-then-final aggregate over the work-item log. ``current_workitems``
writes it as a table; the other jobs derive it lazily so each stands alone,
and a deployment that already keeps the current-state table can call the
operators on it directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import current_state, hierarchy, team, versions
from worklens.plans.reports import latest_update_day
from worklens.session import use_utc, work_path
from worklens.sources.schema import WORKITEM_COLUMNS, WORKITEM_SCHEMA
from worklens.sources.sinks import overwrite_table, read_back
from worklens.sources.tables import read_table

DEFAULT_STALE_AS_OF = "2023-12-01T00:00:00"


def workitems(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "workitem")


def current_frame(spark: SparkSession, tables_dir: str,
                  current_table: str | None = None) -> DataFrame:
    """The current state of every work item.

    Read from ``current_table`` when the caller keeps a current-state table
    (as written by :func:`current_workitems`); the jobs then read only the
    columns they use. Otherwise derived lazily from the work-item log.
    """
    if current_table is not None:
        use_utc(spark)
        return read_back(spark, current_table, WORKITEM_SCHEMA)
    return versions.latest_per_id(workitems(spark, tables_dir))


def current_workitems(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the current-state table (replacing the previous one) and return it read back.

    The new state is computed from the work-item log, never from the table
    it replaces, so it is written straight over the target.
    """
    target = target or work_path(spark, "current_workitems")
    current = current_frame(spark, tables_dir).select(*WORKITEM_COLUMNS)
    overwrite_table(current, target)
    return read_back(spark, target, WORKITEM_SCHEMA)


def project_kpis(spark: SparkSession, tables_dir: str,
                 current_table: str | None = None) -> DataFrame:
    return current_state.project_kpis(current_frame(spark, tables_dir, current_table))


def effort_variance_by_type(spark: SparkSession, tables_dir: str,
                            current_table: str | None = None) -> DataFrame:
    return current_state.effort_variance_by_type(current_frame(spark, tables_dir, current_table))


def customfield_key_counts(spark: SparkSession, tables_dir: str,
                           current_table: str | None = None) -> DataFrame:
    return current_state.customfield_key_counts(current_frame(spark, tables_dir, current_table))


def project_status_pivot(spark: SparkSession, tables_dir: str,
                         current_table: str | None = None) -> DataFrame:
    return current_state.project_status_pivot(current_frame(spark, tables_dir, current_table))


def tenant_project_rollup(spark: SparkSession, tables_dir: str,
                          current_table: str | None = None) -> DataFrame:
    return current_state.tenant_project_rollup(current_frame(spark, tables_dir, current_table))


def stale_open_items(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_STALE_AS_OF,
                     idle_days: int = 30, current_table: str | None = None) -> DataFrame:
    current = current_frame(spark, tables_dir, current_table)
    return current_state.stale_open_items(current, as_of, idle_days)


def assignee_workload(spark: SparkSession, tables_dir: str,
                      current_table: str | None = None) -> DataFrame:
    summary = read_table(spark, tables_dir, "workitem_summary")
    return current_state.assignee_workload(summary, current_frame(spark, tables_dir, current_table))


def unassigned_open_items(spark: SparkSession, tables_dir: str,
                          current_table: str | None = None) -> DataFrame:
    assignments = read_table(spark, tables_dir, "employee_output")
    return team.unassigned_open_items(current_frame(spark, tables_dir, current_table), assignments)


def manager_open_tasks(spark: SparkSession, tables_dir: str,
                       current_table: str | None = None) -> DataFrame:
    managers = read_table(spark, tables_dir, "manager")
    assignments = read_table(spark, tables_dir, "employee_output")
    current = current_frame(spark, tables_dir, current_table)
    return team.manager_open_tasks(managers, assignments, current)


def duplicate_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.duplicate_audit(workitems(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.status_transitions(workitems(spark, tables_dir))


def cycle_time_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.cycle_time(workitems(spark, tables_dir))


def daily_open_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = workitems(spark, tables_dir)
    last_day = latest_update_day(df)
    if last_day is None:
        return spark.createDataFrame(
            [], "projectid string, day date, open_items bigint, open_story_points double")
    return versions.daily_open_points(df, last_day)


def stage_dwell_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours spent per stage and project, from consecutive stored versions."""
    return versions.stage_dwell(workitems(spark, tables_dir))


def reopened_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items moved from Done back to an open stage, with how often and when last."""
    return versions.reopened_items(workitems(spark, tables_dir))


def weekly_done_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items first reaching Done per project and ISO week."""
    return versions.weekly_done_throughput(workitems(spark, tables_dir))


def assignee_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items first reaching Done per summary assignee and ISO week."""
    summary = read_table(spark, tables_dir, "workitem_summary")
    return versions.assignee_throughput(summary, workitems(spark, tables_dir))


def version_order_sql(alias: str = "") -> str:
    """DuckDB ORDER BY of versions, greatest first (NULL updateddate oldest)."""
    p = f"{alias}." if alias else ""
    parts = [f"{p}updateddate DESC NULLS LAST"]
    for c in WORKITEM_COLUMNS:
        if c == "customfields":
            parts.append(f"CASE WHEN {p}customfields IS NULL THEN NULL ELSE "
                         f"to_json(map_from_entries(list_sort(map_entries({p}customfields))))::VARCHAR END "
                         "DESC NULLS LAST")
        else:
            parts.append(f"{p}{c} DESC NULLS LAST")
    return ", ".join(parts)


# DuckDB statement of the current state: the greatest version per id.
CURRENT_WORKITEMS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {version_order_sql()}) AS _rn
  FROM workitem) WHERE _rn = 1
"""

_WITH_CURRENT = f"WITH cur AS ({CURRENT_WORKITEMS_SQL})\n"

PROJECT_KPIS_SQL = _WITH_CURRENT + """
SELECT projectid, count(*)::BIGINT AS item_count,
       count(*) FILTER (WHERE stage = 'Done')::BIGINT AS done_count,
       count(*) FILTER (WHERE stage IS NOT NULL AND stage <> 'Done')::BIGINT AS open_count,
       count(*) FILTER (WHERE overdue)::BIGINT AS overdue_count,
       sum(story_point) AS total_story_points, sum(hours) AS estimated_time,
       sum(logged_time) AS logged_time
FROM cur GROUP BY projectid
"""

EFFORT_VARIANCE_SQL = _WITH_CURRENT + """
SELECT workitemtypeid, count(*)::BIGINT AS item_count, sum(hours) AS estimated_time,
       sum(coalesce(logged_time, 0) + coalesce(subworkitem_logged_time, 0)) AS logged_total,
       sum(coalesce(logged_time, 0) + coalesce(subworkitem_logged_time, 0)) - coalesce(sum(hours), 0) AS variance
FROM cur GROUP BY workitemtypeid
"""

CUSTOMFIELD_KEY_COUNTS_SQL = _WITH_CURRENT + """
SELECT e.key AS field_key, count(*)::BIGINT AS item_count,
       count(*) FILTER (WHERE e.value IS NULL)::BIGINT AS null_value_count,
       count(*) FILTER (WHERE e.value = '')::BIGINT AS empty_value_count
FROM (SELECT unnest(map_entries(customfields)) AS e FROM cur WHERE customfields IS NOT NULL)
GROUP BY e.key
"""

PROJECT_STATUS_PIVOT_SQL = _WITH_CURRENT + """
SELECT projectid,
       count(*) FILTER (WHERE status = 'Active')::BIGINT AS active,
       count(*) FILTER (WHERE status = 'In-Progress')::BIGINT AS in_progress,
       count(*) FILTER (WHERE status = 'Done')::BIGINT AS done,
       count(*) FILTER (WHERE status = 'Blocked')::BIGINT AS blocked,
       count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN
                        ('Active', 'In-Progress', 'Done', 'Blocked', 'Cancelled'))::BIGINT AS other
FROM cur GROUP BY projectid
"""

TENANT_PROJECT_ROLLUP_SQL = _WITH_CURRENT + """
SELECT 'project' AS level, tenantid, projectid, count(*)::BIGINT AS item_count,
       sum(story_point) AS total_story_points FROM cur GROUP BY tenantid, projectid
UNION ALL
SELECT 'tenant', tenantid, NULL, count(*)::BIGINT, sum(story_point) FROM cur GROUP BY tenantid
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, sum(story_point) FROM cur
"""

STALE_OPEN_ITEMS_SQL = _WITH_CURRENT + """
SELECT id, projectid, stage, last_touched, idle_days FROM (
  SELECT id, projectid, stage, coalesce(updateddate, createddate) AS last_touched,
         CAST(floor((epoch_us(TIMESTAMPTZ '2023-12-01 00:00:00+00')
                     - epoch_us(coalesce(updateddate, createddate))) / 86400000000.0) AS INTEGER) AS idle_days
  FROM cur WHERE stage IS NOT NULL AND stage <> 'Done'
    AND coalesce(updateddate, createddate) IS NOT NULL)
WHERE idle_days >= 30
"""

ASSIGNEE_WORKLOAD_SQL = _WITH_CURRENT + """
SELECT s.assignee, count(*)::BIGINT AS open_items, sum(c.story_point) AS open_story_points,
       count(*) FILTER (WHERE c.overdue)::BIGINT AS overdue_items
FROM workitem_summary s LEFT JOIN cur c ON s.id = c.id
WHERE s.stage IS NOT NULL AND s.stage <> 'Done'
GROUP BY s.assignee
"""

UNASSIGNED_OPEN_ITEMS_SQL = _WITH_CURRENT + """
SELECT id, projectid, stage, updateddate FROM cur
WHERE stage IS NOT NULL AND stage <> 'Done'
  AND id NOT IN (SELECT task_id FROM employee_output WHERE task_id IS NOT NULL)
"""

MANAGER_OPEN_TASKS_SQL = _WITH_CURRENT + """
SELECT m.id, m.manager_name, count(*)::BIGINT AS task_count,
       count(*) FILTER (WHERE c.stage IS NOT NULL AND c.stage <> 'Done')::BIGINT AS open_tasks,
       sum(c.story_point) FILTER (WHERE c.stage IS NOT NULL AND c.stage <> 'Done') AS open_story_points
FROM employee_output e JOIN manager m ON e.id = m.id JOIN cur c ON e.task_id = c.id
GROUP BY m.id, m.manager_name
"""

DUPLICATE_ROW_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT * REPLACE (list_sort(map_entries(customfields)) AS customfields)
           FROM workitem)
SELECT a.id, a.row_count, b.version_count, (a.row_count - b.version_count)::BIGINT AS repeat_count,
       a.latest_update
FROM (SELECT id, count(*)::BIGINT AS row_count, max(updateddate) AS latest_update
      FROM workitem GROUP BY id HAVING count(*) > 1) a
JOIN (SELECT id, count(*)::BIGINT AS version_count FROM v GROUP BY id) b USING (id)
"""

CYCLE_TIME_SQL = """
SELECT id, min(createddate) AS created_at,
       min(updateddate) FILTER (WHERE stage = 'Done' AND updateddate IS NOT NULL) AS done_at,
       (epoch_us(min(updateddate) FILTER (WHERE stage = 'Done' AND updateddate IS NOT NULL))
        - epoch_us(min(createddate))) / 3600000000.0 AS cycle_hours
FROM workitem GROUP BY id
HAVING count(*) FILTER (WHERE stage = 'Done' AND updateddate IS NOT NULL) > 0
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * REPLACE (list_sort(map_entries(customfields)) AS customfields)
           FROM workitem WHERE updateddate IS NOT NULL),
v AS (SELECT * REPLACE (map_from_entries(customfields) AS customfields) FROM d),
o AS (SELECT id, status, row_number() OVER (PARTITION BY id ORDER BY {version_order_sql()}) AS r
      FROM v)
SELECT older.status AS from_status, newer.status AS to_status, count(*)::BIGINT AS transition_count
FROM o AS newer JOIN o AS older ON newer.id = older.id AND older.r = newer.r + 1
GROUP BY 1, 2
"""

# Brute-force DuckDB statement of the daily open points: every day crossed
# with every earlier version, the greatest version per (day, id) kept.
DAILY_OPEN_POINTS_SQL = f"""
WITH w AS (SELECT *, CAST(updateddate AT TIME ZONE 'UTC' AS DATE) AS d
           FROM workitem WHERE updateddate IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM w),
ranked AS (
  SELECT days.day, w.*,
         row_number() OVER (PARTITION BY days.day, w.id ORDER BY {version_order_sql('w')}) AS rn
  FROM days JOIN w ON w.d <= days.day)
SELECT projectid, day,
       count(*) FILTER (WHERE stage IS NOT NULL AND stage <> 'Done')::BIGINT AS open_items,
       coalesce(sum(story_point) FILTER (WHERE stage IS NOT NULL AND stage <> 'Done'), 0.0)
         AS open_story_points
FROM ranked WHERE rn = 1 GROUP BY projectid, day
"""


def hierarchy_depth(spark: SparkSession, tables_dir: str,
                    current_table: str | None = None) -> DataFrame:
    """Depth and top-level ancestor of every current work item (NULL on cycles)."""
    return hierarchy.depth_and_root(current_frame(spark, tables_dir, current_table))


def workitem_hierarchy_rollup(spark: SparkSession, tables_dir: str,
                              current_table: str | None = None) -> DataFrame:
    """Subtree size and total logged time of every current work item."""
    totals = hierarchy.subtree_totals(current_frame(spark, tables_dir, current_table), "logged_time")
    return totals.select("id", "subtree_items",
                         F.col("subtree_total").alias("subtree_logged_time"))


def orphan_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose parent id names no stored work item (any version)."""
    stored = workitems(spark, tables_dir)
    return hierarchy.orphan_parents(versions.latest_per_id(stored), stored.select("id"))

ORPHAN_PARENTS_SQL = _WITH_CURRENT + """
SELECT id, parentid, projectid FROM cur
WHERE parentid IS NOT NULL AND parentid NOT IN (SELECT id FROM workitem)
"""

_ORDERED_VERSIONS = f"""
WITH d AS (SELECT DISTINCT * REPLACE (list_sort(map_entries(customfields)) AS customfields)
           FROM workitem WHERE updateddate IS NOT NULL),
v AS (SELECT * REPLACE (map_from_entries(customfields) AS customfields) FROM d),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {version_order_sql()}) AS r FROM v)
"""

STAGE_DWELL_HOURS_SQL = _ORDERED_VERSIONS + """
SELECT older.projectid, older.stage, count(*)::BIGINT AS span_count,
       sum((epoch_us(newer.updateddate) - epoch_us(older.updateddate)) / 3600000000.0) AS total_hours,
       max((epoch_us(newer.updateddate) - epoch_us(older.updateddate)) / 3600000000.0) AS max_hours,
       avg((epoch_us(newer.updateddate) - epoch_us(older.updateddate)) / 3600000000.0) AS avg_hours
FROM o AS newer JOIN o AS older ON newer.id = older.id AND older.r = newer.r + 1
GROUP BY 1, 2
"""

REOPENED_ITEMS_SQL = _ORDERED_VERSIONS + """
SELECT newer.id, count(*)::BIGINT AS reopen_count, max(newer.updateddate) AS last_reopened_at
FROM o AS newer JOIN o AS older ON newer.id = older.id AND older.r = newer.r + 1
WHERE older.stage = 'Done' AND newer.stage IS NOT NULL AND newer.stage <> 'Done'
GROUP BY newer.id
"""

WEEKLY_DONE_THROUGHPUT_SQL = f"""
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {version_order_sql()}) AS r
  FROM (SELECT * FROM workitem WHERE stage = 'Done' AND updateddate IS NOT NULL))
SELECT projectid, CAST(date_trunc('week', updateddate AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*)::BIGINT AS done_items, sum(story_point) AS done_story_points
FROM (SELECT * FROM firsts f WHERE r = (SELECT max(r) FROM firsts g WHERE g.id = f.id))
GROUP BY 1, 2
"""

ASSIGNEE_THROUGHPUT_SQL = """
WITH done AS (
  SELECT id, min(updateddate) AS done_at FROM workitem
  WHERE stage = 'Done' AND updateddate IS NOT NULL GROUP BY id)
SELECT s.assignee, CAST(date_trunc('week', d.done_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*)::BIGINT AS done_items
FROM workitem_summary s JOIN done d ON s.id = d.id
GROUP BY 1, 2
"""
