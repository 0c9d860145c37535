"""Jobs that keep the summary and the current state up to date, and that run a caller's own SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import quality
from worklens.operators.kpis import kpi_report
from worklens.operators.summary import REFERENCES, reference_audit, refreshed_summary
from worklens.operators.versions import latest_per_id
from worklens.plans.state import CURRENT_WORKITEMS_SQL, current_frame
from worklens.session import new_run_path, use_utc
from worklens.sources.sinks import materialize, overwrite_table, read_back, replace_table
from worklens.sources.storage import path_exists
from worklens.sources.tables import read_table, table_path

TABLES = ["workitem", "workitem_batch", "workitem_summary", "workitem_raw", "workitem_effort", "manager", "employee_output",
          "manager_rank", "rank_grade"]

OPEN_TASKS_BY_GRADE = """
SELECT g.rank_name, s.projectid, COUNT(*) AS open_tasks, COUNT(DISTINCT e.id) AS managers
FROM employee_output e JOIN manager_rank r ON r.id = e.id JOIN rank_grade g ON g.rank = r.rank
JOIN workitem_summary s ON s.id = e.task_id
WHERE s.stage <> :done GROUP BY g.rank_name, s.projectid
"""


def audit_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows refer to something that the other table lacks."""
    names = {c.split(".")[0] for pair in REFERENCES.items() for c in pair}
    return reference_audit({name: read_table(spark, tables_dir, name) for name in sorted(names)})


def caller_sql_report(spark: SparkSession, tables_dir: str, query: str = OPEN_TASKS_BY_GRADE,
                      values: dict[str, object] | None = None) -> DataFrame:
    """The result of any SQL query, which names the tables in the folder as they are called there.

    ``values`` fills the query's ``:name`` markers. They are bound, not pasted into the text. Views that the
    session has under the tables' names are put back afterwards.
    """
    use_utc(spark)
    values = {"done": "Done"} if values is None else values
    views = {view.name for view in spark.catalog.listTables() if view.isTemporary}
    names = [name for name in TABLES if path_exists(spark, table_path(tables_dir, name))]
    own = {name: spark.table(name) for name in names if name in views}
    try:
        for name in names:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        return spark.sql(query, args=values)
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
        for name, view in own.items():
            view.createOrReplaceTempView(name)


def summary_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring the summary table at ``target`` in line with the items' current state; returns it read back.

    The new contents are staged before the table is replaced. Without a target, the summary in
    ``tables_dir`` is left alone and the result goes to a new folder.
    """
    use_utc(spark)
    stored = read_back(spark, target) if target else read_table(spark, tables_dir, "workitem_summary")
    result = refreshed_summary(stored, current_frame(spark, tables_dir))
    if target:
        return replace_table(spark, result, target, new_run_path(spark, "staging", "summary"), result.schema)
    target = new_run_path(spark, "workitem_summary")
    overwrite_table(result, target)
    return read_back(spark, target, result.schema)


def refresh_all(read: Callable[[str], DataFrame], write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Take in raw records and the change batch, refresh state and summary, and report KPIs.

    ``read`` gives a table by name and ``write`` replaces one. Written are ``workitem_rejects`` (raw records
    as they came), ``current_workitems``, ``workitem_summary`` and ``kpi_report``. Results are staged before they
    are written, so ``write`` may replace what ``read`` reads, and a second run gives the same report.
    """
    raw = quality.conform(read("workitem_raw"))
    stored = read("workitem")
    incoming = read("workitem_batch").select(*stored.columns).unionByName(quality.accepted_rows(raw))
    current = materialize(latest_per_id(stored.unionByName(incoming)), "current")
    summary = materialize(refreshed_summary(read("workitem_summary"), current), "summary")
    report = materialize(kpi_report(summary), "kpi_report")
    write(quality.rejected_rows(raw), "workitem_rejects")
    write(current, "current_workitems")
    write(summary, "workitem_summary")
    write(report, "kpi_report")
    return report


def nightly_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """:func:`refresh_all` from the tables in one folder to tables in another; returns the KPI report."""
    use_utc(spark)
    target = target or new_run_path(spark, "nightly")
    return refresh_all(lambda name: read_table(spark, tables_dir, name), lambda df, name: overwrite_table(df, table_path(target, name)))


# DuckDB statements of the same results, for tests.
OPEN_TASKS_BY_GRADE_SQL = OPEN_TASKS_BY_GRADE.replace(":done", "'Done'")

SUMMARY_REFRESH_SQL = f"""
WITH cur AS ({CURRENT_WORKITEMS_SQL})
SELECT DISTINCT c.id, c.workitemid, c.projectid, c.stage, s.assignee FROM cur c LEFT JOIN workitem_summary s ON s.id = c.id
UNION ALL SELECT DISTINCT id, workitemid, projectid, stage, assignee FROM workitem_summary WHERE id NOT IN (SELECT id FROM workitem)
"""

REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{target}' AS target, count(*) AS row_count, count(*) FILTER (WHERE v IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE orphan) AS orphan_count, count(DISTINCT v) FILTER (WHERE orphan) AS orphan_values FROM (SELECT {source} AS v, "
    f"{source} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target.split('.')[0]} t WHERE t.{target.split('.')[1]} = {source}) AS orphan "
    f"FROM {source.split('.')[0]})" for source, target in REFERENCES.items())
