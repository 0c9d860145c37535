"""Command-line runner: ``python -m worklens <job> <tables_dir> [--output PATH]``.

Runs one job over the tables in ``tables_dir`` and either prints the first
rows or writes the whole result as Parquet to ``--output`` (replacing it).
``python -m worklens --list`` shows the available jobs.
"""

from __future__ import annotations

import argparse
import sys

from worklens.plans import basics, exports, models, profiles, reports, state, team
from worklens.session import build_session
from worklens.streaming import jobs as streams

JOBS = {
    # Reports and slices
    "kpi_report": reports.kpi_report,
    "kpi_report_by_project": reports.kpi_report_by_project,
    "items_by_assignee_stage": reports.items_by_assignee_stage,
    "top_open_assignees": reports.top_open_assignees,
    "day_slice_report": reports.day_slice_report,
    "daily_status_report": reports.daily_status_report,
    "in_progress_points_report": reports.in_progress_points_report,
    "rolling_hour_kpi": reports.rolling_hour_kpi,
    "filter_recent": reports.filter_recent,
    "manager_day_slice": reports.manager_day_slice,
    "hourly_status_counts": reports.hourly_status_counts,
    # Current state and history
    "current_workitems": state.current_workitems,
    "project_kpis": state.project_kpis,
    "effort_variance_by_type": state.effort_variance_by_type,
    "customfield_key_counts": state.customfield_key_counts,
    "project_status_pivot": state.project_status_pivot,
    "tenant_project_rollup": state.tenant_project_rollup,
    "stale_open_items": state.stale_open_items,
    "assignee_workload": state.assignee_workload,
    "unassigned_open_items": state.unassigned_open_items,
    "manager_open_tasks": state.manager_open_tasks,
    "duplicate_row_audit": state.duplicate_row_audit,
    "status_transition_counts": state.status_transition_counts,
    "cycle_time_per_item": state.cycle_time_per_item,
    "daily_open_points": state.daily_open_points,
    "stage_dwell_hours": state.stage_dwell_hours,
    "reopened_items": state.reopened_items,
    "weekly_done_throughput": state.weekly_done_throughput,
    "assignee_throughput": state.assignee_throughput,
    "hierarchy_depth": state.hierarchy_depth,
    "workitem_hierarchy_rollup": state.workitem_hierarchy_rollup,
    "orphan_parents": state.orphan_parents,
    # Teams
    "join_on_condition": team.join_on_condition,
    "join_drop_key": team.join_drop_key,
    "join_three_way": team.join_three_way,
    "manager_join_chain": team.manager_join_chain,
    "tasks_per_rank": team.tasks_per_rank,
    # Profiling
    "approx_distinct_contributors": profiles.approx_distinct_contributors,
    "exact_distinct_contributors": profiles.exact_distinct_contributors,
    "story_point_quantiles": profiles.story_point_quantiles,
    "frequent_projects": profiles.frequent_projects,
    "due_date_validation": profiles.due_date_validation,
    "raw_field_profile": profiles.raw_field_profile,
    # Loads and exports
    "hourly_kpi_export": exports.hourly_kpi_export,
    "sql_kpi_export": exports.sql_kpi_export,
    "partitioned_day_export": exports.partitioned_day_export,
    "read_with_retry": exports.read_workitems_with_retry,
    "typed_workitem_load": exports.typed_workitem_load,
    "incremental_extract": exports.incremental_extract,
    "upsert_latest_by_id": exports.upsert_latest_by_id,
    # Streams (run until caught up)
    "stream_typed_ingest": streams.stream_typed_ingest,
    "stream_hourly_status_counts": streams.stream_hourly_status_counts,
    "stream_kpi_report": streams.stream_kpi_report,
    "stream_dedup_batch": streams.stream_dedup_batch,
    "stream_upsert_batches": streams.stream_upsert_batches,
    # Models
    "overdue_risk_model": models.overdue_risk_model,
    "hours_estimate_model": models.hours_estimate_model,
    # Single operators
    "distinct_rows": basics.distinct_rows,
    "merge_distinct": basics.merge_distinct,
    "typed_ingest": basics.typed_ingest,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m worklens", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replaces it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: the environment's")
    parser.add_argument("--checkpoint-dir",
                        help="shared folder for checkpoints, staging and default outputs "
                             "(when the session does not name one)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, app_name=f"worklens-{args.job}", conf=conf)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
