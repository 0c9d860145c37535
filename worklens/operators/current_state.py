"""KPIs over the current state of work items (one latest row per id).

Every function takes the current-state table (see
:func:`worklens.operators.versions.latest_per_id`) and is a plain grouped
aggregate: counts are conditional counts evaluated in one pass, never one
scan per metric.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.functions import timeslices as ts
from worklens.operators.kpis import is_done, is_open
from worklens.sources.schema import KNOWN_STATUSES


def _count_if(condition) -> F.Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def project_kpis(current: DataFrame) -> DataFrame:
    """Per project: items, done, open, overdue, story points, estimated and logged hours."""
    stage = F.col("stage")
    return current.groupBy("projectid").agg(
        F.count(F.lit(1)).alias("item_count"),
        _count_if(is_done(stage)).alias("done_count"),
        _count_if(is_open(stage)).alias("open_count"),
        _count_if(F.col("overdue")).alias("overdue_count"),
        F.sum("story_point").alias("total_story_points"),
        F.sum("hours").alias("estimated_time"),
        F.sum("logged_time").alias("logged_time"))


def effort_variance_by_type(current: DataFrame) -> DataFrame:
    """Estimated against logged hours per work-item type.

    logged_total adds own and sub-item logged time (NULL as 0); variance is
    logged_total minus the estimate (a NULL estimate counting as 0).
    """
    logged = F.coalesce(F.col("logged_time"), F.lit(0.0)) + \
        F.coalesce(F.col("subworkitem_logged_time"), F.lit(0.0))
    agg = current.groupBy("workitemtypeid").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("hours").alias("estimated_time"),
        F.sum(logged).alias("logged_total"))
    return agg.withColumn(
        "variance", F.col("logged_total") - F.coalesce(F.col("estimated_time"), F.lit(0.0)))


def customfield_key_counts(current: DataFrame, column: str = "customfields") -> DataFrame:
    """Per custom-field key: items carrying it, and how many leave it NULL or empty.

    Keys are compared exactly ('team ' is not 'team'); NULL and empty maps
    contribute nothing.
    """
    entries = current.select(F.explode(F.col(column)).alias("field_key", "value"))
    return entries.groupBy("field_key").agg(
        F.count(F.lit(1)).alias("item_count"),
        _count_if(F.col("value").isNull()).alias("null_value_count"),
        _count_if(F.col("value") == F.lit("")).alias("empty_value_count"))


def _status_column_name(status: str) -> str:
    return status.lower().replace("-", "_")


def project_status_pivot(current: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Per project, one count column per known status plus ``other`` for the rest.

    Statuses match exactly; NULL and variant spellings fall into ``other``.
    """
    statuses = statuses or KNOWN_STATUSES
    status = F.col("status")
    known = F.coalesce(status.isin(statuses), F.lit(False))
    aggs = [_count_if(status == F.lit(s)).alias(_status_column_name(s)) for s in statuses]
    aggs.append(F.count_if(~known).alias("other"))
    return current.groupBy("projectid").agg(*aggs)


def tenant_project_rollup(current: DataFrame) -> DataFrame:
    """Items and story points per (tenant, project), per tenant, and in total.

    A rollup in one aggregation; ``grouping_id`` tells subtotal rows from
    groups whose key is NULL. The grand total is present even on empty input.
    """
    rolled = current.rollup("tenantid", "projectid").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("story_point").alias("total_story_points"))
    level = (F.when(F.col("_g") == 0, F.lit("project"))
             .when(F.col("_g") == 1, F.lit("tenant")).otherwise(F.lit("all")))
    rows = rolled.select(level.alias("level"), "tenantid", "projectid", "item_count",
                         "total_story_points")
    empty_total = current.sparkSession.createDataFrame(
        [("all", None, None, 0, None)],
        "level string, tenantid string, projectid string, item_count bigint, "
        "total_story_points double")
    return (rows.unionByName(empty_total)
            .groupBy("level", "tenantid", "projectid")
            .agg(F.sum("item_count").alias("item_count"),
                 F.sum("total_story_points").alias("total_story_points")))


_MICROS_PER_DAY = 86_400_000_000


def stale_open_items(current: DataFrame, as_of: str | datetime, idle_days: int = 30) -> DataFrame:
    """Open items not touched for at least ``idle_days`` whole days before ``as_of``.

    last_touched is updateddate, else createddate; items without either are
    skipped. idle_days is the floor of the elapsed whole days, computed in
    exact integer microseconds.
    """
    as_of_dt = ts.parse_local_datetime(as_of)
    last = F.coalesce(F.col("updateddate"), F.col("createddate"))
    elapsed = F.unix_micros(ts.ts_literal(as_of_dt, T.TimestampType())) - F.unix_micros(last)
    days = (elapsed - F.pmod(elapsed, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    out = current.where(is_open(F.col("stage")) & last.isNotNull()).select(
        "id", "projectid", "stage", last.alias("last_touched"),
        days.cast(T.LongType()).alias("_idle"))
    return (out.where(F.col("_idle") >= F.lit(idle_days))
            .select("id", "projectid", "stage", "last_touched",
                    F.col("_idle").cast(T.IntegerType()).alias("idle_days")))


def assignee_workload(summary: DataFrame, current: DataFrame) -> DataFrame:
    """Per assignee: open summary rows, their current story points and overdue count.

    Only the three needed columns of the current state enter the join, and
    the join key (work-item id) is near unique on both sides.
    """
    open_rows = summary.where(is_open(F.col("stage"))).select("id", "assignee")
    cur = current.select(F.col("id").alias("_cid"), "story_point", "overdue")
    joined = open_rows.join(cur, open_rows["id"] == cur["_cid"], "left")
    return joined.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.sum("story_point").alias("open_story_points"),
        _count_if(F.col("overdue")).alias("overdue_items"))
