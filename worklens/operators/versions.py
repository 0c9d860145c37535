"""Versions of work items: current state, merges, upserts and change history.

The work-item table is an append log: later versions of an item repeat its
``id`` with a later ``updateddate``. The order of two versions is
``updateddate`` (NULL oldest), then every column left to right (see
:func:`worklens.functions.rows.version_order_key`), so "the latest version"
is always one well-defined row, whatever order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.functions.rows import (distinct_rows, map_columns, restore_maps,
                                     version_order_key, with_comparable_maps)
from worklens.operators.history import chained
from worklens.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from worklens.operators.kpis import is_open


def latest_per_id(df: DataFrame, key: str = "id", time_column: str = "updateddate") -> DataFrame:
    """One row per ``key``: its greatest version, output unchanged.

    The ordering key is itself the whole row (maps as sorted JSON text, turned
    back into maps afterwards), so one ``max`` per id picks the winner. The
    aggregate has a map-side partial step: many copies or versions of one id
    are reduced inside each task before the shuffle, and a hot id never lands
    whole in one task.
    """
    order = version_order_key(df, time_column)
    best = df.groupBy(key).agg(F.max(order).alias("_latest"))
    return best.select([
        (F.from_json(F.col(f"_latest._c{i}"), f.dataType) if isinstance(f.dataType, T.MapType)
         else F.col(f"_latest._c{i}")).alias(f.name)
        for i, f in enumerate(df.schema.fields)])


def merge_distinct(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """DISTINCT(target UNION ALL incoming), matched by position.

    No key: a changed row with an existing id stays beside the old one, and
    repeats inside either input collapse. Maps are compared as sets.
    """
    return distinct_rows(target.union(incoming))


def unseen_rows(target: DataFrame, incoming: DataFrame,
                max_broadcast_ids: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct incoming rows that equal no target row (NULL equal to NULL).

    A target row can only equal an incoming row with the same id, so the
    target is first cut down to the ids of the batch (a broadcast semi-join
    when the batch's ids are few enough, counted first) before the
    set difference; the bulk of the target is only scanned, never shuffled.
    """
    maps = map_columns(incoming)
    inc = with_comparable_maps(incoming)
    ids, _ = bounded_broadcast(inc.select("id").distinct(), max_broadcast_ids)
    stored = with_comparable_maps(target)
    relevant = stored.join(ids, stored["id"].eqNullSafe(ids["id"]), "left_semi")
    return restore_maps(inc.subtract(relevant), maps)


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str = "id",
                  max_broadcast_ids: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Upsert ``incoming`` rows into a one-row-per-id ``current`` table.

    For every id the greatest version wins, stored or incoming. Ids the batch
    does not touch pass through unchanged without a shuffle when the batch's
    ids can be broadcast (checked by counting); otherwise everything is
    re-reduced with :func:`latest_per_id`. Idempotent: applying a batch twice
    changes nothing.
    """
    incoming = incoming.select(*current.columns)
    ids, small = bounded_broadcast(incoming.select(key).distinct(), max_broadcast_ids)
    if not small:
        return latest_per_id(current.unionByName(incoming), key)
    untouched = current.join(ids, key, "left_anti")
    touched = current.join(ids, key, "left_semi")
    return untouched.unionByName(latest_per_id(touched.unionByName(incoming), key))


def duplicate_audit(df: DataFrame, key: str = "id", time_column: str = "updateddate") -> DataFrame:
    """Per id stored more than once: rows, distinct versions, exact repeats, latest update."""
    cols = with_comparable_maps(df)
    versions = cols.groupBy(*cols.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.max(time_column).alias("latest_update"))
    return (per_id.where(F.col("row_count") > 1)
            .select(key, "row_count", "version_count",
                    (F.col("row_count") - F.col("version_count")).alias("repeat_count"),
                    "latest_update"))


def status_transitions(df: DataFrame, key: str = "id", time_column: str = "updateddate",
                       status_column: str = "status") -> DataFrame:
    """Counts of (from_status, to_status) between consecutive distinct versions of an id.

    Exact repeats collapse first, rows without ``time_column`` are
    left out, and versions are ordered as :func:`latest_per_id` orders them.
    """
    pairs = consecutive_versions(df, [status_column], key, time_column)
    return (pairs.groupBy(F.col(f"prev.{status_column}").alias("from_status"),
                          F.col(status_column).alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transition_count")))


def cycle_time(df: DataFrame, key: str = "id", done_stage: str = "Done") -> DataFrame:
    """Hours from creation to the first version whose stage is exactly ``done_stage``."""
    done = (F.col("stage") == F.lit(done_stage)) & F.col("updateddate").isNotNull()
    per_id = df.groupBy(key).agg(
        F.min(F.col("createddate")).alias("created_at"),
        F.min(F.when(done, F.col("updateddate"))).alias("done_at"))
    hours = (F.unix_micros("done_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (per_id.where(F.col("done_at").isNotNull())
            .select(key, "created_at", "done_at", hours.alias("cycle_hours")))


# Exact decimal used to add and subtract story points without rounding drift.
_POINTS = T.DecimalType(38, 12)


def daily_open_points(df: DataFrame, max_day) -> DataFrame:
    """Per project and day: open items and open story points as of the end of the day.

    ``max_day`` is the last day to report (the UTC date of the latest update).
    For every id only its last version of each day matters; each such version
    holds from its day until the id's next one. Its contribution is added on
    the first day and subtracted on the day it is replaced; a running sum per
    project over the days with changes gives the level, which then holds
    until the project's next change day. The work is linear in the number of
    versions, the table is scanned once, and no id is crossed with the
    calendar; only the output rows (project x day) are generated.
    """
    order = version_order_key(df)
    opened = is_open(F.col("stage"))
    zero = F.lit(0).cast(_POINTS)
    rows = df.where(F.col("updateddate").isNotNull()).select(
        "id", F.to_date("updateddate").alias("day"),
        F.struct(
            F.col("projectid"),
            opened.cast("long").alias("open"),
            F.when(opened, F.coalesce(F.col("story_point").cast(_POINTS), zero))
             .otherwise(zero).alias("points"),
        ).alias("v"),
        order.alias("o"))
    day_end = rows.groupBy("id", "day").agg(F.max_by("v", "o").alias("v"))
    nxt = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    spans = day_end.select("v.projectid", "day", nxt.alias("next_day"), "v.open", "v.points")
    changes = F.array(
        F.struct(F.col("day").alias("day"), F.lit(1).cast("long").alias("d_items"),
                 F.col("open").alias("d_open"), F.col("points").alias("d_points")),
        F.when(F.col("next_day").isNotNull(), F.struct(
            F.col("next_day").alias("day"), F.lit(-1).cast("long").alias("d_items"),
            (-F.col("open")).alias("d_open"), (-F.col("points")).alias("d_points"))))
    events = spans.select("projectid", F.explode(changes).alias("e")).where(F.col("e").isNotNull())
    deltas = (events.groupBy("projectid", F.col("e.day").alias("day"))
              .agg(F.sum("e.d_items").alias("d_items"), F.sum("e.d_open").alias("d_open"),
                   F.sum("e.d_points").alias("d_points")))
    by_day = Window.partitionBy("projectid").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        "projectid", "day",
        F.lead("day").over(by_day).alias("next_change"),
        F.sum("d_items").over(running).alias("items"),
        F.sum("d_open").over(running).alias("open_items"),
        F.sum("d_points").over(running).alias("points"))
    last = F.coalesce(F.date_sub(F.col("next_change"), 1), F.lit(max_day).cast("date"))
    return levels.where(F.col("items") > 0).select(
        "projectid", F.explode(F.sequence(F.col("day"), last)).alias("day"),
        F.col("open_items").cast("long").alias("open_items"),
        F.col("points").cast("double").alias("open_story_points"))


def consecutive_versions(df: DataFrame, carried: list[str], key: str = "id",
                         time_column: str = "updateddate") -> DataFrame:
    """Each distinct version with a time, next to the version just before it.

    Output: ``key``, the ``carried`` columns of the later version and
    ``prev`` (a struct of the earlier version's ``carried`` columns); the
    first version of an id has no row. Exact repeats collapse first;
    see :func:`worklens.operators.history.gathered` for hot ids.
    """
    return (chained(df.where(F.col(time_column).isNotNull()), carried, key, time_column).where(F.col("prev").isNotNull())
            .select(key, *[c for c in carried if c != key], "prev"))


def stage_dwell(df: DataFrame, key: str = "id", time_column: str = "updateddate") -> DataFrame:
    """Hours items spend in each stage, per project and stage.

    Every distinct version holds its stage from its own time until the next
    version of the same id; the latest version of an id is still running
    and is not counted. Stage and project are those of the holding version.
    """
    pairs = consecutive_versions(df, ["projectid", "stage", time_column], key, time_column)
    hours = ((F.unix_micros(time_column) - F.unix_micros(f"prev.{time_column}"))
             / F.lit(3_600_000_000.0))
    return (pairs.groupBy(F.col("prev.projectid").alias("projectid"),
                          F.col("prev.stage").alias("stage"))
            .agg(F.count(F.lit(1)).alias("span_count"),
                 F.sum(hours).alias("total_hours"),
                 F.max(hours).alias("max_hours"))
            .withColumn("avg_hours", F.col("total_hours") / F.col("span_count")))


def reopened_items(df: DataFrame, key: str = "id", time_column: str = "updateddate",
                   done_stage: str = "Done") -> DataFrame:
    """Items whose consecutive versions go from exactly ``done_stage`` back to an open stage."""
    pairs = consecutive_versions(df, ["stage", time_column], key, time_column)
    reopen = (F.col("prev.stage") == F.lit(done_stage)) & is_open(F.col("stage"))
    return (pairs.where(F.coalesce(reopen, F.lit(False))).groupBy(key)
            .agg(F.count(F.lit(1)).alias("reopen_count"),
                 F.max(time_column).alias("last_reopened_at")))


def weekly_done_throughput(df: DataFrame, key: str = "id", done_stage: str = "Done") -> DataFrame:
    """Per project and ISO week (starting Monday, UTC): items whose first Done version falls in it.

    The first Done version of an id is its smallest version (in version
    order) with stage exactly ``done_stage`` and a time; its project and
    story points are the ones counted.
    """
    order = version_order_key(df)
    done = (F.col("stage") == F.lit(done_stage)) & F.col("updateddate").isNotNull()
    first = df.groupBy(key).agg(F.min(F.when(done, order)).alias("_f"))
    fields = {f.name: i for i, f in enumerate(df.schema.fields)}
    rows = first.where(F.col("_f").isNotNull()).select(
        F.col(f"_f._c{fields['projectid']}").alias("projectid"),
        F.to_date(F.date_trunc("week", F.col("_f._t"))).alias("week_start"),
        F.col(f"_f._c{fields['story_point']}").alias("story_point"))
    return rows.groupBy("projectid", "week_start").agg(
        F.count(F.lit(1)).alias("done_items"), F.sum("story_point").alias("done_story_points"))


def assignee_throughput(summary: DataFrame, df: DataFrame, done_stage: str = "Done") -> DataFrame:
    """Per summary assignee and ISO week (Monday, UTC): items first reaching Done that week.

    Every summary row counts once under its assignee (NULL is a group of its
    own), matched by id to the item's first Done time from the stored
    versions; rows whose item never reached Done are left out. The stored
    versions are reduced to one row per id before the join.
    """
    done = cycle_time(df, done_stage=done_stage).select(
        F.col("id").alias("_done_id"), F.to_date(F.date_trunc("week", "done_at")).alias("week_start"))
    rows = summary.select("id", "assignee")
    return (rows.join(done, rows["id"] == done["_done_id"], "inner")
            .groupBy("assignee", "week_start").agg(F.count(F.lit(1)).alias("done_items")))
