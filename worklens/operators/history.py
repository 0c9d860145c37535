"""Version history of work items: what followed what, for how long, and what changed.

Versions are ordered as :func:`worklens.functions.rows.version_order` says. All
versions of an item meet in one task, and only the stored columns travel there.
An item with very many versions is spread over many tasks instead, a day in each;
its days are numbered and paired first, and their ends are then joined up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.functions.rows import distinct_rows, sorted_json, version_order, version_order_key

MICROS_PER_HOUR = 3_600_000_000.0
#: An item with this many rows is spread over tasks by day.
MANY_ROWS = 100_000


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from one time to another, with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def _day(time: Column | str) -> Column:
    """Day number of a time; rows without a time come before all days."""
    return F.coalesce(F.unix_date(F.to_date(time)), F.lit(-(1 << 30)))


def gathered(df: DataFrame, key: str = "id", time_column: str = "updateddate") -> DataFrame:
    """The distinct rows of ``df`` that have a ``key``, with their ``_part``; each key and part is in one task.

    ``_part`` is the day of the rows of a key with ``MANY_ROWS`` or more, else NULL.
    """
    df = df.where(F.col(key).isNotNull())
    # No more than one key for every MANY_ROWS rows, so they can be broadcast.
    many = F.broadcast(df.groupBy(F.col(key).alias("_many")).agg(F.count(F.lit(1)).alias("_rows"))
                       .where(F.col("_rows") >= MANY_ROWS).select("_many"))
    same = F.col(key) == F.col("_many")
    few = df.join(many, same, "left_anti").withColumn("_part", F.lit(None).cast("int"))
    # Copies of a row collapse before they meet, as there may be very many.
    spread = distinct_rows(df.join(many, same, "left_semi")).withColumn("_part", _day(time_column))
    return distinct_rows(few.unionByName(spread).repartition(key, "_part"))


def chained(rows: DataFrame, carried: list[str], key: str = "id", time_column: str = "updateddate",
            order: list[Column] | None = None) -> DataFrame:
    """The distinct ``rows`` with ``version_no`` (from 1 per ``key``), ``prev`` and ``next_time``.

    ``prev`` holds the ``carried`` columns of the row before, ``next_time`` a struct with
    the time ``at`` of the row after; each is NULL where there is no such row.
    ``order`` has to sort by time first; by default it is the order of versions.
    Rows that have a ``_part`` already are taken as :func:`gathered` left them.
    """
    order = order or version_order(rows, time_column)
    if "_part" not in rows.columns:
        rows = gathered(rows, key, time_column)
    held = F.struct(*[F.col(c) for c in carried])
    at = F.struct(F.col(time_column).alias("at"))
    in_part = Window.partitionBy(key, "_part").orderBy(*order)
    placed = rows.select("*", F.row_number().over(in_part).alias("_place"), F.lag(held).over(in_part).alias("_prev"),
                         F.lead(at).over(in_part).alias("_next"))
    days = rows.where(F.col("_part").isNotNull()).groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(at).alias("_first"),
        F.max_by(held, F.struct(*[c.alias(f"_c{i}") for i, c in enumerate(order)])).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_part")
    days = days.select(
        F.col(key).alias("_key"), F.col("_part").alias("_on"), F.lag("_last").over(by_day).alias("_last_before"),
        F.lead("_first").over(by_day).alias("_first_after"),
        (F.sum("_rows").over(by_day) - F.col("_rows")).alias("_before")).repartition("_key", "_on")
    joined = placed.join(days, (placed[key] == days["_key"]) & (placed["_part"] == days["_on"]), "left")
    return joined.select(
        *[placed[c] for c in rows.columns], (F.coalesce("_before", F.lit(0)) + F.col("_place")).alias("version_no"),
        F.coalesce("_prev", "_last_before").alias("prev"), F.coalesce("_next", "_first_after").alias("next_time"))


def version_history(df: DataFrame) -> DataFrame:
    """Every distinct version with its number and the time span in which it was valid.

    The last version of an id is current and has no ``valid_to``. Versions that share
    a time are all kept; all but the last of them are valid for no time at all.
    """
    return chained(df, ["id"]).select(
        *df.columns, "version_no", F.col("updateddate").alias("valid_from"), F.col("next_time.at").alias("valid_to"),
        F.col("next_time").isNull().alias("is_current"))


def plain_number(value: Column) -> Column:
    """A double as text with at least one decimal, without an exponent or needless zeros."""
    text = value.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$|[.-]", ""), "(?<=.)0+$", "")
    whole = F.rpad(F.left(digits, exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substr(digits, exponent + 2)
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), text).when(exponent < 0, small).otherwise(large)


def value_text(value: Column, dtype: T.DataType) -> Column:
    """A value of any work-item column as text; NULL stays NULL. Times are UTC in a UTC session."""
    if isinstance(dtype, T.MapType):
        return sorted_json(value)
    return plain_number(value) if isinstance(dtype, T.DoubleType) else value.cast("string")


def field_changes(df: DataFrame, ignored: tuple[str, ...] = ("id", "updateddate", "updatedby")) -> DataFrame:
    """One row for each column in which a version differs from the one before it.

    NULL equals NULL and differs from any value; text is compared exactly, maps as
    sets of pairs. Versions that differ in ``ignored`` columns only give no row.
    """
    fields = [f for f in df.schema.fields if f.name not in ignored]
    versions = chained(df, [f.name for f in fields]).where("prev is not null")

    def change(field: T.StructField) -> Column:
        new, old = F.col(field.name), F.col("prev")[field.name]
        same = (sorted_json(new).eqNullSafe(sorted_json(old)) if isinstance(field.dataType, T.MapType) else new.eqNullSafe(old))
        return F.when(~same, F.struct(F.lit(field.name).alias("field"), value_text(old, field.dataType).alias("old_value"),
                                      value_text(new, field.dataType).alias("new_value")))

    changes = F.filter(F.array(*[change(f) for f in fields]), lambda c: c.isNotNull())
    return versions.select("id", "version_no", F.col("updateddate").alias("changed_at"), F.col("updatedby").alias("changed_by"),
                           F.inline(changes))


def stage_stays(df: DataFrame) -> DataFrame:
    """(projectid, stage, hours) of every ended stay of an item in a stage.

    A stay is a longest run of consecutive versions with one project and stage. It lasts
    until the version after the run; an item's last run has not ended.
    """
    place = ["projectid", "stage", "updateddate"]
    versions = chained(df.where("updateddate is not null"), place)
    starts = versions.where("prev is null or not (prev.projectid <=> projectid and prev.stage <=> stage)").select(
        "id", *place, "version_no", "_part")
    ended = chained(starts, place, order=[F.col("updateddate"), F.col("version_no")]).where("prev is not null")
    return ended.select("prev.projectid", "prev.stage", hours_between("prev.updateddate", "updateddate").alias("hours"))


def stage_dwell_median(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per project and stage: ended stays and their median hours, within 1 / ``accuracy`` of the ranks."""
    return stage_stays(df).groupBy("projectid", "stage").agg(
        F.count(F.lit(1)).alias("stay_count"), F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"))


def handovers(assignments: DataFrame, df: DataFrame) -> DataFrame:
    """Each assignment with its task's stage at that time (``seen``, ``stage``) and next update (``next_at``).

    Versions and assignments of a task are laid on one time line. Within a day, the
    last version before and the first one after an assignment are its neighbours
    there; where the day has none, the nearest other day with a version has it.
    """
    latest = (df.where("updateddate is not null").groupBy("id", F.col("updateddate").alias("at"))
              .agg(F.max_by(F.struct("stage"), version_order_key(df)).alias("version")))
    # Assignments without a task have a time line for each manager, as they find nothing there.
    line = F.coalesce("task_id", F.concat(F.lit("no task of "), F.col("id").cast("string")))
    handed = assignments.select(
        line.alias("task"), F.col("task_id").isNotNull().alias("named"), F.col("assigned_at").alias("at"),
        F.lit(None).cast("struct<stage: string>").alias("version"), F.col("id").alias("manager"), F.lit(True).alias("handed"))
    stored = latest.select(F.col("id").alias("task"), F.lit(True).alias("named"), "at", "version",
                           F.lit(None).cast("bigint").alias("manager"), F.lit(False).alias("handed"))
    line = stored.unionByName(handed).withColumn("day", _day("at"))
    # At the same time a version comes before an assignment, which then sees it.
    in_day = Window.partitionBy("task", "named", "day").orderBy("at", "handed")
    version_at = F.when(~F.col("handed"), F.col("at"))
    placed = line.select(
        "*", F.last("version", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.min(version_at).over(in_day.rowsBetween(1, Window.unboundedFollowing)).alias("after")).where("handed")
    by_day = Window.partitionBy("task", "named").orderBy("day")
    days = line.groupBy("task", "named", "day").agg(
        F.max_by("version", version_at).alias("last"), F.min(version_at).alias("first"))
    days = days.select(
        "task", "named", "day",
        F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before"),
        F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("first_after"))
    version = F.coalesce("before", "last_before")
    return placed.join(days, ["task", "named", "day"]).select(
        F.col("manager").alias("id"), F.col("at").alias("assigned_at"), version.isNotNull().alias("seen"),
        version["stage"].alias("stage"), F.coalesce("after", "first_after").alias("next_at"))


def handover_report(assignments: DataFrame, df: DataFrame, done_stage: str = "Done") -> DataFrame:
    """Per manager: tasks handed over, done or unseen by then, updated later, and the mean hours until then."""
    hours = hours_between("assigned_at", "next_at")
    return handovers(assignments, df).groupBy("id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.count_if(F.coalesce(F.col("stage") == F.lit(done_stage), F.lit(False))).alias("done_at_handover"),
        F.count_if(~F.col("seen")).alias("unseen_at_handover"),
        F.count("next_at").alias("updated_later"), F.avg(hours).alias("average_hours_to_update"))
