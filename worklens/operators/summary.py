"""The work-item summary kept in line with the items' state, and checks of how tables refer to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["id", "workitemid", "projectid", "stage", "assignee"]

#: Columns that hold the values of another table's column.
REFERENCES = {
    "employee_output.id": "manager.id",
    "manager_rank.id": "manager.id",
    "manager_rank.rank": "rank_grade.rank",
    "employee_output.task_id": "workitem.id",
    "workitem_summary.id": "workitem.id",
    "workitem_effort.id": "workitem.id",
}


def refreshed_summary(summary: DataFrame, current: DataFrame) -> DataFrame:
    """The summary with the current state of its items, and rows for items it lacks.

    Each (id, assignee) stays, also one without an assignee beside a named one. Rows whose id has no
    item stay as they are. Exact repeats collapse. Running again on the result changes nothing.
    """
    old = summary.select(*SUMMARY_COLUMNS).distinct().alias("old")
    state = current.select(*SUMMARY_COLUMNS[:-1], F.lit(True).alias("stored")).alias("state")
    both = old.join(state, F.col("old.id") == F.col("state.id"), "full")
    known = F.col("state.stored").isNotNull()
    fields = [F.when(known, F.col(f"state.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in SUMMARY_COLUMNS[:-1]]
    return both.select(*fields, F.col("old.assignee")).distinct()


def reference_audit(tables: dict[str, DataFrame], references: dict[str, str] = REFERENCES) -> DataFrame:
    """Per reference: rows, NULLs, rows without a counterpart, and the different values among those.

    Each table is read once. Values are counted before they meet, so a value that many
    rows share is one row in the join. A NULL of the target counts for nothing.
    """
    def values(columns: dict[str, str]) -> DataFrame:
        """(name, value, n) of the named columns; ``columns`` gives each its label."""
        parts = []
        for table in dict.fromkeys(c.split(".")[0] for c in columns):
            held = F.array(*[F.struct(F.lit(label).alias("name"), F.col(c.split(".")[1]).cast("string").alias("value"))
                             for c, label in columns.items() if c.split(".")[0] == table])
            parts.append(tables[table].select(F.inline(held)))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))

    spark = next(iter(tables.values())).sparkSession
    pairs = spark.createDataFrame(list(references.items()), "source string, target string")
    held = values({c: c for c in references}).withColumnRenamed("name", "source").join(F.broadcast(pairs), "source")
    targets = values({c: c for c in references.values()}).select(F.col("name").alias("target"), "value", F.lit(True).alias("found"))
    matched = held.join(targets, ["target", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("found").isNull()
    counts = matched.groupBy("source").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_count"), F.count_if(orphan).alias("orphan_values"))
    numbers = ["row_count", "null_count", "orphan_count", "orphan_values"]
    return pairs.join(counts, "source", "left").select(
        "source", "target", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers])
