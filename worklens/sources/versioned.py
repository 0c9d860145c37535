"""Versioned Parquet tables: epoch partitions and a merge-on-read current state.

Plain Parquet has no row-level update, so two layouts stand in for one:

* **Epoch tables** (``<root>/epoch=<n>``) hold one complete version per
  epoch. Writing an epoch replaces only that partition, so rewriting an
  epoch from the same input (a replay) is harmless, and readers take the
  newest committed epoch.
* **The current-state table** (one row per work-item id) is kept
  merge-on-read::

      <root>/base/epoch=<k>     the state with every change group up to k folded in
                                (k = -1: the initial state)
      <root>/changes/batch=<n>  the change rows of group n, as they arrived

  An upsert only records its change rows, so it costs in proportion to the
  batch, not to the table. Readers take the newest base and upsert the
  change groups after it: ids no change touches pass through without a
  shuffle (the changed ids are broadcast once counted), and
  ``compact_current_state`` folds the changes into a new base version now
  and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.sources.storage import path_exists
from worklens.operators import versions
from worklens.sources.schema import WORKITEM_SCHEMA
from worklens.sources.sinks import read_back

EPOCH = "epoch"
BATCH = "batch"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write ``df`` as partition ``epoch`` of ``root``, replacing only that partition."""
    (df.withColumn(EPOCH, F.lit(epoch).cast(T.LongType()))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(EPOCH).parquet(root))


def latest_epoch(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest committed epoch of ``root`` (optionally only epochs below ``below``)."""
    if not path_exists(spark, root):  # no epoch committed yet
        return None
    epochs = spark.read.parquet(root).select(EPOCH)
    if below is not None:
        epochs = epochs.where(F.col(EPOCH) < F.lit(below))
    return epochs.agg(F.max(EPOCH)).first()[0]


def read_epoch(spark: SparkSession, root: str, epoch: int, schema: T.StructType) -> DataFrame:
    return read_back(spark, f"{root.rstrip('/')}/{EPOCH}={epoch}", schema)


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    epoch = latest_epoch(spark, root)
    return None if epoch is None else read_epoch(spark, root, epoch, schema)


def _base(root: str) -> str:
    return f"{root.rstrip('/')}/base"


def _changes(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def initialise_current_state(spark: SparkSession, current: DataFrame, root: str) -> None:
    """Write ``current`` (one row per id) as base version -1, unless a base exists."""
    if latest_epoch(spark, _base(root)) is None:
        write_epoch(current.select(*WORKITEM_SCHEMA.names), _base(root), -1)


def record_changes(changes: DataFrame, root: str, group: int) -> None:
    """Record change rows as group ``group``; recording a group again replaces it."""
    (changes.select(*WORKITEM_SCHEMA.names)
     .withColumn(BATCH, F.lit(group).cast(T.LongType()))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(_changes(root)))


def change_rows(spark: SparkSession, root: str, after: int) -> DataFrame | None:
    """Change rows of the groups numbered above ``after``, or None before any group."""
    schema = T.StructType(WORKITEM_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, _changes(root)):  # no change group recorded yet
        return None
    changes = spark.read.schema(schema).parquet(_changes(root))
    return changes.where(F.col(BATCH) > F.lit(after))


def next_change_group(spark: SparkSession, root: str) -> int:
    changes = change_rows(spark, root, -2)
    newest = None if changes is None else changes.agg(F.max(BATCH)).first()[0]
    return 0 if newest is None else int(newest) + 1


def read_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current state: the newest base with every later change group upserted."""
    folded = latest_epoch(spark, _base(root))
    if folded is None:
        raise FileNotFoundError(f"no current-state table at {root}")
    base = read_epoch(spark, _base(root), folded, WORKITEM_SCHEMA)
    changes = change_rows(spark, root, folded)
    if changes is None:
        return base
    return versions.upsert_latest(base, changes.drop(BATCH))


def compact_current_state(spark: SparkSession, root: str) -> int | None:
    """Fold every recorded change group into a new base version; returns its number.

    The new base is written as its own partition before readers switch to
    it, and it is computed from the previous base and the changes, which
    stay untouched, so a failed compaction leaves the table as it was.
    """
    folded = latest_epoch(spark, _base(root))
    changes = change_rows(spark, root, folded)
    newest = None if changes is None else changes.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return folded
    write_epoch(read_current_state(spark, root), _base(root), newest)
    return newest
