"""Table sinks on a shared file system: append, staged replace, read back.

A job that replaces a table it also reads cannot overwrite it directly:
Spark would delete the old files before the lazy read has consumed them.
``replace_table`` therefore first writes the new contents to a staging
folder, then rewrites the target from the staged copy, and only deletes the
staging folder once the target has been replaced. If the replacement fails
the staged copy is still there to replace the target from.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from worklens.session import new_run_path
from worklens.sources.storage import path_exists, remove_own_path

log = logging.getLogger(__name__)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table folder, creating it if absent. No deduplication."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table folder's contents. ``df`` must not read ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, target: str, staging: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Replace ``target`` with ``df`` (which may read ``target``) via a durable staged copy.

    ``staging`` must be a fresh folder owned by this run; it is removed
    after the target has been rewritten. If the rewrite fails, the staged
    copy stays (its path is logged) and the target can be restored from it.
    Returns the target as read back.
    """
    overwrite_table(df, staging)
    log.info("new contents of %s staged at %s; replacing the target", target, staging)
    overwrite_table(read_back(spark, staging, schema), target)
    remove_own_path(spark, staging)
    return read_back(spark, target, schema)


def require_table(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"target table does not exist: {path}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Used to cut the lineage of iterative jobs. Unlike ``checkpoint()``, the
    reread table carries size statistics from its files, so estimates do
    not compound from one round to the next.
    """
    path = new_run_path(df.sparkSession, "scratch", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
