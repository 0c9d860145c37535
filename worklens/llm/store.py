"""Intermediate results written to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from worklens.session import new_run_path

#: Makes Spark delete what an action exchanged between tasks as soon as the action is done.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder, or in ``folder``, and read again.

    What was exchanged to work it out is of no more use then and leaves the disks.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_run_path(spark, "llm", name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
