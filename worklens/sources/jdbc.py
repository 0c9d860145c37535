"""JDBC tables: partitioned reads with opening retries, and writes.

A JDBC source without partition options is read by one task over one
connection. For large tables pass ``partition_column`` with bounds and a
partition count, so the scan is split into that many range queries that run
in parallel (``num_partitions`` also caps concurrent connections on write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.rows import map_columns, sorted_json
from worklens.sources.tables import open_with_retry


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, **extra: object) -> dict[str, str]:
    opts: dict[str, str] = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items() if v is not None})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, attempts: int = 1,
              partition_column: str | None = None, lower_bound: object = None,
              upper_bound: object = None, num_partitions: int | None = None,
              fetchsize: int | None = None, **options: object) -> DataFrame:
    """Read a whole JDBC table; opening (connect + schema) is tried ``attempts`` times."""
    opts = jdbc_options(url, table, **options)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    if fetchsize is not None:
        opts["fetchsize"] = str(fetchsize)
    return open_with_retry(lambda: spark.read.format("jdbc").options(**opts).load(), attempts)


def maps_as_json(df: DataFrame) -> DataFrame:
    """Encode map columns as JSON text with sorted keys, for sinks without a map type."""
    maps = set(map_columns(df))
    if not maps:
        return df
    return df.select([sorted_json(F.col(c)).alias(c) if c in maps else F.col(c)
                      for c in df.columns])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               num_partitions: int | None = None, **options: object) -> None:
    """Write rows to a JDBC table.

    ``mode`` is ``append`` (no deduplication), ``overwrite`` (replace the
    table's contents) or ``ignore``/``error``. Map columns are written as
    JSON text with sorted keys. Rows are written by every task in parallel;
    ``num_partitions`` caps the number of concurrent connections.
    """
    opts = jdbc_options(url, table, **options)
    if num_partitions is not None:
        opts["numPartitions"] = str(num_partitions)
    maps_as_json(df).write.format("jdbc").options(**opts).mode(mode).save()
