"""Readers: named Parquet tables in a folder, and any source opened with retries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def open_with_retry(open_source: Callable[[], DataFrame], attempts: int = 1) -> DataFrame:
    """Call ``open_source`` up to ``attempts`` times in total, without delay.

    Opening a source means connecting and learning its schema (what
    ``DataFrameReader.load`` does eagerly). Failures while scanning rows
    later on are retried by Spark's own task retries, not here. After the
    last failure its error is raised. Fewer than one attempt is refused
    before anything is tried.
    """
    if not isinstance(attempts, int) or attempts < 1:
        raise ValueError(f"attempts must be a whole number of at least 1, got {attempts!r}")
    last_error: BaseException | None = None
    for attempt in range(1, attempts + 1):
        try:
            return open_source()
        except Exception as exc:  # any failure to open counts as one attempt
            last_error = exc
            log.warning("opening the source failed (attempt %d of %d): %s", attempt, attempts, exc)
    assert last_error is not None
    raise last_error


def read_with_retry(spark: SparkSession, path: str | None = None, attempts: int = 1,
                    format: str = "parquet", **options: str) -> DataFrame:
    """Read a whole table, retrying the opening of the source.

    ``format`` and ``options`` go to ``spark.read`` unchanged, so the same
    call opens Parquet folders (``path``) or JDBC tables (``url``,
    ``dbtable``...). The result is the table exactly: every row, its own
    column names and types in its own order.
    """
    def open_source() -> DataFrame:
        reader = spark.read.format(format).options(**options)
        return reader.load(path) if path is not None else reader.load()

    return open_with_retry(open_source, attempts)
