"""Whole-row equality and ordering for tables that carry a map column.

Spark cannot compare, hash or sort map values, so set operations and
version ordering first replace every map column with a canonical,
comparable form:

* for equality, the map's entries sorted by key (an ``array<struct>``), so
  two maps are equal exactly when they hold the same key-value pairs;
  NULL maps stay NULL and empty maps stay empty;
* for ordering, the map's JSON text with keys sorted (NULL lowest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def sorted_entries(c: Column) -> Column:
    """Map -> entries sorted by key: a hashable, comparable stand-in."""
    return F.array_sort(F.map_entries(c))


def sorted_json(c: Column) -> Column:
    """Map -> JSON object text with keys in sorted order."""
    return F.to_json(F.map_from_entries(sorted_entries(c)))


def with_comparable_maps(df: DataFrame) -> DataFrame:
    """Replace each map column by its sorted entries, keeping column order."""
    maps = set(map_columns(df))
    if not maps:
        return df
    return df.select([sorted_entries(F.col(c)).alias(c) if c in maps else F.col(c)
                      for c in df.columns])


def restore_maps(df: DataFrame, names: list[str]) -> DataFrame:
    """Inverse of :func:`with_comparable_maps` for the named columns."""
    if not names:
        return df
    wanted = set(names)
    return df.select([F.map_from_entries(F.col(c)).alias(c) if c in wanted else F.col(c)
                      for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows distinct over all columns, NULL equal to NULL, maps compared as sets.

    Runs as a hash aggregate with a map-side partial step, so repeated rows
    collapse inside each task before anything is shuffled.
    """
    maps = map_columns(df)
    return restore_maps(with_comparable_maps(df).dropDuplicates(), maps)


def version_order(df: DataFrame, time_column: str = "updateddate") -> list[Column]:
    """Columns that order the versions of a row: ``time_column`` first (NULL oldest), then
    every column left to right in table order, NULL lowest, text by code point,
    false before true, maps by their sorted JSON text."""
    return [F.col(time_column)] + [sorted_json(F.col(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name)
                                   for f in df.schema.fields]


def version_order_key(df: DataFrame, time_column: str = "updateddate") -> Column:
    """The columns of :func:`version_order` as one value, with the names ``_t``, ``_c0``, ``_c1`` and so on."""
    time, *columns = version_order(df, time_column)
    return F.struct(time.alias("_t"), *[c.alias(f"_c{i}") for i, c in enumerate(columns)])
