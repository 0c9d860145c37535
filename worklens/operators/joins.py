"""Inner joins on a condition or on key chains, with unique output column names.

Joins never carry hints by default: Catalyst picks sort-merge or hash joins
and adaptive execution switches to a broadcast join, or splits skewed
partitions, from the sizes it measures at run time. ``bounded_broadcast``
broadcasts a side only after counting it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIGHT_SUFFIX = "_right"

# Largest row count this library broadcasts without being told otherwise: about
# 200k ids of 36 characters stay near 15 MB once built into a hash relation.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counts the rows (one action). Beyond the bound the frame is returned
    unchanged, and the join it goes into is planned as a shuffle join.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)


def _suffix_clashes(left: DataFrame, right: DataFrame, drop: set[str] = frozenset()) -> DataFrame:
    """Rename right-hand columns whose names clash with left ones (``x`` -> ``x_right``)."""
    taken = set(left.columns)
    renames = {}
    for name in right.columns:
        if name in drop:
            continue
        new = name
        while new in taken:
            new = new + RIGHT_SUFFIX
        if new != name:
            renames[name] = new
        taken.add(new)
    return right.withColumnsRenamed(renames) if renames else right


def join_on(left: DataFrame, right: DataFrame, condition, how: str = "inner") -> DataFrame:
    """Join on any condition, keeping every column of both sides.

    ``condition`` is a function ``(left, right) -> Column`` evaluated on the
    two inputs after right-hand columns that clash with left-hand names have
    been given the ``_right`` suffix, so the output names are unique.
    """
    r = _suffix_clashes(left, right)
    cond = condition(left, r) if callable(condition) else condition
    return left.join(r, cond, how)


@dataclass(frozen=True)
class JoinStep:
    """One step of a left-deep chain: join ``right`` where left ``left_key`` = right ``right_key``."""

    right: DataFrame
    left_key: str
    right_key: str | None = None
    how: str = "inner"


def join_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None,
              how: str = "inner") -> DataFrame:
    """Equi-join dropping the right-hand key; other clashing right names get ``_right``."""
    right_key = right_key or left_key
    tmp_key = "__join_key"
    r = right.withColumnRenamed(right_key, tmp_key)
    r = _suffix_clashes(left, r, drop={tmp_key})
    joined = left.join(r, F.col(left_key) == r[tmp_key], how)
    return joined.drop(r[tmp_key])


def join_chain(base: DataFrame, steps: list[JoinStep]) -> DataFrame:
    """Left-deep chain of equi-joins, each dropping its right-hand key."""
    return reduce(lambda acc, s: join_keys(acc, s.right, s.left_key, s.right_key, s.how),
                  steps, base)


def key_equals(left_key: str, right_key: str):
    """A condition builder for :func:`join_on`: ``left[left_key] == right[right_key]``."""
    def build(left: DataFrame, right: DataFrame) -> Column:
        return left[left_key] == right[right_key]
    return build
