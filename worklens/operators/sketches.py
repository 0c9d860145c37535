"""Distinct counts, quantiles and heavy hitters per project.

The approximate operators use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): each task
builds a fixed-size sketch per group and only sketches are shuffled, so a
project holding a third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation of the HyperLogLog++ distinct counts (2^14 registers).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def contributors(df: DataFrame) -> DataFrame:
    """(projectid, user, is_creator) for the creator and the updater of every row."""
    people = F.array(
        F.struct(F.col("createdby").alias("user"), F.lit(True).alias("is_creator")),
        F.struct(F.col("updatedby").alias("user"), F.lit(False).alias("is_creator")))
    return df.select("projectid", F.inline(people))


def approx_distinct_contributors(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct creators-or-updaters per project (NULL users ignored)."""
    return (contributors(df).groupBy("projectid")
            .agg(F.approx_count_distinct("user", rsd).cast(T.DoubleType())
                 .alias("approx_contributors")))


def exact_distinct_contributors(df: DataFrame) -> DataFrame:
    """Exact distinct creators-or-updaters and distinct creators per project.

    Users are first reduced to one row per (project, user) with a map-side
    partial aggregate; the per-project counts then run over that small set.
    A NULL user keeps its (uncounted) row, so every project appears.
    """
    users = (contributors(df).groupBy("projectid", "user")
             .agg(F.max("is_creator").alias("is_creator")))
    known = F.col("user").isNotNull()
    return users.groupBy("projectid").agg(
        F.count_if(known).alias("contributors"),
        F.count_if(known & F.col("is_creator")).alias("creators"))


def story_point_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per project: exact count and approximate median and 90th percentile of story points."""
    q = F.percentile_approx("story_point", [0.5, 0.9], accuracy)
    return (current.where(F.col("story_point").isNotNull()).groupBy("projectid")
            .agg(F.count(F.lit(1)).alias("value_count"), q.alias("_q"))
            .select("projectid", "value_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def frequent_projects(df: DataFrame, support: float = 0.02) -> DataFrame:
    """Projects holding at least ``support`` of all rows, with their row share.

    One pass over the rows: per-project counts are reduced map-side, so
    only (project, partial count) pairs are shuffled; the total is the sum
    of the per-project counts, a single value that each of them is divided by.
    """
    counts = df.groupBy("projectid").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select("projectid", (F.col("_n") / total).alias("row_share"))
    return shares.where(F.col("row_share") >= F.lit(support))
