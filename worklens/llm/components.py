"""Connected classes of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.store import written


def connected_classes(links: DataFrame) -> DataFrame:
    """(id, class) of every node of the links (a, b); the class is its smallest id.

    Each round ties all larger neighbours of a node to its smallest one, then all
    smaller ones, until every node is tied to its class alone. The number of
    rounds grows with the logarithm of the longest chain. The round's links are
    written, so a lost executor doesn't start the work over.
    """
    edges = written(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        tied = (both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
                .where("node != low").distinct())
        small = tied.groupBy("node").agg(F.min("low").alias("least"))
        edges = written(
            tied.join(small, "node").select(F.explode(F.array(
                F.struct("node", F.col("least").alias("low")),
                F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("edge"))
            .select("edge.*").where("node != low").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("node").alias("id"), F.col("low").alias("class")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("class")).distinct())
