"""Sample documents so that sources, languages and topics get the token shares asked for.

Iterative proportional fitting scales the inclusion probability of each
(source, language, topic) cell in turn until the tokens of every source, every
language and every topic come to their targets. Documents are then drawn with the
probability of their cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.store import written

#: Words that mark a topic, as regular expressions; the first that is found counts.
TOPICS = {
    "legal": r"(?i)\b(licen[cs]ed?|copyright|all rights reserved|warranty)\b",
    "account": r"(?i)\b(password|token|api_?key|login)\b",
    "contact": r"[\w.]@\w|\+\d[\d ()-]{7}",
}
#: Target shares are the present ones to this power, scaled to 1: small groups gain.
FLATTEN = 0.8
#: The share of all tokens to keep if every value has enough for its target.
KEEP = 0.85
#: Fitting ends when no probability changes by more than this, or after so many rounds.
TOLERANCE, ROUNDS = 0.01, 30


def keyword_topic(text: str) -> Column:
    """The topic whose marks the text holds, or ``general``."""
    topic = F.lit("general")
    for name, marks in reversed(TOPICS.items()):
        topic = F.when(F.col(text).rlike(marks), F.lit(name)).otherwise(topic)
    return topic


def rake(cells: DataFrame, margins: list[str], targets: dict[str, dict[str | None, float]] | None = None,
         keep: float = KEEP) -> DataFrame:
    """``cells`` (``margins``, ``tokens``) with the ``probability`` to include their tokens.

    ``targets`` gives the shares of the kept tokens per value of a margin. A margin
    without targets aims at its present shares to the power ``FLATTEN``. A value
    with fewer tokens than its target is kept whole; documents are never repeated.
    """
    spark = cells.sparkSession
    total = keep * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    for margin in margins:
        given = (targets or {}).get(margin)
        share = cells.groupBy(margin).agg(F.sum("tokens").alias("have"))
        if given is None:
            share = share.withColumn("want", F.pow(F.col("have").cast("double"), F.lit(FLATTEN)))
        else:
            asked = spark.createDataFrame(list(given.items()), "asked string, want double")
            share = share.join(asked, F.col(margin).eqNullSafe(F.col("asked")), "left").fillna(0.0, ["want"])
        whole = share.agg(F.sum("want")).first()[0] or 1.0
        share = share.select(F.col(margin).alias("_value"), (F.col("want") * total / whole).alias(f"want_{margin}"))
        cells = cells.join(share, F.col(margin).eqNullSafe(F.col("_value"))).drop("_value")
    cells = written(cells.withColumn("probability", F.lit(1.0)), "cells")
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("probability"))
        for margin in margins:
            kept = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(margin))
            cells = cells.withColumn("factor", F.coalesce(F.try_divide(f"want_{margin}", kept), F.lit(0.0))).withColumn(
                "probability", F.least(F.lit(1.0), F.col("probability") * F.col("factor")))
        cells = written(cells.drop("factor"), "cells")
        change = cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0]
        cells = cells.drop("before")
        if (change or 0) <= TOLERANCE:
            break
    return cells.select(*margins, "tokens", "probability")


def mix_sources(docs: DataFrame, *, targets: dict[str, dict[str | None, float]] | None = None,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", language: str = "lang",
                topic: Column | None = None, row: str | None = None) -> DataFrame:
    """(``doc_id``, source, language, topic, tokens, probability, kept) for every row of ``docs``.

    ``tokens`` counts what white space separates. ``targets`` maps ``source``,
    ``language`` and ``topic`` to shares of tokens; see ``rake`` for margins left
    out. Null is a value of its own. A row is drawn by a hash of its id and text,
    so a repeated row shares the fate of its copies and a second run draws the
    same. Null and empty texts have no tokens and go with their cell. ``row`` names
    a column to return as well, such as a key of the rows.
    """
    rows = written(docs.select(
        F.col(doc_id).alias("doc_id"), *([F.col(row).alias("row")] if row else []), F.col(source).cast("string").alias("source"),
        F.col(language).cast("string").alias("language"),
        (keyword_topic(text) if topic is None else topic).alias("topic"),
        F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint").alias("tokens"),
        (F.pmod(F.xxhash64(F.lit(9), doc_id, text), F.lit(1 << 30)) / (1 << 30)).alias("lot")), "rows")
    margins = ["source", "language", "topic"]
    cells = rake(rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")), margins, targets)
    cells = cells.select(*[F.col(m).alias(f"_{m}") for m in margins], "probability")
    same = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in margins])
    return rows.join(cells, same, "left").select(
        F.col("doc_id").alias(doc_id), *([F.col("row").alias(row)] if row else []), *margins, "tokens", "probability", (F.col("lot") < F.col("probability")).alias("kept"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of ``documents`` to train on, so that no source, language or topic outweighs the others."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
