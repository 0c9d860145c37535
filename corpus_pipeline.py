"""Turn the table ``documents`` into a training corpus, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before it
kept. ``run`` writes what each stage returns and reads it again for the next.

Ids may be null or repeated, so each row gets a key of its own in the first stage. It
is written with the table, and the last stage drops it. Tables may have further
columns of any name; only ``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.decontaminate import mark_benchmark_passages
from worklens.llm.mixing import mix_sources
from worklens.llm.near_copies import group_near_copies
from worklens.llm.quality_rules import judge_quality
from worklens.llm.shards import pack_into_shards
from worklens.llm.store import written


KEY = "corpus_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row; it is written, as it would differ if computed again."""
    return docs if KEY in docs.columns else written(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``verdicts``."""
    return docs.join(verdicts.select(KEY), KEY, "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    docs = _keyed(docs)
    return _only(docs, judge_quality(docs.select(KEY, "text", "lang", "source")).where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id only if none has one."""
    docs = _keyed(docs)
    named = docs.select(KEY, "doc_id").join(group_near_copies(docs, doc_id=KEY), KEY)
    first = named.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY)).alias("first"))
    return _only(docs, first.select(f"first.{KEY}"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    docs = _keyed(docs)
    # The other columns travel as one, so that none has the name of a result.
    packed = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    clean = mark_benchmark_passages(packed, benchmark).where("not contaminated")
    return clean.select("text", "others.*").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that no source, language or topic outweighs the others."""
    docs = _keyed(docs)
    return _only(docs, mix_sources(docs, row=KEY).where("kept"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each with its shard and its place there."""
    docs = _keyed(docs)
    places = pack_into_shards(docs.select(KEY, "text"), doc_id=KEY).select(KEY, "shard", "slot")
    return docs.drop("shard", "slot").join(places, KEY).drop(KEY)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-copy removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``: the texts to train on, with their shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
