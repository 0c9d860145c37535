"""Structured Streaming jobs over arriving work-item files.

Sources are Parquet file streams with a declared schema (no inference), so
a restart reads new files with the same types. Every job keeps its progress
and state in a checkpoint folder under the shared work root, and its sink
is exactly-once:

* append-only results go to Spark's Parquet file sink, whose commit log
  makes a replayed micro-batch invisible;
* running aggregates are written per micro-batch from ``foreachBatch`` into
  an epoch-partitioned table (``epoch=<batch id>``): replaying a batch
  rewrites its own epoch with the same rows, and readers take the newest
  committed epoch;
* streamed upserts record each group's change rows (``batch=<id>``) and the
  current state is read merge-on-read (:mod:`worklens.sources.versioned`),
  so no micro-batch rewrites the table.

``run_until_caught_up`` processes everything available and stops
(``availableNow``); a deployment can start the same queries with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from worklens.functions.rows import map_columns, restore_maps, with_comparable_maps
from worklens.operators import kpis, quality
from worklens.plans.state import current_frame
from worklens.session import new_run_path, use_utc
from worklens.sources import versioned
from worklens.sources.schema import RAW_SCHEMA, SUMMARY_SCHEMA, WORKITEM_SCHEMA
from worklens.sources.sinks import read_back
from worklens.sources.storage import is_folder
from worklens.sources.tables import table_path
from worklens.sources.versioned import read_latest, write_epoch


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 schema: T.StructType) -> DataFrame:
    """A stream of the files of table ``name`` under ``tables_dir``.

    A table stored as a folder (``<name>.parquet/part-*.parquet``) is streamed
    from that folder; a table stored as one file is picked out of
    ``tables_dir`` by its file name.
    """
    folder = table_path(tables_dir, name)
    if is_folder(spark, folder):
        return file_stream(spark, folder, schema)
    return file_stream(spark, tables_dir, schema, glob=f"{name}.parquet")


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- typed ingest -----------------------------------------------------------

def start_typed_ingest(spark: SparkSession, source: str, target: str, quarantine: str,
                       checkpoint: str, table: str | None = None,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Convert arriving raw record files; accepted rows to ``target``, rejects to ``quarantine``.

    Two queries over the same files, each with its own checkpoint and an
    exactly-once file sink, so a stop and restart at any point neither loses
    nor duplicates a record.
    """
    use_utc(spark)
    raw = (table_stream(spark, source, table, RAW_SCHEMA) if table
           else file_stream(spark, source, RAW_SCHEMA))
    conformed = quality.conform(raw)

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(path)

    return [start(quality.accepted_rows(conformed), target, "accepted"),
            start(quality.rejected_rows(conformed), quarantine, "rejected")]


def stream_typed_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the raw export into the typed table; returns the typed table as stored."""
    work = work or new_run_path(spark, "stream_typed_ingest")
    target = f"{work}/typed"
    for query in start_typed_ingest(spark, tables_dir, target, f"{work}/rejects",
                                    f"{work}/checkpoint", table="workitem_raw"):
        run_until_caught_up(query)
    return read_back(spark, target, WORKITEM_SCHEMA)


# --- running aggregates -----------------------------------------------------

def start_epoch_aggregate(aggregated: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep a running aggregate (complete output) as the newest epoch of ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, root, batch_id)

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_status_aggregate(rows: DataFrame) -> DataFrame:
    """Running rows and story points per status and hour; late rows count in their own hour."""
    return kpis.hourly_status_counts(rows)


def stream_hourly_status_counts(spark: SparkSession, tables_dir: str,
                                work: str | None = None) -> DataFrame:
    use_utc(spark)
    work = work or new_run_path(spark, "stream_hourly_status_counts")
    rows = table_stream(spark, tables_dir, "workitem", WORKITEM_SCHEMA)
    run_until_caught_up(start_epoch_aggregate(hourly_status_aggregate(rows), f"{work}/result",
                                              f"{work}/checkpoint"))
    schema = T.StructType([T.StructField("status", T.StringType()),
                           T.StructField("hour_start", T.TimestampType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("story_points", T.DoubleType())])
    latest = read_latest(spark, f"{work}/result", schema)
    return latest if latest is not None else spark.createDataFrame([], schema)


def kpi_aggregate(summary: DataFrame) -> DataFrame:
    """Running sums of every summary row's report contributions."""
    return (kpis.kpi_contribution_rows(summary).groupBy("metric", "group_key")
            .agg(F.sum("n").alias("item_count")))


def with_scalar_zeros(report: DataFrame) -> DataFrame:
    """The report with its two scalar metrics present (0) even before any row arrived."""
    zero = report.sparkSession.createDataFrame(
        [("total_items", None, 0), ("completed_items", None, 0)],
        "metric string, group_key string, item_count bigint")
    return (report.unionByName(zero).groupBy("metric", "group_key")
            .agg(F.sum("item_count").alias("item_count")))


def stream_kpi_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    use_utc(spark)
    work = work or new_run_path(spark, "stream_kpi_report")
    summary = table_stream(spark, tables_dir, "workitem_summary", SUMMARY_SCHEMA)
    run_until_caught_up(start_epoch_aggregate(kpi_aggregate(summary), f"{work}/result",
                                              f"{work}/checkpoint"))
    schema = T.StructType([T.StructField("metric", T.StringType()),
                           T.StructField("group_key", T.StringType()),
                           T.StructField("item_count", T.LongType())])
    latest = read_latest(spark, f"{work}/result", schema)
    return with_scalar_zeros(latest if latest is not None else spark.createDataFrame([], schema))


# --- deduplication ----------------------------------------------------------

def distinct_stream(rows: DataFrame, within: str | None = None,
                    time_column: str = "updateddate") -> DataFrame:
    """Each distinct row once, the first time it arrives (maps compared as sets).

    By default every row seen so far is kept in the state store of the
    checkpoint, which makes the result exact however late a copy arrives.
    With ``within`` (a delay such as ``"2 hours"``) state is bounded
    instead: a watermark on ``time_column`` lets Spark forget a row once
    event time has moved ``within`` past it, so only copies arriving within
    that delay are removed.
    """
    maps = map_columns(rows)
    comparable = with_comparable_maps(rows)
    if within is None:
        return restore_maps(comparable.dropDuplicates(), maps)
    watermarked = comparable.withWatermark(time_column, within)
    return restore_maps(watermarked.dropDuplicatesWithinWatermark(), maps)


def stream_dedup_batch(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    use_utc(spark)
    work = work or new_run_path(spark, "stream_dedup_batch")
    rows = table_stream(spark, tables_dir, "workitem_batch", WORKITEM_SCHEMA)
    query = (distinct_stream(rows).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start(f"{work}/distinct"))
    run_until_caught_up(query)
    return read_back(spark, f"{work}/distinct", WORKITEM_SCHEMA)


# --- upserts ---------------------------------------------------------------

def initialise_current_state(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Base version -1 of the streamed current state: the latest stored version per item."""
    versioned.initialise_current_state(spark, current_frame(spark, tables_dir), root)


def start_upserts(changes: DataFrame, root: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Record every arriving group of change rows as change group ``batch=<id>``.

    Rewriting a group's own partition makes a replay after a restart write
    the same rows again, so replays are harmless.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        versioned.record_changes(batch, root, batch_id)

    writer = (changes.writeStream.foreachBatch(record)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_upsert_batches(spark: SparkSession, tables_dir: str,
                          work: str | None = None) -> DataFrame:
    use_utc(spark)
    work = work or new_run_path(spark, "stream_upsert_batches")
    root = f"{work}/current"
    initialise_current_state(spark, tables_dir, root)
    changes = table_stream(spark, tables_dir, "workitem_batch", WORKITEM_SCHEMA)
    run_until_caught_up(start_upserts(changes, root, f"{work}/checkpoint"))
    return versioned.read_current_state(spark, root)


# DuckDB statement of the distinct batch rows (maps compared as sets), for tests.
DISTINCT_BATCH_SQL = """
SELECT * REPLACE (map_from_entries(customfields) AS customfields) FROM (
  SELECT DISTINCT * REPLACE (list_sort(map_entries(customfields)) AS customfields)
  FROM workitem_batch)
"""
