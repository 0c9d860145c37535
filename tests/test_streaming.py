"""Streaming jobs: final results equal the batch jobs, also across stops and restarts."""

import shutil

import pytest

from conftest import assert_same_rows, duckdb_rows
from worklens.plans import exports as E
from worklens.plans import reports as R
from worklens.sources import versioned
from worklens.streaming import jobs as J
from worklens.sources.schema import WORKITEM_SCHEMA
from worklens.sources.sinks import read_back
from worklens.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (J.stream_typed_ingest, E.TYPED_WORKITEM_LOAD_SQL),
    (J.stream_hourly_status_counts, R.HOURLY_STATUS_COUNTS_SQL),
    (J.stream_kpi_report, R.KPI_REPORT_SQL),
    (J.stream_dedup_batch, J.DISTINCT_BATCH_SQL),
    (J.stream_upsert_batches, E.UPSERT_LATEST_BY_ID_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_duckdb(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))


def split_into_arrivals(spark, tables_dir, name, tmp_path, parts=3):
    """Write a table as several files that 'arrive' one after another."""
    df = read_table(spark, tables_dir, name)
    chunks = df.randomSplit([1.0] * parts, seed=11)
    folders = []
    for i, chunk in enumerate(chunks):
        folder = tmp_path / f"part{i}"
        chunk.coalesce(1).write.parquet(str(folder))
        folders.append(folder)
    return df, folders


def arrive(folder, inbox, i):
    for f in folder.glob("*.parquet"):
        shutil.copy(f, inbox / f"{i:03d}-{f.name}")


def test_typed_ingest_survives_restarts(spark, tables_dir, tmp_path):
    _, folders = split_into_arrivals(spark, tables_dir, "workitem_raw", tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    work = tmp_path / "work"
    for i, folder in enumerate(folders):
        arrive(folder, inbox, i)
        for q in J.start_typed_ingest(spark, str(inbox), f"{work}/typed", f"{work}/rejects",
                                      f"{work}/checkpoint"):
            J.run_until_caught_up(q)
    # A restart with no new files must not add anything.
    for q in J.start_typed_ingest(spark, str(inbox), f"{work}/typed", f"{work}/rejects",
                                  f"{work}/checkpoint"):
        J.run_until_caught_up(q)
    got = read_back(spark, f"{work}/typed", WORKITEM_SCHEMA).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, E.TYPED_WORKITEM_LOAD_SQL))


def test_running_counts_survive_restarts(spark, tables_dir, tmp_path):
    _, folders = split_into_arrivals(spark, tables_dir, "workitem", tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    root, ckpt = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    for i, folder in enumerate(folders):
        arrive(folder, inbox, i)
        rows = J.file_stream(spark, str(inbox), WORKITEM_SCHEMA)
        J.run_until_caught_up(J.start_epoch_aggregate(J.hourly_status_aggregate(rows), root, ckpt))
    latest = J.read_latest(spark, root, J.hourly_status_aggregate(
        read_table(spark, tables_dir, "workitem")).schema)
    assert_same_rows(latest.collect(), duckdb_rows(tables_dir, R.HOURLY_STATUS_COUNTS_SQL))


def test_dedup_emits_each_row_once_across_restarts(spark, tables_dir, tmp_path):
    df, folders = split_into_arrivals(spark, tables_dir, "workitem_batch", tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ckpt = str(tmp_path / "distinct"), str(tmp_path / "checkpoint")
    # Every part arrives twice, so each row is repeated across micro-batches.
    for i, folder in enumerate(folders + folders):
        arrive(folder, inbox, i)
        rows = J.file_stream(spark, str(inbox), WORKITEM_SCHEMA)
        q = (J.distinct_stream(rows).writeStream.format("parquet")
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
        J.run_until_caught_up(q)
    got = read_back(spark, out, WORKITEM_SCHEMA).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, J.DISTINCT_BATCH_SQL))


def test_upserts_in_any_grouping_and_with_replays(spark, tables_dir, tmp_path):
    _, folders = split_into_arrivals(spark, tables_dir, "workitem_batch", tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    root, ckpt = str(tmp_path / "current"), str(tmp_path / "checkpoint")
    J.initialise_current_state(spark, tables_dir, root)
    for i, folder in enumerate(folders):
        arrive(folder, inbox, i)
        changes = J.file_stream(spark, str(inbox), WORKITEM_SCHEMA, max_files_per_trigger=1)
        J.run_until_caught_up(J.start_upserts(changes, root, ckpt))
        if i == 0:
            assert versioned.compact_current_state(spark, root) == 0
    # Replaying a group (the same rows arriving again) changes nothing.
    arrive(folders[0], inbox, 99)
    changes = J.file_stream(spark, str(inbox), WORKITEM_SCHEMA)
    J.run_until_caught_up(J.start_upserts(changes, root, ckpt))
    expected = duckdb_rows(tables_dir, E.UPSERT_LATEST_BY_ID_SQL)
    assert_same_rows(versioned.read_current_state(spark, root).collect(), expected)
    assert versioned.compact_current_state(spark, root) >= 3
    assert_same_rows(versioned.read_current_state(spark, root).collect(), expected)


def test_tables_stored_as_folders_stream_too(spark, tables_dir, tmp_path):
    folder_tables = tmp_path / "tables"
    for name in ("workitem_summary",):
        read_table(spark, tables_dir, name).repartition(3).write.parquet(
            str(folder_tables / f"{name}.parquet"))
    got = J.stream_kpi_report(spark, str(folder_tables), work=str(tmp_path / "work"))
    assert_same_rows(got.collect(), duckdb_rows(tables_dir, R.KPI_REPORT_SQL))


def test_bounded_dedup_removes_close_copies(spark, tables_dir, tmp_path):
    rows = J.table_stream(spark, tables_dir, "workitem_batch", WORKITEM_SCHEMA)
    out, ckpt = str(tmp_path / "distinct"), str(tmp_path / "checkpoint")
    q = (J.distinct_stream(rows, within="1000 days").writeStream.format("parquet")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    J.run_until_caught_up(q)
    got = read_back(spark, out, WORKITEM_SCHEMA).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, J.DISTINCT_BATCH_SQL))
