"""Write jobs: exports, typed loads, merges, upserts and incremental extracts."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows
from worklens.plans import exports as E
from worklens.plans import reports as R
from worklens.sources.sinks import overwrite_table, read_back
from worklens.sources.tables import read_table


def seed_target(spark, tables_dir, tmp_path, name="target"):
    path = str(tmp_path / name)
    overwrite_table(read_table(spark, tables_dir, "workitem"), path)
    return path


@pytest.mark.parametrize("job,sql", [
    (E.hourly_kpi_export, R.REST_OF_HOUR_KPI_SQL),
    (E.sql_kpi_export, R.IN_PROGRESS_BY_CREATION_DUCKDB_SQL),
    (E.partitioned_day_export, E.PARTITIONED_DAY_EXPORT_SQL),
    (E.read_workitems_with_retry, E.READ_WITH_RETRY_SQL),
    (E.typed_workitem_load, E.TYPED_WORKITEM_LOAD_SQL),
    (E.incremental_extract, E.INCREMENTAL_EXTRACT_FIRST_RUN_SQL),
    (E.upsert_latest_by_id, E.UPSERT_LATEST_BY_ID_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_export_matches_duckdb(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables).collect(), duckdb_rows(tables, sql))


def test_export_replaces_previous_contents(spark, tables_dir, tmp_path):
    out = str(tmp_path / "kpi")
    E.hourly_kpi_export(spark, tables_dir, output=out)
    again = E.hourly_kpi_export(spark, tables_dir, output=out).collect()
    assert_same_rows(again, duckdb_rows(tables_dir, R.REST_OF_HOUR_KPI_SQL))


def test_partition_folders_hold_one_day(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "by_day")
    E.partitioned_day_export(spark, tables_dir, folder=folder)
    days = [d for d in os.listdir(folder) if d.startswith("update_day=")]
    assert "update_day=__HIVE_DEFAULT_PARTITION__" in days
    one = [d for d in days if d != "update_day=__HIVE_DEFAULT_PARTITION__"][0]
    day = one.split("=", 1)[1]
    rows = spark.read.parquet(os.path.join(folder, one))
    assert rows.where(F.date_format("updateddate", "yyyy-MM-dd") != day).count() == 0


def test_typed_load_appends_and_sets_rejects_aside(spark, tables_dir, tmp_path):
    target, quarantine = str(tmp_path / "typed"), str(tmp_path / "rejects")
    raw = read_table(spark, tables_dir, "workitem_raw")
    accepted, rejected = E.load_typed_workitems(spark, raw, target, quarantine)
    E.load_typed_workitems(spark, raw, target, quarantine)
    n_raw, n_ok = raw.count(), accepted.count()
    assert n_ok + rejected.count() == n_raw
    assert read_back(spark, target).count() == 2 * n_ok
    stored_rejects = read_back(spark, quarantine)
    assert stored_rejects.columns == raw.columns
    assert stored_rejects.count() == 2 * (n_raw - n_ok)


def test_merge_keeps_old_rows_and_is_idempotent(spark, tables_dir, tmp_path):
    from worklens.plans.exports import merge_into
    target = seed_target(spark, tables_dir, tmp_path)
    batch = read_table(spark, tables_dir, "workitem_batch")
    first = merge_into(spark, batch, target).collect()
    assert_same_rows(first, duckdb_rows(tables_dir, E.MERGE_DISTINCT_BATCH_SQL))
    second = merge_into(spark, batch, target).collect()
    assert_same_rows(second, first)


def test_merge_needs_existing_target(spark, tables_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        E.merge_into(spark, read_table(spark, tables_dir, "workitem_batch"),
                     str(tmp_path / "absent"))


def test_filter_merge_selects_one_id(spark, tables_dir, tmp_path):
    target = seed_target(spark, tables_dir, tmp_path)
    batch = read_table(spark, tables_dir, "workitem_batch")
    stored = read_table(spark, tables_dir, "workitem")
    picked = batch.join(stored.select("id").distinct(), "id").agg({"id": "min"}).first()[0]
    merged = E.filter_merge_into(spark, batch, target, picked)
    from worklens.functions.rows import distinct_rows
    expected = distinct_rows(stored.union(batch.where(batch.id == picked)))
    assert_same_rows(merged.collect(), expected.collect())
    by_condition = E.filter_merge_into(spark, batch, target, (F.col("stage") == "Done") & (F.col("progress") > 100))
    expected = distinct_rows(expected.union(batch.where("stage = 'Done' and progress > 100")))
    assert_same_rows(by_condition.collect(), expected.collect())
    nothing = E.filter_merge_into(spark, batch, target, "no-such-id")
    assert_same_rows(nothing.collect(), expected.collect())


def test_append_unseen_law(spark, tables_dir, tmp_path):
    target = seed_target(spark, tables_dir, tmp_path)
    batch = read_table(spark, tables_dir, "workitem_batch")
    before = read_back(spark, target).count()
    appended = E.append_unseen(spark, batch, target).collect()
    assert_same_rows(appended, duckdb_rows(tables_dir, E.APPEND_UNSEEN_ROWS_SQL))
    assert read_back(spark, target).count() == before + len(appended)
    assert E.append_unseen(spark, batch, target).count() == 0


def test_upsert_laws(spark, tables_dir, tmp_path):
    from worklens.plans.state import current_workitems
    batch = read_table(spark, tables_dir, "workitem_batch")
    target = str(tmp_path / "current")
    current_workitems(spark, tables_dir, target)
    once = E.upsert_into(spark, batch, target).collect()
    twice = E.upsert_into(spark, batch, target).collect()
    assert_same_rows(twice, once)
    split = str(tmp_path / "current_split")
    current_workitems(spark, tables_dir, split)
    halves = batch.randomSplit([0.5, 0.5], seed=3)
    E.upsert_into(spark, halves[1], split)
    stepwise = E.upsert_into(spark, halves[0], split).collect()
    assert_same_rows(stepwise, once)


def test_upsert_without_broadcast_gives_same_table(spark, tables_dir):
    from worklens.operators.versions import latest_per_id, upsert_latest
    from worklens.plans.state import current_frame
    current = current_frame(spark, tables_dir)
    batch = read_table(spark, tables_dir, "workitem_batch")
    shuffled = upsert_latest(current, batch, max_broadcast_ids=0).collect()
    broadcast = upsert_latest(current, batch).collect()
    assert_same_rows(shuffled, broadcast)
    assert_same_rows(broadcast, latest_per_id(current.unionByName(batch)).collect())


def test_incremental_extract_resumes(spark, tables_dir, tmp_path):
    from datetime import datetime
    from worklens.sources import storage
    rows = read_table(spark, tables_dir, "workitem")
    sink, mark = str(tmp_path / "rows"), str(tmp_path / "mark.txt")
    storage.write_text(spark, mark, "2023-10-01T00:00:00.000000")
    first, m2 = E.extract_since_mark(spark, rows, sink, mark)
    second, m3 = E.extract_since_mark(spark, rows, sink, mark)
    assert second.count() == 0 and m3 == m2
    expected = rows.where(F.col("updateddate") > F.lit(datetime(2023, 10, 1)))
    assert_same_rows(first.collect(), expected.collect())
    assert E.read_mark(spark, mark) == m2


def test_incremental_extract_two_steps_equal_one(spark, tables_dir, tmp_path):
    from worklens.sources import storage
    rows = read_table(spark, tables_dir, "workitem")
    cut = "2023-09-15 00:00:00"
    early = rows.where((F.col("updateddate") <= F.lit(cut).cast("timestamp")) |
                       F.col("updateddate").isNull())
    sink, mark = str(tmp_path / "rows"), str(tmp_path / "mark.txt")
    storage.write_text(spark, mark, "2023-08-01T00:00:00.000000")
    a, _ = E.extract_since_mark(spark, early, sink, mark)
    b, _ = E.extract_since_mark(spark, rows, sink, mark)
    one_sink, one_mark = str(tmp_path / "one"), str(tmp_path / "one.txt")
    storage.write_text(spark, one_mark, "2023-08-01T00:00:00.000000")
    whole, _ = E.extract_since_mark(spark, rows, one_sink, one_mark)
    assert_same_rows(a.collect() + b.collect(), whole.collect())


def test_retry_counts():
    from worklens.sources.tables import open_with_retry
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) <= 2:
            raise ConnectionError(f"failure {len(calls)}")
        return "opened"

    assert open_with_retry(flaky, 3) == "opened" and len(calls) == 3
    calls.clear()
    with pytest.raises(ConnectionError, match="failure 2"):
        open_with_retry(flaky, 2)
    calls.clear()
    with pytest.raises(ValueError):
        open_with_retry(flaky, 0)
    assert calls == []


def test_merge_into_distinct_target_appends(spark, tables_dir, tmp_path):
    from worklens.functions.rows import distinct_rows
    target = str(tmp_path / "distinct_target")
    overwrite_table(distinct_rows(read_table(spark, tables_dir, "workitem")), target)
    batch = read_table(spark, tables_dir, "workitem_batch")
    got = E.merge_into(spark, batch, target, target_is_distinct=True).collect()
    assert_same_rows(got, duckdb_rows(tables_dir, E.MERGE_DISTINCT_BATCH_SQL))


def test_merge_on_read_upserts_in_steps(spark, tables_dir, tmp_path):
    from worklens.plans.state import current_frame
    from worklens.sources import versioned
    root = str(tmp_path / "state")
    versioned.initialise_current_state(spark, current_frame(spark, tables_dir), root)
    batch = read_table(spark, tables_dir, "workitem_batch")
    first, second = batch.randomSplit([0.5, 0.5], seed=5)
    versioned.record_changes(second, root, versioned.next_change_group(spark, root))
    assert versioned.compact_current_state(spark, root) == 0
    versioned.record_changes(first, root, versioned.next_change_group(spark, root))
    versioned.record_changes(first, root, versioned.next_change_group(spark, root))
    expected = duckdb_rows(tables_dir, E.UPSERT_LATEST_BY_ID_SQL)
    assert_same_rows(versioned.read_current_state(spark, root).collect(), expected)
    assert versioned.compact_current_state(spark, root) == 2
    assert_same_rows(versioned.read_current_state(spark, root).collect(), expected)
