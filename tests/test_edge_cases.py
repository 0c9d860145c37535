"""Hand-made boundary rows: hour windows, day strings, NULL stages, merges, map order."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from worklens.functions import timeslices as ts
from worklens.operators import filters, kpis, versions
from worklens.operators.quality import validate_due_days
from worklens.plans.reports import rest_of_hour_kpi

ANCHOR = "2023-10-24T14:35:36.784"


def at(text):
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


HOUR_CASES = [
    ("2023-10-24T14:35:00.783", False, False),
    ("2023-10-24T14:35:00.784", True, False),
    ("2023-10-24T14:35:36.784", True, True),
    ("2023-10-24T14:59:59.784", True, True),
    ("2023-10-24T14:59:59.785", False, True),
    ("2023-10-24T15:35:36.784", False, True),
    ("2023-10-24T15:35:36.785", False, False),
    (None, False, False),
]


@pytest.fixture
def hour_rows(spark):
    return spark.createDataFrame([(i, at(t)) for i, (t, _, _) in enumerate(HOUR_CASES)],
                                 "k int, updateddate timestamp")


def test_rest_of_hour_edges(hour_rows):
    kept = {r.k for r in filters.rest_of_hour(hour_rows, "updateddate", ANCHOR).collect()}
    assert kept == {i for i, (_, p4, _) in enumerate(HOUR_CASES) if p4}


def test_rolling_hour_edges(hour_rows):
    kept = {r.k for r in filters.rolling_hour(hour_rows, "updateddate", ANCHOR).collect()}
    assert kept == {i for i, (_, _, p5) in enumerate(HOUR_CASES) if p5}


def test_hour_windows_on_zone_less_column(spark):
    rows = spark.createDataFrame([(i, None if t is None else datetime.fromisoformat(t))
                                  for i, (t, _, _) in enumerate(HOUR_CASES)],
                                 "k int, updateddate timestamp_ntz")
    kept = {r.k for r in filters.rolling_hour(rows, "updateddate", ANCHOR).collect()}
    assert kept == {i for i, (_, _, p5) in enumerate(HOUR_CASES) if p5}


def test_rolling_hour_crosses_midnight(spark):
    rows = spark.createDataFrame([(at("2023-10-25T00:10:00"),), (at("2023-10-25T00:31:00"),)],
                                 "updateddate timestamp")
    assert filters.rolling_hour(rows, "updateddate", "2023-10-24T23:30:00").count() == 1


@pytest.mark.parametrize("text,ok", [
    ("2023-09-14", True), ("2023-9-4", False), ("23-09-14", False), ("2023-09-14junk", False),
    ("2023-02-30", False), ("2023/09/14", False), ("", False), (" 2023-09-14", False),
    ("2023-13-01", False)])
def test_day_strings(spark, text, ok):
    if ok:
        assert ts.parse_day(text).isoformat() == text
    else:
        with pytest.raises(ValueError):
            ts.parse_day(text)
    row = validate_due_days(spark.createDataFrame([("x", text)], "id string, due_day string")).first()
    assert row.is_valid is ok
    assert (row.parsed_date is not None) is ok


def test_null_due_day_is_invalid(spark):
    row = validate_due_days(spark.createDataFrame([("x", None)], "id string, due_day string")).first()
    assert row.is_valid is False and row.parsed_date is None


def test_range_end_includes_the_whole_end_day(spark):
    end = datetime(2023, 10, 23, 23, 59, 59, 999999, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(1, end), (2, end + timedelta(microseconds=1))],
                                 "k int, updateddate timestamp")
    kept = [r.k for r in filters.date_range(rows, "updateddate", "2023-10-23", "2023-10-23").collect()]
    assert kept == [1]


@pytest.fixture
def stages(spark):
    return spark.createDataFrame([("1", "Done", "a"), ("2", "To-Do", "b"), ("3", None, "b"),
                                  ("4", "To-Do", None)], "id string, stage string, assignee string")


def test_null_stage_is_neither_done_nor_open(stages):
    rows = {(r.metric, r.group_key): r.item_count for r in kpis.kpi_report(stages).collect()}
    assert rows[("total_items", None)] == 4
    assert rows[("completed_items", None)] == 1
    assert rows[("open_items_by_assignee", "b")] == 1
    assert rows[("open_items_by_assignee", None)] == 1
    assert ("open_items_by_assignee", "a") not in rows


def test_variant_spellings_are_open(spark):
    df = spark.createDataFrame([("1", "done", "x"), ("2", "Done ", "x"), ("3", "Done", "x")],
                               "id string, stage string, assignee string")
    rows = {(r.metric, r.group_key): r.item_count for r in kpis.kpi_report(df).collect()}
    assert rows[("completed_items", None)] == 1
    assert rows[("open_items_by_assignee", "x")] == 2
    assert rows[("items_by_stage", "done")] == 1 and rows[("items_by_stage", "Done ")] == 1


def test_empty_report_has_scalar_zeros(spark):
    empty = spark.createDataFrame([], "id string, stage string, assignee string")
    rows = sorted((r.metric, r.group_key, r.item_count) for r in kpis.kpi_report(empty).collect())
    assert rows == [("completed_items", None, 0), ("total_items", None, 0)]


def test_per_second_groups(spark):
    base = datetime(2023, 10, 24, 14, 40, 0, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [("Active", base + timedelta(milliseconds=100), 1.0, 2.0),
         ("Active", base + timedelta(milliseconds=900), 2.0, None),
         ("Active", base + timedelta(seconds=1), 4.0, 1.0)],
        "status string, updateddate timestamp, story_point double, hours double")
    got = sorted((r.time_column, r.status_count, r.total_story_points)
                 for r in rest_of_hour_kpi(rows, ANCHOR).collect())
    assert got == [("14:40:00", 2, 3.0), ("14:40:01", 1, 4.0)]


def test_all_null_measure(spark):
    rows = spark.createDataFrame([("In-Progress", None), ("In-Progress", None)],
                                 "status string, story_point double")
    row = kpis.in_progress_points(rows).first()
    assert row.total_story_points is None and row.status_count == 2


def test_merge_keeps_old_rows(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, v string")
    incoming = spark.createDataFrame([(1, "b"), (2, None), (3, "c")], "id int, v string")
    got = sorted(versions.merge_distinct(target, incoming).collect(), key=lambda r: (r.id, r.v or ""))
    assert [(r.id, r.v) for r in got] == [(1, "a"), (1, "b"), (2, None), (3, "c")]


def test_map_entry_order_does_not_matter(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"},), ({"b": "2", "a": "1"},)],
                               "m map<string,string>")
    df = df.select(F.map_from_entries(F.array_sort(F.map_entries("m"))).alias("m")) \
        .union(spark.createDataFrame([({"b": "2", "a": "1"},)], "m map<string,string>"))
    from worklens.functions.rows import distinct_rows
    assert distinct_rows(df).count() == 1


def test_null_and_empty_maps_stay_apart(spark):
    from worklens.functions.rows import distinct_rows
    df = spark.createDataFrame([(None,), ({},), ({},), ({"a": None},)], "m map<string,string>")
    assert distinct_rows(df).count() == 3


def test_latest_version_ties_and_nulls(spark):
    t = datetime(2023, 10, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [("x", "p1", None, "To-Do"), ("x", "p1", t, "Done"), ("x", "p2", t, "Done"),
         ("y", "p1", None, "A"), ("y", "p1", None, "B")],
        "id string, projectid string, updateddate timestamp, stage string")
    got = {r.id: (r.projectid, r.stage) for r in versions.latest_per_id(rows).collect()}
    assert got == {"x": ("p2", "Done"), "y": ("p1", "B")}


def test_stale_items_floor_days(spark):
    from worklens.operators.current_state import stale_open_items
    as_of = datetime(2023, 12, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [("a", "p", "To-Do", as_of - timedelta(days=30), None),
         ("b", "p", "To-Do", as_of - timedelta(days=30) + timedelta(microseconds=1), None),
         ("c", "p", "Done", as_of - timedelta(days=90), None),
         ("d", "p", "To-Do", None, as_of - timedelta(days=45, hours=1)),
         ("e", "p", "To-Do", None, None)],
        "id string, projectid string, stage string, updateddate timestamp, createddate timestamp")
    got = {r.id: r.idle_days for r in stale_open_items(rows, "2023-12-01T00:00:00", 30).collect()}
    assert got == {"a": 30, "d": 45}


def test_recent_window_and_lookback(spark):
    now = "2023-10-24T14:35:36.784"
    rows = spark.createDataFrame(
        [(1, at("2023-10-24T00:00:00")), (2, at("2023-10-23T23:59:59.999999")),
         (3, at("2023-10-24T14:35:36.784")), (4, at("2023-10-24T14:35:36.785")),
         (5, at("2023-10-24T13:35:36.784")), (6, at("2023-10-24T13:35:36.783")), (7, None)],
        "k int, updateddate timestamp")
    assert {r.k for r in filters.recent(rows, "updateddate", now).collect()} == {1, 3, 5, 6}
    last_hour = filters.recent(rows, "updateddate", now, lookback=timedelta(hours=1))
    assert {r.k for r in last_hour.collect()} == {3, 5}


def test_id_literal_takes_the_column_type(spark):
    from worklens.plans.exports import select_by_id
    rows = spark.createDataFrame([("28",), ("abc",), ("028",)], "id string")
    assert [r.id for r in select_by_id(rows, 28).collect()] == ["28"]


def test_writes_leave_the_catalog_alone(spark, tables_dir, tmp_path):
    from worklens.plans import exports
    before = {t.name for t in spark.catalog.listTables()}
    exports.hourly_kpi_export(spark, tables_dir, output=str(tmp_path / "out"))
    exports.sql_kpi_export(spark, tables_dir, output=str(tmp_path / "sql"))
    after = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    assert after <= before


def test_kpi_column_names(spark, tables_dir):
    from worklens.plans import reports
    assert reports.rolling_hour_kpi(spark, tables_dir).columns == [
        "status", "time_column", "date_column", "total_story_points", "status_count",
        "estimated_time"]
    assert reports.in_progress_points_report(spark, tables_dir).columns == [
        "status", "total_story_points", "status_count"]
    assert reports.daily_status_report(spark, tables_dir).columns == [
        "status", "date_column", "count"]
