"""Version history, changes, handovers and the forecast, against DuckDB and plain Python."""

import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from conftest import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from worklens.operators import history, versions
from worklens.operators.forecast import weeks_needed
from worklens.plans import history as jobs
from worklens.plans import state


@pytest.mark.parametrize("job,sql", [
    (jobs.workitem_history, jobs.WORKITEM_HISTORY_SQL),
    (jobs.stage_dwell_median, jobs.STAGE_DWELL_MEDIAN_SQL),
    (jobs.handover_report, jobs.HANDOVER_REPORT_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_equal_their_statements(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables).collect(), duckdb_rows(tables, sql))


def test_current_versions_are_the_current_state(spark, odd_dir):
    table = jobs.workitem_history(spark, odd_dir)
    current = table.where("is_current").drop("version_no", "valid_from", "valid_to", "is_current")
    assert_same_rows(current.collect(), state.current_frame(spark, odd_dir).collect())


def test_change_log_equals_versions_compared_in_python(spark, odd_dir):
    table = jobs.workitem_history(spark, odd_dir)
    names = [c for c in table.columns[:31] if c not in ("id", "updateddate", "updatedby")]
    by_id = {}
    for row in table.collect():
        by_id.setdefault(row.id, {})[row.version_no] = row
    expected = {(i, n, name) for i, rows in by_id.items() for n in rows if n > 1 for name in names if rows[n][name] != rows[n - 1][name]}
    found = jobs.field_change_log(spark, odd_dir).collect()
    assert expected and {(r.id, r.version_no, r.field) for r in found} == expected and len(found) == len(expected)
    for r in found:
        before, after = by_id[r.id][r.version_no - 1][r.field], by_id[r.id][r.version_no][r.field]
        assert (r.old_value is None, r.new_value is None) == (before is None, after is None)
        if isinstance(after, str):
            assert r.new_value == after


def test_values_as_text(spark):
    numbers = [3.0, 0.25, 1e7, 12345678.9, 1.5e-5, -2.5e300, -1e-300, 0.0, 100.0, 1.25e10]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", history.plain_number(F.col("x")).alias("text")).collect()
    for row in rows:
        assert float(row.text) == row.x and "E" not in row.text and "." in row.text
        assert not row.text.endswith("0") or row.text.endswith(".0")
    made = spark.sql("SELECT map('b', null, 'a', 'x y') AS m, timestamp'2023-10-24 14:35:36.784' AS t, true AS b")
    text = made.select(*[history.value_text(F.col(f.name), f.dataType) for f in made.schema]).first()
    assert tuple(text) == ('{"a":"x y","b":null}', "2023-10-24 14:35:36.784", "true")


def test_item_with_many_versions(spark):
    # Made-up history: one id with 3,000 distinct versions, a few ordinary ids.
    start = datetime(2023, 6, 1, tzinfo=timezone.utc)
    rows = [("hot", start + timedelta(minutes=7 * i), ["To-Do", "Done", "Review"][i % 3]) for i in range(3000)]
    rows += [(f"c{i}", start + timedelta(days=j), s) for i in range(5) for j, s in enumerate(["To-Do", "Done"])]
    df = spark.createDataFrame(rows, "id string, updateddate timestamp, status string")
    found = {(r.from_status, r.to_status): r.transition_count for r in versions.status_transitions(df).collect()}
    assert found == {("To-Do", "Done"): 1005, ("Done", "Review"): 1000, ("Review", "To-Do"): 999}
    numbers = history.chained(df, ["status"]).where("id = 'hot'").orderBy("updateddate").collect()
    assert [r.version_no for r in numbers] == list(range(1, 3001))
    assert all(a.next_time.at == b.updateddate for a, b in zip(numbers, numbers[1:]))


def test_forecast_equals_exact_probabilities():
    lot = random.Random(4)
    for _ in range(60):
        weeks, need = lot.randint(1, 8), lot.randint(1, 25)
        counts = [lot.choice([0, 0, 1, 2, 3, 9]) for _ in range(weeks)]
        done = [c for c in counts if c]
        found = weeks_needed(done, weeks, need, [0.5, 0.85])
        if not done:
            assert found == [None, None]
            continue
        left, week, exact = {0: Fraction(1)}, 0, {}
        while len(exact) < 2:
            week, later = week + 1, {}
            for total, chance in left.items():
                for c in counts:
                    later[min(total + c, need)] = later.get(min(total + c, need), 0) + chance / weeks
            left = later
            for p in (0.5, 0.85):
                if left.get(need, 0) >= Fraction(str(p)):
                    exact.setdefault(p, week)
        assert found == [exact[0.5], exact[0.85]]
    assert weeks_needed([3], 4, 0, [0.5, 0.85]) == [0, 0]
    assert weeks_needed([4_000_000], 1, 40_000_000, [0.5]) in ([10], [11])


def test_forecast_counts(spark, odd_dir):
    rows = jobs.completion_forecast(spark, odd_dir).collect()
    open_items = {r.projectid: r.open_count for r in state.project_kpis(spark, odd_dir).collect()}
    assert {r.projectid: r.open_items for r in rows} == open_items
    for r in rows:
        assert (r.weeks_p50 is None) == (r.finished_items == 0 and r.open_items > 0)


def test_days_of_an_item_with_many_rows_join_up(spark, tables_dir, monkeypatch):
    df = state.workitems(spark, tables_dir)
    jobs = [history.version_history, history.field_changes, history.stage_dwell_median]
    expected = [job(df).collect() for job in jobs]
    monkeypatch.setattr(history, "MANY_ROWS", 2)
    for job, rows in zip(jobs, expected):
        assert_same_rows(job(df).collect(), rows)


def exchanges(df) -> int:
    """How often ``df`` redistributed rows by a key when it ran."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count(" Exchange hashpartitioning")


@pytest.mark.parametrize("job", [history.field_changes, history.stage_stays, history.version_history])
def test_versions_meet_once(spark, tables_dir, job):
    assert exchanges(job(state.workitems(spark, tables_dir))) == 1
