"""Laws on generated inputs: report identities, merge and upsert idempotence, skew safety."""

import contextlib
import io
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows
from worklens.functions.rows import distinct_rows
from worklens.operators import kpis, versions

# Made-up stage and assignee spellings, including variants that must stay apart.
STAGES = st.sampled_from(["Done", "done", "Done ", "To-Do", "Review", None])
ASSIGNEES = st.sampled_from(["ann", "Ann", " ann", "bo", None])
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(STAGES, ASSIGNEES), max_size=40))
def test_report_identities(spark, rows):
    summary = spark.createDataFrame([(str(i), s, a) for i, (s, a) in enumerate(rows)],
                                    "id string, stage string, assignee string")
    got = {}
    for r in kpis.kpi_report(summary).collect():
        got.setdefault(r.metric, {})[r.group_key] = r.item_count
    total = len(rows)
    assert got["total_items"] == {None: total}
    assert got["completed_items"] == {None: sum(1 for s, _ in rows if s == "Done")}
    assert sum(got.get("items_by_stage", {}).values()) == total
    assert sum(got.get("items_by_assignee", {}).values()) == total
    opened = got.get("open_items_by_assignee", {})
    assert all(v > 0 for v in opened.values())
    nulls = sum(1 for s, _ in rows if s is None)
    assert got["completed_items"][None] + sum(opened.values()) + nulls == total


ROWS = st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]),
                          st.sampled_from([None, {}, {"k": "v"}, {"k": None, "j": "w"}])),
                max_size=25)


@SETTINGS
@given(ROWS, ROWS)
def test_merge_is_idempotent_and_keeps_every_row(spark, target, incoming):
    schema = "id int, v string, m map<string,string>"
    t = spark.createDataFrame(target, schema)
    i = spark.createDataFrame(incoming, schema)
    once = versions.merge_distinct(t, i)
    twice = versions.merge_distinct(once, i)
    assert_same_rows(twice.collect(), once.collect())
    assert once.count() == distinct_rows(t.union(i)).count() <= len(target) + len(incoming)


STAMP = st.one_of(st.none(), st.integers(0, 5).map(
    lambda h: datetime(2023, 10, 1, tzinfo=timezone.utc) + timedelta(hours=h)))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), STAMP, st.sampled_from(["x", "y", None])),
                min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(0, 7), STAMP, st.sampled_from(["x", "y", None])),
                max_size=15))
def test_upsert_matches_latest_over_everything(spark, stored, batch):
    schema = "id int, updateddate timestamp, status string"
    log = spark.createDataFrame(stored, schema)
    incoming = spark.createDataFrame(batch, schema)
    current = versions.latest_per_id(log)
    upserted = versions.upsert_latest(current, incoming)
    expected = versions.latest_per_id(log.unionByName(incoming))
    assert_same_rows(upserted.collect(), expected.collect())
    assert_same_rows(versions.upsert_latest(upserted, incoming).collect(), expected.collect())


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_hot_groups_are_reduced_before_the_shuffle(spark):
    # One made-up row repeated 20,000 times plus a few others: a hot id and a hot group of copies.
    hot = spark.range(20_000).selectExpr("'hot' AS id", "'p1' AS projectid",
                                         "timestamp'2023-10-01 00:00:00' AS updateddate")
    rest = spark.range(50).selectExpr("CAST(id AS STRING) AS id", "'p2' AS projectid",
                                      "timestamp'2023-10-02 00:00:00' AS updateddate")
    rows = hot.unionByName(rest)
    latest = versions.latest_per_id(rows)
    text = plan_of(latest)
    assert text.index("partial_max") > text.index("Exchange")  # printed top-down
    assert latest.count() == 51
    assert distinct_rows(rows).count() == 51
    assert "partial" in plan_of(kpis.kpi_report(rows.selectExpr(
        "id", "projectid AS stage", "projectid AS assignee")))
