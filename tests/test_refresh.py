"""Refresh jobs, the reference audit and callers' SQL."""

import pytest
from conftest import assert_same_rows, duckdb_rows

from worklens.operators.summary import reference_audit
from worklens.plans import refresh
from worklens.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (refresh.audit_references, refresh.REFERENCE_AUDIT_SQL),
    (refresh.caller_sql_report, refresh.OPEN_TASKS_BY_GRADE_SQL),
    (refresh.summary_refresh, refresh.SUMMARY_REFRESH_SQL),
])
def test_jobs_equal_their_statements(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def test_summary_refresh_replaces_its_table_and_settles(spark, odd_dir, tmp_path):
    target = str(tmp_path / "summary")
    read_table(spark, odd_dir, "workitem_summary").write.parquet(target)
    first = refresh.summary_refresh(spark, odd_dir, target).collect()
    assert_same_rows(refresh.summary_refresh(spark, odd_dir, target).collect(), first)


def test_nightly_refresh_through_the_callers_tables(spark, odd_dir):
    tables = {n: read_table(spark, odd_dir, n) for n in ("workitem", "workitem_batch", "workitem_raw", "workitem_summary")}
    written = {}
    report = refresh.refresh_all(tables.__getitem__, lambda df, name: written.__setitem__(name, df)).collect()
    assert set(written) == {"workitem_rejects", "current_workitems", "workitem_summary", "kpi_report"}
    assert written["workitem_rejects"].columns == tables["workitem_raw"].columns
    again = refresh.refresh_all({**tables, **written}.__getitem__, lambda df, name: None).collect()
    assert_same_rows(again, report)
    total = next(r.item_count for r in report if r.metric == "total_items")
    assert total >= written["current_workitems"].count()


def test_values_are_bound_and_views_restored(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("manager")
    quoted = "x' OR '1' = '1"  # made up: text that would change the query if it were pasted in
    rows = refresh.caller_sql_report(spark, odd_dir, "SELECT count(*) AS n FROM manager WHERE manager_name = :name", {"name": quoted})
    assert rows.first().n == 0
    assert spark.table("manager").count() == 3
    spark.catalog.dropTempView("manager")


def test_audit_lists_references_of_empty_tables(spark):
    tables = {"a": spark.createDataFrame([], "x string"), "b": spark.createDataFrame([("1",)], "y string")}
    assert [tuple(r) for r in reference_audit(tables, {"a.x": "b.y"}).collect()] == [("a.x", "b.y", 0, 0, 0, 0)]
