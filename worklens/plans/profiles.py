"""Profiling jobs: contributor counts, story-point quantiles, heavy projects, raw-data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import quality, sketches
from worklens.plans.state import current_frame, workitems
from worklens.session import use_utc
from worklens.sources.tables import read_table


def approx_distinct_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_contributors(workitems(spark, tables_dir))


def exact_distinct_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.exact_distinct_contributors(workitems(spark, tables_dir))


def story_point_quantiles(spark: SparkSession, tables_dir: str,
                          current_table: str | None = None) -> DataFrame:
    return sketches.story_point_quantiles(current_frame(spark, tables_dir, current_table))


def frequent_projects(spark: SparkSession, tables_dir: str, support: float = 0.02) -> DataFrame:
    return sketches.frequent_projects(workitems(spark, tables_dir), support)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "workitem_raw")


def due_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_due_days(_raw(spark, tables_dir))


def raw_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.field_profile(_raw(spark, tables_dir))


# DuckDB statements for tests.
EXACT_DISTINCT_CONTRIBUTORS_SQL = """
SELECT projectid, count(DISTINCT u)::BIGINT AS contributors, count(DISTINCT createdby)::BIGINT AS creators
FROM (SELECT projectid, createdby, unnest([createdby, updatedby]) AS u FROM workitem)
GROUP BY projectid
"""

FREQUENT_PROJECTS_SQL = """
SELECT projectid, count(*) / (SELECT count(*) FROM workitem) AS row_share
FROM workitem GROUP BY projectid
HAVING count(*) / (SELECT count(*) FROM workitem) >= 0.02
"""

DUE_DATE_VALIDATION_SQL = """
SELECT id, due_day,
       CASE WHEN regexp_full_match(due_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(due_day, '%Y-%m-%d')::DATE END
         AS parsed_date,
       coalesce(regexp_full_match(due_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(due_day, '%Y-%m-%d') IS NOT NULL, false) AS is_valid
FROM workitem_raw
"""
