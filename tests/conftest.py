"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import SparkSession

from worklens.session import DEFAULT_CONF

WORK_TABLES = ["workitem", "workitem_batch", "workitem_summary", "workitem_raw", "manager",
               "employee_output", "manager_rank", "rank_grade", "workitem_effort"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("worklens-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a private temporary folder stands in
        # for the cluster's shared checkpoint folder.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="worklens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duckdb_rows(tables_dir: str, sql: str, tables=WORK_TABLES) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, x) for k, x in v.items())))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return ("m", tuple(sorted(v)))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, (bool, str)):
        return ("f", round(float(v), 6))
    return ("v", v)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r.asDict().values() if hasattr(r, "asDict") else r))
           for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, expected_rows):
    got, want = normalized(spark_rows), normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
