"""JDBC helpers that need no database: options, map encoding, partition checks, retries."""

import pytest
from pyspark.sql import functions as F

from worklens.functions.rows import sorted_json
from worklens.sources.jdbc import jdbc_options, maps_as_json, read_jdbc


def test_options_carry_connection_and_extras():
    # Made-up host, user and password for the test; nothing connects.
    opts = jdbc_options("jdbc:postgresql://db/x", "public.workitem", user="u", password="p",
                        driver="org.postgresql.Driver", fetchsize=1000, queryTimeout=None)
    assert opts == {"url": "jdbc:postgresql://db/x", "dbtable": "public.workitem", "user": "u",
                    "password": "p", "driver": "org.postgresql.Driver", "fetchsize": "1000"}


def test_maps_travel_as_sorted_json(spark):
    df = spark.createDataFrame([(1, {"b": "2", "a": None}), (2, None), (3, {})],
                               "k int, m map<string,string>")
    got = {r.k: r.m for r in maps_as_json(df).collect()}
    assert got == {1: '{"a":null,"b":"2"}', 2: None, 3: "{}"}
    assert dict(maps_as_json(df).dtypes)["m"] == "string"


def test_sorted_json_ignores_entry_order(spark):
    df = spark.createDataFrame([({"x": "1", "y": "2"},)], "m map<string,string>")
    swapped = df.select(F.map_concat(F.create_map(F.lit("y"), F.lit("2")),
                                     F.create_map(F.lit("x"), F.lit("1"))).alias("m"))
    assert df.select(sorted_json(F.col("m"))).first()[0] == \
        swapped.select(sorted_json(F.col("m"))).first()[0]


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://x", "t", partition_column="id")


def test_unreachable_source_raises_after_the_attempts(spark):
    # A URL no installed driver accepts: opening fails without any database.
    with pytest.raises(Exception, match="(?i)driver|suitable"):
        read_jdbc(spark, "jdbc:nosuchvendor://nowhere/db", "workitem", attempts=2)
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:nosuchvendor://nowhere/db", "workitem", attempts=0)
