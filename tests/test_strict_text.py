"""Text that only begins like a value is refused; a half-written mark is never taken for none."""

import pytest
from pyspark.sql import functions as F

from worklens.functions.conversions import to_customfields, to_decimal
from worklens.plans.exports import read_mark
from worklens.sources.storage import read_text, write_text


def test_only_whole_values_convert(spark):
    # Made-up records with text after the value.
    rows = [('{"a":"b"}]junk', None), ('{"a":"b"}}junk', None), ('{"a":"b"},"y":{"c":"d"}', None), ('{"a":"b"}', "3"), ('{"a":"b"} junk', "3\n"), ("{'a':'b'}", "x"), ('{"a":"b"},{"c":"d"}', "3.5"), (None, None)]
    df = spark.createDataFrame(rows, "fields string, number string")
    got = df.select(to_customfields(F.col("fields")).alias("f"), to_decimal(F.col("number")).alias("n")).collect()
    assert [r.f for r in got] == [None, None, None, {"a": "b"}, None, None, None, None]
    assert [r.n for r in got] == [None, None, None, 3.0, None, None, 3.5, None]


def test_marks_survive_an_interrupted_write(spark, tmp_path):
    path = str(tmp_path / "mark")
    assert read_mark(spark, path) is None
    write_text(spark, path, "2023-10-24T14:35:36.784000")
    write_text(spark, path, "2023-10-25T00:00:00.000000")
    assert read_mark(spark, path).day == 25
    (tmp_path / "mark").rename(tmp_path / "mark.new")
    assert read_text(spark, path).startswith("2023-10-25")
    write_text(spark, path, "")
    with pytest.raises(ValueError):
        read_mark(spark, path)
