"""Raw text work-item records: typed conversion with rejects, date checks, profiling.

A raw export carries every field as text. Conversion matches raw columns
to the declared work-item schema by name: text columns keep their exact
value, typed columns go through the converters in
:mod:`worklens.functions.conversions` (bad text becomes NULL, never an
error), missing columns are NULL and extra columns are dropped. A record
whose required fields are NULL after conversion is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.functions.conversions import CONVERTERS, is_blank, to_day
from worklens.sources.schema import REQUIRED_COLUMNS, WORKITEM_FIELDS

REJECT_FLAG = "_rejected"


def typed_column(raw: DataFrame, name: str, dtype: T.DataType) -> Column:
    if name not in raw.columns:
        return F.lit(None).cast(dtype)
    if name in CONVERTERS:
        return CONVERTERS[name](F.col(name)).cast(dtype)
    return F.col(name).cast(dtype)


def conform(raw: DataFrame) -> DataFrame:
    """Typed work-item columns in declared order, the raw record, and a reject flag.

    Output columns: the 31 declared fields, ``_raw`` (a struct of the raw
    record's own columns) and ``_rejected``.
    """
    typed = [typed_column(raw, name, dtype).alias(name) for name, dtype, _ in WORKITEM_FIELDS]
    out = raw.select(*typed, F.struct(*[F.col(c) for c in raw.columns]).alias("_raw"))
    rejected = F.lit(False)
    for name in REQUIRED_COLUMNS:
        rejected = rejected | F.col(name).isNull()
    return out.withColumn(REJECT_FLAG, rejected)


def accepted_rows(conformed: DataFrame) -> DataFrame:
    return conformed.where(~F.col(REJECT_FLAG)).select(*[n for n, _, _ in WORKITEM_FIELDS])


def rejected_rows(conformed: DataFrame) -> DataFrame:
    """Rejected records with their raw values, as they arrived."""
    return conformed.where(F.col(REJECT_FLAG)).select("_raw.*")


def validate_due_days(raw: DataFrame, column: str = "due_day") -> DataFrame:
    """Flag each record's day text as a valid zero-padded ``yyyy-MM-dd`` date and parse it."""
    parsed = to_day(F.col(column))
    return raw.select("id", F.col(column), parsed.alias("parsed_date"),
                      parsed.isNotNull().alias("is_valid"))


def field_profile(raw: DataFrame, exclude: tuple[str, ...] = ("loaded_from",)) -> DataFrame:
    """Per raw column: rows, NULL values, blank values, and values conversion turns into NULL.

    One scan and one global aggregate (partial per task); the single result
    row is unpivoted into one row per column.
    """
    columns = [c for c in raw.columns if c not in exclude]
    checks = {**CONVERTERS, "due_day": to_day}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(is_blank(c)).alias(f"_b{i}"))
        if name in checks:
            bad = c.isNotNull() & ~is_blank(c) & checks[name](c).isNull()
            aggs.append(F.count_if(bad).alias(f"_i{i}"))
        else:
            aggs.append(F.lit(0).cast(T.LongType()).alias(f"_i{i}"))
    totals = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("row_count"),
                 F.col(f"_n{i}").alias("null_count"), F.col(f"_b{i}").alias("blank_count"),
                 F.col(f"_i{i}").alias("invalid_count"))
        for i, name in enumerate(columns)])
    return totals.select(F.inline(rows))
