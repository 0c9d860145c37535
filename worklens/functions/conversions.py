"""Text -> typed value conversions for raw work-item exports.

Each function maps a string column to a typed column and yields NULL for
text that is not a well-formed value, so a bad field never fails a job.
All of them are built-in Spark expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# 'yyyy-MM-dd', optionally followed by ' HH:mm:ss' or 'THH:mm:ss' and a fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# Exactly four digits, '-', two digits, '-', two digits.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Accepted spellings of booleans, compared case-insensitively after trimming.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

CUSTOMFIELDS_TYPE = T.MapType(T.StringType(), T.StringType(), True)


def is_blank(c: Column) -> Column:
    """Non-NULL text that is empty or only white space."""
    return c.isNotNull() & (F.regexp_replace(c, r"\s", "") == "")


def to_decimal(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(T.DoubleType()))


def to_integer(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(T.IntegerType()))


def to_boolean(c: Column) -> Column:
    t = F.lower(F.trim(c))
    return (F.when(t.isin(TRUE_WORDS), F.lit(True))
            .when(t.isin(FALSE_WORDS), F.lit(False)))


def to_utc_timestamp_value(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f]', the same with 'T', or 'yyyy-MM-dd' (midnight), as UTC.

    The text is normalised and given an explicit 'Z' zone before the cast,
    so the result does not depend on the session time zone; impossible
    dates such as 2023-02-30 become NULL.
    """
    t = F.trim(c)
    with_time = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(
        F.regexp_replace(t, "T", " "))
    return F.when(t.rlike(TIMESTAMP_PATTERN),
                  F.concat(with_time, F.lit("Z")).try_cast(T.TimestampType()))


def to_customfields(c: Column) -> Column:
    """A JSON object of text (or null) values -> map; anything else -> NULL.

    The text is parsed once into a map of variants so that non-text values
    (numbers, nested objects) can be told apart and refused as a whole.
    """
    # The text has to be an object both as the only element of a list and as the value of a field. What
    # follows an object could close one of them early, but not both.
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,variant>>", strict)
    held = F.from_json(F.concat(F.lit('{"x":'), c, F.lit("}")), "x map<string,variant>", strict)
    parsed = F.when((F.size(listed) == 1) & held["x"].isNotNull(), F.element_at(listed, 1))
    only_text = F.forall(
        F.map_values(parsed),
        lambda v: F.is_variant_null(v) | (F.schema_of_variant(v) == F.lit("STRING")))
    return F.when(only_text, F.transform_values(
        parsed, lambda _k, v: F.variant_get(v, "$", "string"))).cast(CUSTOMFIELDS_TYPE)


def to_day(c: Column) -> Column:
    """A strict, zero-padded 'yyyy-MM-dd' calendar date, else NULL."""
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


# Declared type of each raw column that needs a conversion.
CONVERTERS = {
    "story_point": to_decimal,
    "hours": to_decimal,
    "progress": to_integer,
    "overdue": to_boolean,
    "createddate": to_utc_timestamp_value,
    "updateddate": to_utc_timestamp_value,
    "due_date": to_utc_timestamp_value,
    "customfields": to_customfields,
}
