"""Time-series points as line-protocol text.

``measurement[,userId=tag] field=value millis``: commas and spaces in the
measurement, and commas, ``=`` and spaces in the tag value, are escaped with a
backslash; the tag is left out when null; the value is plain decimal text; the
time is whole milliseconds since the epoch (negative before 1970).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsledger.functions.formatting import plain_double_text


def escape_measurement(c: Column) -> Column:
    return F.regexp_replace(c, r"([, ])", r"\\$1")


def escape_tag_value(c: Column) -> Column:
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def point_line(measurement: Column, user_id: Column, field: Column, value: Column, time: Column) -> Column:
    tag = F.when(user_id.isNull(), F.lit("")).otherwise(F.concat(F.lit(",userId="), escape_tag_value(user_id)))
    return F.concat(
        escape_measurement(measurement),
        tag,
        F.lit(" "),
        field,
        F.lit("="),
        plain_double_text(value),
        F.lit(" "),
        F.unix_millis(time).cast("string"),
    )
