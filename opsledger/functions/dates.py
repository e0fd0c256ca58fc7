"""Calendar dates and instants written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by one space and a time of day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# An ISO-8601 instant: seconds required, 1 to 9 fraction digits, then Z or an offset.
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def day_from_text(c: Column) -> Column:
    """The calendar day of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text.

    Any other layout, surrounding space, an impossible day or time, or null
    gives null.
    """
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    with_time = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(c.rlike(DATE_TEXT) & ((F.length(c) == 10) | with_time.isNotNull()), day)


def parse_iso_instant(c: Column) -> Column:
    """The instant of strict ISO-8601 text, or null.

    Bare dates, zone-less times and impossible dates or offsets give null.
    Fraction digits beyond microseconds are cut off.
    """
    return F.when(c.rlike(ISO_INSTANT_TEXT), F.try_to_timestamp(c))


def truncate_millis(ts: Column) -> Column:
    """Cut an instant to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant cut to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_midnight(day: Column) -> Column:
    """The instant at which a calendar date starts in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))
