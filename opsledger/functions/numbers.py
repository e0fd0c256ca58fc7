"""Text to number conversions that return null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of the special double values that are accepted as written.
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_int(c: Column) -> Column:
    """A 32-bit integer with optional sign; surrounding spaces are ignored."""
    return c.try_cast("int")


def parse_decimal(c: Column, precision: int = 20, scale: int = 2) -> Column:
    """A decimal number as ``decimal(precision, scale)``; null when unparsable."""
    return c.try_cast(f"decimal({precision},{scale})")


def parse_measurement(c: Column) -> Column:
    """A double written as decimal text, or exactly ``NaN``/``Infinity``/``-Infinity``.

    Surrounding white space is ignored. Other spellings (``nan``, ``inf``,
    hexadecimal, type suffixes, empty text) give null.
    """
    t = strip_space(c)
    accepted = t.rlike(DECIMAL_TEXT) | t.isin(*SPECIAL_DOUBLES)
    return F.when(accepted, t.try_cast("double"))


def is_finite(c: Column) -> Column:
    """True for numbers that are neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) != float("inf"))
