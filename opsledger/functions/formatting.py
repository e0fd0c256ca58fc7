"""Numbers rendered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_double_text(x: Column) -> Column:
    """A double in plain decimal notation with the fewest digits that read back.

    Starts from the shortest round-trip text (``1.5E7``, ``10580.06``) and moves
    the decimal point instead of using an exponent, keeping at least one
    fraction digit: ``15000000.0``, ``0.0000123``. NaN and infinities keep
    their names.
    """
    s = x.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    frac_part = F.substring_index(unsigned, ".", -1)
    stripped = F.regexp_replace(F.concat(int_part, frac_part), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    point = F.length(int_part) + exponent
    n = F.length(digits)
    whole = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.left(digits, point), F.lit("."), F.right(digits, n - point)))
    )
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), whole)
    scientific = s.contains("E") & ~s.contains("Infinity") & (s != F.lit("NaN"))
    return F.when(scientific, signed).otherwise(s)


def decimal_text(d: Column) -> Column:
    """An exact decimal as plain text with all its scale digits (``1234.50``)."""
    return d.cast("string")


def one_decimal(x: Column) -> Column:
    """A double with one decimal, rounded half up from its shortest text.

    ``70.35`` gives ``70.4``; NaN and infinities keep their names.
    """
    return F.format_string("%.1f", x)
