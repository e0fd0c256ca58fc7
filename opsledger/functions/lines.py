"""Delimited text lines split into positional fields (no quoting rules)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split on every ``sep``, dropping trailing empty fields.

    Quotes mean nothing here, so ``"a,b"`` is two fields. A line made only of
    separators has no fields; an empty line has one empty field.
    """
    c = F.col(line) if isinstance(line, str) else line
    escaped = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    trimmed = F.regexp_replace(c, rf"({escaped})+\z", "")
    only_separators = (F.length(c) > 0) & (F.length(trimmed) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(trimmed, escaped, -1))


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(parts, index)
