"""Text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_full(c: Column | str) -> Column:
    """Upper-case with the full Unicode mapping and no locale rules.

    The root-locale mapping turns ``ß`` into ``SS``, ``ﬁ`` into ``FI``, both
    ``i`` and dotless ``ı`` into ``I`` and both sigmas into ``Σ``; the result can
    be longer than the input. Evaluating it under the ``UNICODE`` collation makes
    it independent of the JVM's default locale; the result is plain text again.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(F.upper(F.collate(col, "UNICODE")), "UTF8_BINARY")
