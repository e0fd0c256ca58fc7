"""Split parsed records into accepted rows and rejected rows with a reason.

Parsing computes a ``reason`` column (null when the record is usable) once
per record, in its own projection. The split must not repeat that work: a
plain ``where(reason IS NULL)`` would be pushed by the optimizer below the
projection, with the whole parse copied into the filter and evaluated again.
Each side is therefore a generator that emits zero or one row per record from
the already computed columns; generators are never crossed by filter
pushdown, so the parse runs exactly once and the split stays inside the same
stage (no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Rows of ``df`` meeting ``condition`` over its already computed columns.

    Unlike ``where``, the condition is never pushed below the projection that
    computed its inputs, so expensive expressions are not evaluated twice.
    """
    cols = columns if columns is not None else list(df.columns)
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_kept")).select("_kept.*")


def accepted(parsed: DataFrame, columns: Sequence[str | Column] | None = None, reason_col: str = "reason") -> DataFrame:
    """Records without a reason, with ``columns`` (default: all but the reason)."""
    cols = columns if columns is not None else [c for c in parsed.columns if c != reason_col]
    return keep_where(parsed, F.col(reason_col).isNull(), cols)


def rejected(parsed: DataFrame, columns: Sequence[str | Column] | None = None, reason_col: str = "reason") -> DataFrame:
    """Records with a reason, with ``columns`` (default: all, reason included)."""
    cols = columns if columns is not None else list(parsed.columns)
    return keep_where(parsed, F.col(reason_col).isNotNull(), cols)
