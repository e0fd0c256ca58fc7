"""Latest value per key in an append-only log.

Rows are grouped by key (nulls equal to nulls) and the row with the greatest
ordering value wins. This is one hash aggregate: each task keeps only the
winner per key before the shuffle, so a hot key costs no more than its
number of map tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``order`` and ``values`` columns of the row
    whose ``order`` tuple is greatest (the order is unique within a key).

    With one ordering column (a write sequence, a batch id) each value is a
    ``max_by`` over it, which runs as a hash aggregate; an ordering of several
    columns compares them as one struct, which Spark aggregates by sorting.
    """
    if len(order) == 1:
        (o,) = order
        aggs = [F.max(o).alias(o), *[F.max_by(v, o).alias(v) for v in values]]
        return df.groupBy(*keys).agg(*aggs).select(*keys, o, *values)
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (*order, *values)])


def empty_as_null(c: Column) -> Column:
    """Treat an empty string as null."""
    return F.when(c != "", c)
