"""Top-k, globally and within groups.

Global top-k is an ordered limit, planned as ``TakeOrderedAndProject``: every
task keeps its own k best rows, so only k rows per task reach the final
merge. Top-k within groups is a ``row_number`` filter; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most k rows
per group and a hot group cannot flood one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, optionally numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window sees only the k kept rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """For each group, its first ``k`` rows by ``order``, numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
