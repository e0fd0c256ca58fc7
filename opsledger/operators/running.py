"""Running totals over an ordered key, computed in parallel.

A running total over a global order is a prefix sum. Instead of passing every
row through one task, rows are range-partitioned on the order key; each range
computes its own running sums in parallel, the ranges' totals (one row per
range) are turned into offsets, and each row adds the offset of its range.
Only the per-range totals are gathered, and their count is bounded by the
number of ranges, so that side is broadcast with a known size.

The range assignment is checkpointed (written below ``spark.checkpoint.dir``)
before it is used twice, so a re-executed task can never see different range
boundaries than the offsets were computed from.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.session import checkpoint_root

# Upper bound on ranges, which bounds the broadcast table of range offsets.
MAX_RANGES = 1024


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over this row and every row
    whose ``order_col`` sorts before it (``order_col`` values are distinct)."""
    n = ranges or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    n = min(n, MAX_RANGES)
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, F.col(order_col).asc_nulls_first())
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range").orderBy(F.col(order_col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(value_col).over(within))
    totals = local.groupBy("_range").agg(F.sum(value_col).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.withColumn(out_col, F.col("_local") + F.col("_offset")).drop("_range", "_local", "_offset")


_COMBINED = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest)}


def running_value(
    df: DataFrame,
    value: Column,
    out_col: str,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    how: str = "sum",
    before: bool = False,
) -> DataFrame:
    """Add ``out_col``: the ``sum`` or ``max`` of ``value`` over this row and the rows of its group ahead of it.

    ``order`` should leave no ties. With ``before`` the row itself is left out, and the first row
    of a group gets null. Groups are equal if all ``groups`` columns are, nulls included. A group of any
    size spreads over ranges. Only the group at the start of a range can have begun in an earlier one,
    so what is carried over is one row for each range at most.
    """
    aggregate, combine = _COMBINED[how]
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in groups]
    ranged = df.withColumn("_value", value).repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *keys).agg(aggregate("_value").alias("_total"))
    names = [f"_group_{i}" for i in range(len(groups))]
    carried = totals.select(
        F.col("_range").alias("_own_range"),
        *(key.alias(name) for key, name in zip(keys, names, strict=True)),
        aggregate("_total").over(earlier).alias("_carried"),
    ).where("_carried is not null")
    same = [F.col(group).eqNullSafe(F.col(name)) for group, name in zip(groups, names, strict=True)]
    joined = ranged.withColumn("_local", aggregate("_value").over(within)).join(
        F.broadcast(carried), reduce(lambda a, b: a & b, same, F.col("_range") == F.col("_own_range")), "left"
    )
    local, carried_over = F.col("_local"), F.col("_carried")
    return joined.withColumn(out_col, F.coalesce(combine(local, carried_over), local, carried_over)).drop(
        "_range", "_own_range", "_value", "_local", "_carried", *names
    )


def others_ahead(df: DataFrame, chosen: Column, out_col: str, order: Sequence[Column]) -> DataFrame:
    """The ``chosen`` rows, with ``out_col``: how many of the other rows are ahead of them in ``order``.

    Rows are sorted in ranges. In a range, the number of a row less its number among the chosen ones
    is the count of others ahead, so no window has to gather all rows again. The others in earlier
    ranges are added to it; these are one row for each range.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.withColumn("_chosen", F.coalesce(chosen, F.lit(False))).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ordered.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row"))
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_range").agg(F.count_if(~F.col("_chosen")).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    numbered = ranged.where("_chosen").withColumn("_nth", F.monotonically_increasing_id())
    return (
        numbered.join(F.broadcast(carried), "_range")
        .withColumn(out_col, F.col("_row") - F.col("_nth") + F.col("_carried"))
        .drop("_chosen", "_range", "_row", "_nth", "_carried")
    )
