"""Exact totals of floating-point amounts of any size.

A double is taken as the decimal number it prints as. Its digits are summed as
decimals among numbers of similar size, so neither the order of addition nor a
single huge amount changes a result. The few partial sums of a group, one per
eight powers of ten, are then put together from the smallest to the largest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = 8


def exact_totals(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    total: str,
    others: Mapping[str, tuple[Column, Callable[[str], Column]]],
) -> DataFrame:
    """Group ``df`` by ``keys`` and sum ``value`` as ``total``.

    ``others`` are further aggregates: each a column over the rows, and the function
    that combines its partial results, such as ``(F.count("*"), F.sum)``. Infinities
    and NaN add up as doubles do, null counts for nothing, and a group without values has a null total.
    """
    number = F.col(value)
    finite = F.abs(number) < float("inf")
    parts = F.split(F.when(finite, number).cast("string"), "E")
    power = F.coalesce(F.get(parts, F.lit(1)).cast("int"), F.lit(0))
    digits = F.concat(parts[0], F.lit("E"), F.pmod(power, F.lit(_STEP))).cast("decimal(38,20)")
    group = df.groupBy(*keys, F.floor(power / _STEP).alias("_size"))
    partial = group.agg(
        F.sum(digits).alias("_sum"),
        F.sum(F.when(~finite, number)).alias("_unbounded"),
        *(column.alias(name) for name, (column, _) in others.items()),
    )
    names = [name for name in partial.columns if name not in {"_size", "_sum", "_unbounded", *others}]
    exact = F.concat(F.col("_sum").cast("string"), F.lit("E"), F.col("_size") * _STEP).cast("double")
    sums = F.array_sort(F.collect_list(F.when(F.col("_sum").isNotNull(), F.struct("_size", exact.alias("sum")))))
    added = F.when(F.size(sums) > 0, F.aggregate(sums, F.lit(0.0), lambda so_far, part: so_far + part["sum"]))
    return partial.groupBy(*names).agg(
        *(combine(name).alias(name) for name, (_, combine) in others.items()),
        F.coalesce(F.sum("_unbounded"), added).alias(total),
    )
