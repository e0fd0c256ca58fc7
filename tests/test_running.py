"""Running values and exact totals against plain Python."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from opsledger.operators.running import others_ahead, running_value
from opsledger.operators.totals import exact_totals
from tests.conftest import explain_text


@pytest.mark.parametrize("how,before", [("sum", False), ("sum", True), ("max", False), ("max", True)])
def test_running_values_of_groups_that_span_ranges(spark, how, before):
    # One group holds most rows, so it spreads over several ranges; another has no name.
    rows = [("hot", i, i * 37 % 101) for i in range(3000)] + [(None, i, i) for i in range(40)] + [(f"g{i}", 0, i) for i in range(30)]
    shuffled = random.Random(1).sample(rows, len(rows))
    frame = spark.createDataFrame(shuffled, "name string, place int, amount bigint").repartition(8)
    found = running_value(frame, F.col("amount"), "so_far", [F.col("place").desc()], ["name"], how, before).collect()
    wanted = set()
    for name in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == name), key=lambda row: -row[1])
        values = list(accumulate((row[2] for row in group), max if how == "max" else None))
        wanted |= {(*row, value) for row, value in zip(group, [None, *values] if before else values, strict=False)}
    assert len(found) == len(rows) and {tuple(row) for row in found} == wanted


def test_running_values_without_groups_or_rows(spark):
    frame = spark.createDataFrame([(i, 1) for i in range(50)], "place int, one int")
    found = running_value(frame, F.col("one"), "n", [F.col("place").asc()])
    assert all(row.n == row.place + 1 for row in found.collect())
    assert running_value(frame.limit(0), F.col("one"), "n", [F.col("place").asc()], ["one"]).count() == 0


def test_others_ahead_are_counted_without_gathering_rows_again(spark):
    rows = [(i // 700, i % 700, i % 7 < 3 if i % 50 else None) for i in range(5000)]
    shuffled = random.Random(2).sample(rows, len(rows))
    frame = spark.createDataFrame(shuffled, "name int, place int, chosen boolean").repartition(8)
    found = others_ahead(frame, F.col("chosen"), "others", [F.col("name"), F.col("place")])
    ahead = accumulate((not row[2] for row in rows), initial=0)
    assert sorted(map(tuple, found.collect())) == [(*row, n) for row, n in zip(rows, ahead, strict=False) if row[2]]
    # Only the totals of the ranges are shuffled once rows are in order.
    plan = explain_text(found)
    assert plan.count("hashpartitioning(") == plan.count("hashpartitioning(_range") > 0
    assert others_ahead(frame.limit(0), F.col("chosen"), "others", [F.col("place")]).count() == 0


def totals(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    others = {"n": (F.count(F.lit(1)), F.sum), "most": (F.max("amount"), F.max)}
    found = exact_totals(spark.createDataFrame(rows, "key string, amount double"), ["key"], "amount", "total", others)
    return {row.key: row for row in found.collect()}


def test_exact_totals_of_amounts_of_any_size(spark):
    inf = float("inf")
    groups = {
        "cents": [0.1, 0.2, None], "huge": [1e30, 1.0], "cancel": [1e300, 0.25, -1e300, 5e-7], "tiny": [1e-12] * 10 + [3e-300],
        "many": [0.1] * 1000, None: [12345678.9, 1e8], "endless": [inf, 20000.0], "nan": [inf, -inf], "none": [None], "most": [1.7e308],
    }
    found = totals(spark, groups)
    for key, values in groups.items():
        values = [v for v in values if v is not None]
        if values and all(map(math.isfinite, values)):
            assert found[key].total == pytest.approx(float(sum(Fraction(str(v)) for v in values)), rel=1e-15)
        assert found[key].n == len(groups[key]) and (key == "nan" or found[key].most == max(values, default=None))
    assert found["cents"].total == 0.3 and found["many"].total == 100.0 and found["none"].total is None
    assert found["endless"].total == inf and math.isnan(found["nan"].total)
