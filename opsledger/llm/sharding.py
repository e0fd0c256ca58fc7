"""Dealing documents to shards of nearly equal size by Karmarkar-Karp differencing.

Equal texts form a group that is never divided. Each task differences the groups
of one slice of the digests into partial partitions. These are differenced with each
other, in several rounds if there are very many, and every document looks up its shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

ROW_OVERHEAD = 8
# Documents for each task that differences groups or numbers the rows of a shard.
ROWS_PER_SLICE = 20_000
# Partial partitions that one task, and in the end the driver, combines.
COMBINED_AT_ONCE = 4096


def difference(parts: list[np.ndarray], leave: int = 1) -> tuple[np.ndarray, list[np.ndarray]]:
    """Combine partial partitions until ``leave`` are left; ``parts`` hold one total per shard each.

    The two with the largest spread are combined again and again, the largest
    total of one with the smallest of the other. Returns for each part the number
    of the remaining partition it went into, and the place there of each of its totals.
    """

    def entry(number: int, totals: np.ndarray) -> tuple[int, int, np.ndarray]:
        order = np.argsort(-totals, kind="stable")
        orders.append(order)
        return int(totals[order[-1]] - totals[order[0]]), number, totals[order]

    orders: list[np.ndarray] = []
    heap = [entry(number, totals) for number, totals in enumerate(parts)]
    heapq.heapify(heap)
    children: dict[int, tuple[int, int]] = {}
    while len(heap) > leave:
        _, a, first = heapq.heappop(heap)
        _, b, second = heapq.heappop(heap)
        children[len(orders)] = (a, b)
        heapq.heappush(heap, entry(len(orders), first + second[::-1]))
    # Back from the remaining partitions to the parts: where does each sorted position end?
    ends = {number: (left, np.arange(len(totals))) for left, (_, number, totals) in enumerate(heap)}
    for number in range(len(orders) - 1, -1, -1):
        left, sorted_places = ends.pop(number)
        places = np.empty_like(sorted_places)
        places[orders[number]] = sorted_places
        if number in children:
            a, b = children[number]
            ends[a], ends[b] = (left, places), (left, places[::-1])
        else:
            orders[number] = places
            ends[~number] = (left, places)
    return np.array([ends[~n][0] for n in range(len(parts))], np.int64), orders[: len(parts)]


def _single(size: int, shards: int) -> np.ndarray:
    totals = np.zeros(shards, np.int64)
    totals[0] = size
    return totals


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("partial", "part").agg(F.sum("size").alias("size"))


def _combine(totals: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Where each ``part`` of each ``partial`` goes when all of them are combined into one."""
    keys, row = np.unique(totals["partial"], return_inverse=True)
    sizes = np.zeros((len(keys), shards), np.int64)
    sizes[row, totals["part"].to_numpy()] = totals["size"]
    _, places = difference(list(sizes)) if len(keys) else (None, [np.zeros(0, np.int64)])
    return pd.DataFrame({
        "partial": np.repeat(keys, shards).astype(np.int64),
        "part": np.tile(np.arange(shards, dtype=np.int32), len(keys)),
        "place": np.concatenate(places).astype(np.int32),
    })


def _next_round(parts: DataFrame, shards: int) -> DataFrame:
    """``parts`` after ``COMBINED_AT_ONCE`` partial partitions at a time have become one."""

    def combine(totals: pd.DataFrame) -> pd.DataFrame:
        return _combine(totals, shards)

    following = F.floor(F.col("partial") / COMBINED_AT_ONCE)
    places = _totals(parts).groupBy(following).applyInPandas(combine, "partial bigint, part int, place int")
    moved = parts.join(stage(places, "sharding"), ["partial", "part"])
    return stage(moved.select(following.alias("partial"), F.col("place").alias("part"), "digest", "size"), "sharding")


def balanced_shards(documents: DataFrame, shards: int = 24, slices: int | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its UTF-8 length plus 8; a null text has length 0. Equal
    texts share a shard, so a group above the fair share fills a shard of its own.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    gapless place within the shard. ``slices`` is the number of tasks that
    difference groups (default: one for every ``ROWS_PER_SLICE`` documents).
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stage(
        documents.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("digest"),
        ),
        "sharding",
    )
    slices = slices or rows.count() // ROWS_PER_SLICE + 1
    groups = (
        rows.groupBy("digest")
        .agg(F.sum("size").alias("size"))
        .withColumn("slice", F.pmod(F.xxhash64("digest"), F.lit(slices)))
    )

    leave = max(1, COMBINED_AT_ONCE // slices)

    def partition(slice_: pd.DataFrame) -> pd.DataFrame:
        slice_ = slice_.sort_values("digest")
        left, places = difference([_single(size, shards) for size in slice_["size"]], leave)
        slice_ = slice_.assign(partial=slice_["slice"] * leave + left, part=[int(p[0]) for p in places])
        return slice_[["partial", "part", "digest", "size"]]

    schema = "partial bigint, part int, digest string, size bigint"
    parts = stage(groups.groupBy("slice").applyInPandas(partition, schema), "sharding")
    partials = slices * leave
    while partials > COMBINED_AT_ONCE:
        parts = _next_round(parts, shards)
        partials = partials // COMBINED_AT_ONCE + 1
    # The driver gets the totals of a bounded number of partitions, however many documents there are.
    places = spark.createDataFrame(_combine(_totals(parts).toPandas(), shards), "partial bigint, part int, shard int")
    located = stage(parts.join(F.broadcast(places), ["partial", "part"]).select("digest", "shard"), "sharding")
    dealt = stage(
        rows.join(located, "digest").withColumn("bin", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(slices))), "sharding"
    )
    # Slots are counted within small bins of each shard, whose first slots come from the sizes of the bins before.
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = dealt.groupBy("shard", "bin").count()
    bins = bins.select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("doc_id", "digest"))
    return (
        dealt.withColumn("within", within)
        .join(bins, ["shard", "bin"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("slot"))
    )
