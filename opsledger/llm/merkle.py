"""A manifest that proves which documents a dataset holds, as Merkle trees of digests.

Every document is a leaf. The leaves of a source form a tree in order of ``doc_id``,
and the roots of the sources form one more tree. A document's proof holds the digests
beside its path to the root, so a copy of one document can be checked against the root alone.

Several levels of a tree are computed in one pass over blocks of consecutive leaves:
a node stands on the row of its first leaf, lag and lead at fixed offsets fetch its
siblings, and the row of a first child hashes the parent. What is left of the blocks
is treated likewise, so no task ever needs a whole tree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CHILDREN = 3
# Levels computed in one pass, over blocks of 3 ** 7 = 2187 leaves.
LEVELS = 7

_PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the texts one after the other; null counts as empty."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest() -> Column:
    """The digest of a document row. Lengths before the values keep neighbouring columns apart."""

    def encoded(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(encoded, LEAF_COLUMNS))


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, by the siblings on its way."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are sorted in ranges, and each range adds the rows of the same tree in earlier ones.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stage(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("row", 33).alias("part")
    counts = ranged.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("count"))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("size")
    )
    joined = ranged.withColumn("part", part).join(starts, ["tree", "part"])
    return joined.withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _climb(nodes: DataFrame, levels: int, at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the ``path`` to the top of their ``tree``, and what ``at_top`` adds to the top nodes.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``node``, its digest. While a tree has
    several nodes, every three consecutive ones become one; the last run may be shorter.
    """
    block = CHILDREN**levels
    rows = nodes.withColumn("block", F.floor(F.col("place") / block))
    order = Window.partitionBy("tree", "block").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("own", F.col("node"))
    for level in range(levels):
        step = CHILDREN**level
        slot = F.floor(F.col("place") / step) % CHILDREN
        # Only the first leaf of a node carries it, and only trees with several nodes go on.
        several = (F.col("place") % step == 0) & (F.col("size") > step)
        rows = rows.select(
            "*",
            F.when(slot >= 2, F.lag("own", 2 * step).over(order)).alias("left_2"),
            F.when(slot >= 1, F.lag("own", step).over(order)).alias("left_1"),
            F.when(slot <= 1, F.lead("own", step).over(order)).alias("right_1"),
            F.when(slot <= 0, F.lead("own", 2 * step).over(order)).alias("right_2"),
        )
        beside = F.struct(
            F.concat_ws("", "left_2", "left_1").alias("left"), F.concat_ws("", "right_1", "right_2").alias("right")
        )
        parent = F.when(several, digest(F.col("own"), F.col("right_1"), F.col("right_2"))).otherwise(F.col("own"))
        rows = rows.withColumns(
            {f"beside_{level}": F.when(several, beside), "own": F.when(F.col("place") % (step * CHILDREN) == 0, parent)}
        ).drop("left_2", "left_1", "right_1", "right_2")
    passed = [F.last(f"beside_{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    rows = stage(
        rows.select("tree", "place", "block", "size", *nodes.drop("tree", "place", "size").columns, "own",
                    F.array_compact(F.array(*passed)).cast(_PATH).alias("path")),
        "merkle",
    )
    tops = rows.where(F.col("place") % block == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"), F.col("own").alias("node")
    )
    if tops.where("size > 1").isEmpty():
        tops = at_top(tops)
    else:
        tops = _climb(tops, levels, at_top)
    above = tops.withColumnsRenamed({"place": "block", "path": "path_above"}).drop("size", "node")
    joined = rows.drop("own").join(above, ["tree", "block"])
    return joined.withColumn("path", F.concat("path", "path_above")).drop("block", "path_above")


def build_manifest(documents: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The leaf, the roots and the proof of every document.

    Leaves cover ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, where null
    differs from empty; other columns don't count. Rows that repeat a ``doc_id`` are ordered
    by their digests, and a null ``source`` is a source like any other, before all others.

    Returns per row ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root`` (of all documents)
    and ``path``: from the leaf to the root, the digests to the left and right of each node.
    Without documents there is no row.
    """
    no_path = F.array().cast(_PATH)

    def top_of_all(tops: DataFrame) -> DataFrame:
        return tops.select("*", F.col("node").alias("root"), no_path.alias("path"))

    def top_of_source(tops: DataFrame) -> DataFrame:
        # The sources' roots are the leaves of one last tree, in the order of the sources.
        subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
        found = _climb(_numbered(subroots, ["source"]), levels, top_of_all)
        return found.select(
            F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("node").alias("subroot"), "root", "path"
        )

    # A mark before each name sorts null, which has none, before the empty name.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    # Staged, as ranges are first sampled and then filled: from the texts, each would be read and hashed twice.
    leaves = stage(documents.select(source.alias("tree"), "doc_id", leaf_digest().alias("node")), "merkle")
    found = _climb(_numbered(leaves, ["doc_id", "node"]), levels, top_of_source)
    return found.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path")


def verify(documents: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check a copy of the documents against the manifest's root.

    Returns the manifest with ``folded_root``, the root to which the copy's row of the same
    ``doc_id`` leads, and ``verified``, whether it is the true one. For a document that the copy
    lacks, ``folded_root`` is null and ``verified`` false. Where rows repeat a ``doc_id``, or have
    none, each row of the manifest passes if any of the copy's rows with this id equals it.
    """
    # Staged, so that both joins share one pass over the texts.
    copies = stage(documents.select(F.col("doc_id").alias("copy_id"), leaf_digest().alias("copy")).distinct(), "merkle")
    same = copies.withColumnsRenamed({"copy_id": "same_id", "copy": "same"})
    any_copy = copies.groupBy("copy_id").agg(F.min("copy").alias("copy"))
    found = manifest.join(any_copy, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").join(
        same, F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("leaf") == F.col("same")), "left"
    )
    copy = F.coalesce("same", "copy")
    folded = found.withColumn("folded_root", F.when(copy.isNotNull(), fold_path(copy, F.col("path"))))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return folded.withColumn("verified", verified).drop("copy_id", "copy", "same_id", "same")
