"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for each node with a link.

    ``links`` has two bigint columns, ``a`` and ``b``. Neighbours are moved to the
    smallest neighbour of each node, first the larger and then the smaller ones,
    until every component is a star. That takes a number of steps that grows with
    the logarithm of the longest path, and no node's neighbours are ever gathered in a list.
    """
    # Each link points from its larger to its smaller node.
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, links = None, stage(links, "components")
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = both.join(stage(smallest, "components"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = stage(moved.distinct(), "components")
        smallest = stage(moved.groupBy("a").agg(F.min("b").alias("m")), "components")
        others = moved.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(others.union(smallest).distinct(), "components")
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
