"""Linking documents whose sets of word n-grams overlap.

1. Documents with equal sets become one node.
2. The n-grams of each set are hashed into random groups. Two similar sets have some
   groups in common, so documents that share any group form a family.
3. A passage that many documents share gives them groups in common too. Families that
   are too large for one task are therefore parted by the rarest n-grams of their members,
   of which similar sets always have one in common.
4. Within a family, a tree holds the numbers of n-grams per group as points. The sum of
   the smaller numbers bounds the overlap from above, for single documents as for whole
   branches, and the pairs that survive are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.components import connected_components
from opsledger.llm.staging import stage
from opsledger.llm.text_blocks import SpanHasher, TextBlock, mix, space_separated_words, text_blocks

# With this many groups, a pair at the threshold shares none with a probability of about 1e-8.
GROUPS = 40
COORDINATES = 128
BRANCH = 64
# N-grams of the documents that one task compares with as many others.
COMPARED_AT_ONCE = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Sets(NamedTuple):
    """Distinct n-gram hashes of some texts: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``, sorted."""

    hashes: np.ndarray
    bounds: np.ndarray


def shingle_sets(block: TextBlock, words: int, hash_spans: SpanHasher) -> Sets:
    """The distinct runs of ``words`` words of each text. A shorter text is one run, an empty one has none."""
    block = block._replace(data=_LOWER[block.data])
    starts, ends, _ = space_separated_words(block)
    hashes = hash_spans(block.data, starts, ends)
    first_word = np.searchsorted(starts, block.bounds)
    count = np.diff(first_word)
    runs = np.where(count == 0, 0, np.maximum(1, count - words + 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first_word[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    end = np.repeat(first_word[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for i in range(words):
        inside = at + i < end
        total = np.where(inside, mix(total + hashes[np.minimum(at + i, len(hashes) - 1)]), total) if len(at) else total
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = total[1:] != total[:-1]
    new[bounds[:-1][runs > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return Sets(total[new], kept[bounds])


def _classes(sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The size class of each set, and the next one if a similar set may belong to that."""
    own = np.floor(np.log2(np.maximum(1, sizes))).astype(np.int64)
    return own, np.where(sizes >= threshold * 2.0 ** (own + 1) - 1e-6, own + 1, -1)


def group_signatures(sets: Sets, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """One hash for the content of each group of each set, and the text each belongs to; empty groups have none.

    A group is a random part of all n-grams, of a size at which two sets at the
    threshold have it in common with a probability of over a third.
    """
    sizes = np.diff(sets.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    content = mix(sets.hashes ^ np.uint64(0x5851F42D4C957F2D))
    found, owners = [], []
    for label in _classes(sizes, threshold):
        # The largest set of the class has (1 + t) / (2 - 2t) n-grams in each group.
        parts = np.maximum(2, np.ceil(2.0 ** (label + 1) * 2 * (1 - threshold) / (1 + threshold))).astype(np.int64)
        parts[label < 0] = GROUPS + 1
        sums = np.zeros(len(sizes) * GROUPS, np.uint64)
        filled = np.zeros(len(sums), bool)
        chosen, deal = np.flatnonzero((label >= 0)[text]), 0
        while len(chosen):
            owner = text[chosen]
            group = deal * parts[owner] + (
                mix(sets.hashes[chosen] + np.uint64(deal + 1)) % parts[owner].astype(np.uint64)
            ).astype(np.int64)
            used = group < GROUPS
            cells = owner[used] * GROUPS + group[used]
            np.add.at(sums, cells, content[chosen[used]])
            filled[cells] = True
            deal += 1
            chosen = chosen[deal * parts[owner] < GROUPS]
        cells = np.flatnonzero(filled)
        owner = cells // GROUPS
        found.append(mix(sums[cells] + mix((label[owner] * GROUPS + cells % GROUPS).astype(np.uint64))))
        owners.append(owner)
    owners, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owners, kind="stable")
    return found[order], owners[order]


def group_counts(sets: Sets) -> np.ndarray:
    """How many n-grams of each set fall into each of ``COORDINATES`` groups."""
    sizes = np.diff(sets.bounds)
    cells = np.repeat(np.arange(len(sizes)) * COORDINATES, sizes) + (sets.hashes % np.uint64(COORDINATES)).astype(np.int64)
    return np.bincount(cells, minlength=len(sizes) * COORDINATES).reshape(-1, COORDINATES).astype(np.int32)


def close_points(
    points: np.ndarray, threshold: float, place: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose counts allow a similarity of ``threshold``, closest first within each part.

    Rows with the same ``place`` are connected already and left out as pairs; the
    caller connects more of them along the way.

    Points of similar size share a branch, which has the largest count of each
    coordinate as its corner. The sum of the smaller coordinates of two corners
    bounds the overlap of all pairs below them.
    """
    share = threshold / (1 + threshold)
    sizes = points.sum(1)
    order = np.lexsort((points.argmax(1), sizes))
    branches = [order[i : i + BRANCH] for i in range(0, len(order), BRANCH)]
    corners = np.array([points[branch].max(0) for branch in branches])
    least = np.array([sizes[branch].min() for branch in branches])
    for number, own in enumerate(branches):
        overlaps = np.minimum(corners[number], corners[number:]).sum(1)
        for other in np.flatnonzero(overlaps >= share * (least[number] + least[number:]) - 1e-6) + number:
            their = branches[other]
            if (place[own] == place[own[0]]).all() and (place[their] == place[own[0]]).all():
                continue
            overlap = np.minimum(points[own][:, None], points[their]).sum(2)
            possible = overlap >= share * (sizes[own][:, None] + sizes[their]) - 1e-6
            i, j = np.nonzero(possible & (place[own][:, None] != place[their]))
            if other == number:
                i, j = i[i < j], j[i < j]
            nearest = np.argsort(-overlap[i, j] / (sizes[own[i]] + sizes[their[j]]), kind="stable")
            yield own[i[nearest]], their[j[nearest]]


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets: enough of them to connect all that any links connect."""
    points = group_counts(Sets(np.concatenate(sets).view(np.uint64), np.cumsum([0, *map(len, sets)])))
    place, links = np.arange(len(sets)), []
    for first, second in close_points(points, percent / 100, place):
        while len(first):
            apart = place[first] != place[second]
            first, second = first[apart], second[apart]
            for tried, (a, b) in enumerate(zip(first.tolist(), second.tolist(), strict=True), 1):
                overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap):
                    links.append((a, b))
                    place[place == place[b]] = place[a]
                    break
            else:
                break
            first, second = first[tried:], second[tried:]
    return links


def _texts(documents: DataFrame) -> DataFrame:
    """The text's own hash tells rows apart that share a ``doc_id``."""
    return documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))


def _summaries(documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set and its group signatures."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_spans = SpanHasher()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, words, hash_spans)
                signatures, owners = group_signatures(sets, threshold)
                offsets = np.searchsorted(owners, np.arange(len(block.bounds))).astype(np.int32)
                digests = []
                for salt in (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.hashes ^ np.uint64(salt)), dtype=np.uint64)])
                    digests.append(pa.array(mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).slice(block.first, len(block.bounds) - 1) for i in (0, 2)),
                        pa.array(np.diff(sets.bounds)),
                        *digests,
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures.view(np.int64))),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "d1", "d2", "signatures"],
                )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, d1 bigint, d2 bigint"
    return _texts(documents).mapInArrow(summarise, f"{schema}, signatures array<bigint>")


def _sharing_any(keys: DataFrame) -> DataFrame:
    """``node`` and ``family`` of the nodes that a chain of common values of ``key`` connects with others."""
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    sharing = keys.join(stage(shared.drop("last"), "jaccard_join").hint("merge"), "key")
    families = connected_components(sharing.select(F.col("node").alias("a"), "b").where("a > b").distinct())
    return stage(families.withColumnRenamed("component", "family"), "jaccard_join")


def _rarest_shared(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``key``: so many of the rarest n-grams of each set that two similar sets share at least one.

    A similar set holds ``percent`` percent of a set's n-grams. So it can't do without
    all of the rarest ones, once these are more than the rest. N-grams of one set
    only come first in this order, and as nothing shares them they are not returned.
    """
    needed = F.ceil(F.size("set") * F.lit(percent) / 100 - 1e-6)
    grams = sets.select("node", needed.alias("needed"), F.explode("set").alias("key"))
    holders = grams.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = grams.join(stage(holders, "jaccard_join").hint("merge"), "key")
    own = Window.partitionBy("node")
    placed = shared.select(
        "node", "key", "needed", F.row_number().over(own.orderBy("holders", "key")).alias("place"), F.count("*").over(own).alias("n")
    )
    return stage(placed.where("place <= n - needed + 1").select("node", "key"), "jaccard_join")


def _sets_of(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``family``, ``large``, ``node`` and its full ``set``, read again from one document of each node.

    A document row that is repeated gives a repeated node.
    """
    kept = ["family", "large", "node"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_spans = SpanHasher()
        for batch in batches:
            for block in text_blocks(batch.column(len(kept))):
                sets = shingle_sets(block, words, hash_spans)
                column = pa.ListArray.from_arrays(pa.array(sets.bounds.astype(np.int32)), pa.array(sets.hashes.view(np.int64)))
                places = [batch.column(i).slice(block.first, len(column)) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*places, column], [*kept, "set"])

    texts = _texts(documents).join(nodes.hint("merge"), ["doc_id", "text_hash"])
    return texts.select(*kept, "text").mapInArrow(read, "family bigint, large boolean, node bigint, set array<bigint>")


def _families_of_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with large families parted, and ``blocks``, the number of pieces to cut each family into."""
    large = sets.where("large").select("node", "set")
    parted = _sharing_any(_rarest_shared(large, percent))
    sizes = stage(large.select("node", F.size("set").alias("n")).join(parted, "node"), "jaccard_join")
    blocks = sizes.groupBy("family").agg(F.ceil(F.sum("n") / COMPARED_AT_ONCE).alias("blocks"))
    places = stage(parted.join(blocks, "family"), "jaccard_join")
    small = sets.where("not large").select("family", F.lit(1).cast("bigint").alias("blocks"), "node", "set")
    return small.unionByName(large.join(places, "node"))


def _links_within(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the similar ones of ``node`` and ``set`` in each ``family``.

    Every pair of a family's blocks is the work of one task.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        node = rows["node"].to_numpy()
        links = np.array(similar_pairs(rows["set"].tolist(), percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    dealt = sets.select("family", "node", "set", own.alias("own"), other)
    key = ["family", F.least("own", "other"), F.greatest("own", "other")]
    return dealt.groupBy(*key).applyInPandas(search, "a bigint, b bigint")


def link_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the similarity of their sets of ``words``-word runs.

    Letters A-Z count as lower case, and ASCII white space parts words. Two documents
    are linked if their sets have at least ``percent`` percent of their union in
    common. A document of fewer words is one run; one without words, or with a null
    text, is linked with nothing.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` that links lead to, its own included.
    Rows without ``doc_id`` follow documents with the same set and else have none.
    """
    threshold = percent / 100
    summaries = stage(_summaries(documents, words, threshold), "jaccard_join")
    classes = summaries.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("source"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signatures").alias("signatures"),
    )
    classes = stage(
        classes.select("d1", "d2", "source.*", "n_shingles", "signatures", F.monotonically_increasing_id().alias("node")),
        "jaccard_join",
    )

    families = _sharing_any(classes.select("node", F.explode("signatures").alias("key")))
    members = stage(families.join(classes.select("node", "doc_id", "text_hash", "n_shingles"), "node"), "jaccard_join")
    large = members.groupBy("family").agg((F.sum("n_shingles") > COMPARED_AT_ONCE).alias("large"))
    members = stage(members.drop("n_shingles").join(stage(large, "jaccard_join"), "family"), "jaccard_join")
    sets = _families_of_sets(stage(_sets_of(documents, members, words), "jaccard_join"), percent)
    found = connected_components(stage(_links_within(sets, percent), "jaccard_join"))

    located = classes.select("d1", "d2", "doc_id", "node").join(found, "node", "left")
    located = located.withColumn("component", F.coalesce("component", "node"))
    smallest = stage(located.groupBy("component").agg(F.min("doc_id").alias("component_id")), "jaccard_join")
    answers = stage(located.join(smallest, "component").select("d1", "d2", "component_id"), "jaccard_join")
    return summaries.select("doc_id", "n_shingles", "d1", "d2").join(answers, ["d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
