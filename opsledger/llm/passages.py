"""Removing passages that an earlier document holds already.

A difference cover is a set of positions modulo a period such that any two texts, however
they are shifted against each other, have a common position of the cover in every stretch
of one period. So hashing short runs of words at these positions alone finds all longer
passages that two documents share. Around these anchors the search extends to whole
passages: every one that holds a shared anchor is looked up among those of earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage
from opsledger.llm.text_blocks import SpanHasher, TextBlock, space_separated_words, text_blocks

PASSAGE_WORDS = 50

# Modulo 31, every difference but 0 occurs exactly once between these numbers.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

_LAST = (1 << 63) - 1
_HITS = "hash bigint, place bigint, row bigint, word int"


class BlockWords:
    """The words of a block of texts, with hashes of runs of them."""

    def __init__(self, block: TextBlock, hash_spans: SpanHasher):
        starts, ends, self.text = space_separated_words(block)
        self._hashes, self._hash_runs = hash_spans(block.data, starts, ends), SpanHasher()
        first = np.searchsorted(self.text, np.arange(len(block.bounds)))
        self.first, self.count = first[:-1], np.diff(first)
        self.number = np.arange(len(starts)) - self.first[self.text]
        self.left = self.count[self.text] - self.number

    def hash_runs(self, at: np.ndarray, words: int) -> np.ndarray:
        return self._hash_runs(self._hashes, at, at + words)


def anchors(words: BlockWords, length: int) -> np.ndarray:
    """Where the runs to hash begin: at positions of the cover, in texts that hold a whole passage."""
    covered = np.isin(np.arange(PERIOD), COVER)
    run = length - PERIOD + 1
    return np.flatnonzero(covered[words.number % PERIOD] & (words.left >= run) & (words.count[words.text] >= length))


def around(words: BlockWords, marked: np.ndarray, length: int) -> np.ndarray:
    """Where the passages begin that hold a marked anchor and its text has room for."""
    edges = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(edges, np.maximum(marked - PERIOD + 1, words.first[words.text[marked]]), 1)
    np.add.at(edges, marked + 1, -1)
    return np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (words.left >= length))


def _hits(documents: DataFrame, length: int, marks: bool) -> DataFrame:
    """Hashes of all anchors, or of all passages around the anchors in ``marks``.

    ``documents`` has ``row``, ``place`` and ``text``, and ``marks`` if asked for.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_spans = SpanHasher()
        for batch in batches:
            rows, places = (batch.column(i).to_numpy() for i in (0, 1))
            for block in text_blocks(batch.column(2)):
                words = BlockWords(block, hash_spans)
                if marks:
                    lists = batch.column(3).slice(block.first, len(words.first))
                    owner = np.repeat(words.first, pa.compute.list_value_length(lists).to_numpy())
                    at = around(words, owner + lists.flatten().to_numpy(), length)
                    hashes = words.hash_runs(at, length)
                else:
                    at = anchors(words, length)
                    hashes = words.hash_runs(at, length - PERIOD + 1)
                text = words.text[at] + block.first
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(places[text]),
                        pa.array(rows[text]),
                        pa.array(words.number[at].astype(np.int32)),
                    ],
                    ["hash", "place", "row", "word"],
                )

    return documents.mapInArrow(find, _HITS)


def _sorted(hits: DataFrame) -> DataFrame:
    """Equal hashes one after the other, by place. Ranges also part the rows of a hash that very many documents hold."""
    return hits.repartitionByRange("hash", "place").sortWithinPartitions("hash", "place")


def _shared(hits: DataFrame) -> DataFrame:
    """``row`` and ``word`` of the anchors that several documents hold, and of a few others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, places = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))[: len(hashes)]
            ends = np.append(starts[1:], len(hashes))
            shared = places[starts] != places[ends - 1]
            # The first and the last hash may go on in other batches.
            shared[:1] = shared[-1:] = True
            kept = pa.array(np.repeat(shared, ends - starts))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(kept) for i in (2, 3)], ["row", "word"])

    return _sorted(hits).mapInArrow(find, "row bigint, word int")


def _repeated(hits: DataFrame) -> DataFrame:
    """``row`` and ``word`` of the passages that a document at an earlier place holds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = last = None
        for batch in batches:
            if not len(batch):
                continue
            hashes, places, rows, words = (column.to_numpy() for column in batch.columns)
            new = np.concatenate([[last is None or hashes[0] != last[0]], hashes[1:] != hashes[:-1]])
            firsts = np.concatenate([[0 if last is None else last[1]], places[new]])[np.cumsum(new)]
            opening = (hashes[0], places[0]) if opening is None else opening
            later = places > firsts
            # Whether these are the first of their kind depends on the range before.
            unsure = (hashes == opening[0]) & (places == opening[1])
            kept = later | unsure
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[kept], mask=~unsure[kept]),
                    pa.array(places[kept], mask=~unsure[kept]),
                    pa.array(rows[kept]),
                    pa.array(words[kept]),
                ],
                ["hash", "place", "row", "word"],
            )
            last = hashes[-1], firsts[-1]
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in last] + [pa.array([None], t) for t in (pa.int64(), pa.int32())],
                                             ["hash", "place", "row", "word"])

    found = stage(_sorted(hits).mapInArrow(find, _HITS), "passages")
    # One row for each range, so this table is small enough for every task.
    ends = found.where("row is null").groupBy("hash").agg(F.min("place").alias("first"))
    unsure = found.where("row is not null and hash is not null").join(F.broadcast(ends), "hash").where("first < place")
    return found.where("hash is null").select("row", "word").union(unsure.select("row", "word"))


def _without(documents: DataFrame, length: int) -> DataFrame:
    """``documents`` without the words of the passages that begin at ``repeated``, its last column."""
    columns = documents.columns[:-1]
    text_at = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, spans = [], [], []
            for text, starts in zip(batch.column(text_at), batch.column(len(columns)), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                removed = []
                if starts.is_valid:
                    begin = np.unique(starts.values.to_numpy())
                    apart = np.flatnonzero(begin[1:] > begin[:-1] + length)
                    removed = list(zip(begin[np.append(0, apart + 1)].tolist(), (begin[np.append(apart, -1)] + length).tolist(), strict=True))
                    for first, end in reversed(removed):
                        del words[first:end]
                spans.append([{"first": first, "end": end} for first, end in removed])
                texts.append(b" ".join(words).decode())
            arrays = batch.columns[:-1]
            arrays[text_at] = pa.array(texts, pa.string())
            arrays += [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "n_words", "removed"])

    removed = F.array().cast("array<struct<first: int, end: int>>").alias("removed")
    return documents.mapInArrow(cut, documents.select(*columns, F.lit(None).cast("bigint").alias("n_words"), removed).schema)


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word that belongs to a passage of ``length`` words which an earlier document holds too.

    Words are parted by ASCII white space and compared as they stand. Earlier means a
    smaller ``doc_id``; rows without one come last, and neither they nor rows that share
    a ``doc_id`` are earlier than each other. What counts are the texts as given, not what
    is left of them. ``length`` must be at least 32.

    Returns all columns of ``documents``, with the words that are left, joined by single spaces,
    as ``text`` (null gives an empty one), ``n_words``, the words there were, and ``removed``,
    the stretches of words that are gone: number of the first, from 0, and of the one after the last.
    """
    if length <= PERIOD:
        raise ValueError(f"passages must have more than {PERIOD} words, not {length}")
    documents = documents.drop("n_words", "removed", "repeated")
    name = "row"
    while name.lower() in map(str.lower, documents.columns):
        name += "_"
    keyed = documents.withColumn(name, F.xxhash64("doc_id", "text"))
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("place")
    texts = keyed.select(F.col(name).alias("row"), place, "text")

    marks = _shared(_hits(texts, length, marks=False)).groupBy("row").agg(F.collect_list("word").alias("marks"))
    passages = _hits(texts.join(marks, "row"), length, marks=True)
    repeated = _repeated(passages).groupBy("row").agg(F.collect_list("word").alias("repeated"))
    return _without(keyed.join(repeated.withColumnRenamed("row", name), name, "left").drop(name), length)
