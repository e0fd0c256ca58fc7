"""Finding benchmark items that leaked into documents, edited or not.

A window of a document matches an item if few word edits turn one into the other.
Such a window shares at least one short run of words with the item, which fixes
where the window lies. Random walks then embed window and item so that a small edit
distance becomes a small Hamming distance (CGK embedding), sampled positions of the
embeddings are compared, and every pair that agrees anywhere is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.text_blocks import SpanHasher, TextBlock, mix, spans, text_blocks

SIMILARITY = 0.8
MIN_WORDS = 8
# Windows that are embedded and compared together, which bounds memory.
WINDOWS_AT_ONCE = 20_000
WALKS = 8
SAMPLES = 8
SAMPLED_POSITIONS = 2
ITEMS_AT_ONCE = 20_000

# ASCII that parts words; letters of every script lie above it.
_WORD = np.ones(256, bool)
_WORD[:0x80] = [chr(c).isalnum() for c in range(0x80)]

# The first two UTF-8 bytes of characters in scripts without spaces between words:
# Thai and Lao, Burmese, Khmer, kana and Chinese.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in (
    (0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)
):
    _UNSPACED[_first : _last + 1] = True


class Items(NamedTuple):
    """Benchmark items as word hashes, and the runs of words that anchor them."""

    ids: list[int]
    words: list[np.ndarray]
    edits: list[int]
    anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by run length: sorted hashes, item, position


def _words(block: TextBlock, hash_spans: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and where those of each text begin. In scripts without spaces each character is a word."""
    data, inside = block.data, _WORD[block.data]
    starts, ends, _ = spans(block, inside)
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    lead = lead[_UNSPACED[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    if len(lead):
        cuts = np.union1d(lead, lead + 3 + (data[lead] >= 0xF0))
        cuts = np.setdiff1d(cuts[cuts < len(data)], starts, assume_unique=True)
        cuts = cuts[inside[cuts]]
        starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts)
    return hash_spans(data, starts, ends), np.searchsorted(starts, block.bounds)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = mix(total + words[i : i + count])
    return total


def prepare_items(ids: list[int], texts: list[str | None], similarity: float, min_words: int) -> Items:
    """Items of any words; of equal ids or texts each is kept. Those of fewer than ``min_words`` words allow no edits."""
    words, kept, hash_spans = [], [], SpanHasher()
    for block in text_blocks(pc.utf8_lower(pa.array(texts, pa.string()))):
        hashes, bounds = _words(block, hash_spans)
        for row in range(len(bounds) - 1):
            item = hashes[bounds[row] : bounds[row + 1]]
            if len(item) and ids[block.first + row] is not None:
                words.append(item)
                kept.append(ids[block.first + row])
    edits = [int(len(w) * (1 - similarity) + 1e-9) if len(w) >= min_words else 0 for w in words]
    # k edits leave one of k + 1 equal parts of the item untouched.
    lengths = [len(w) // (k + 1) for w, k in zip(words, edits, strict=True)]
    anchors = {}
    for length in set(lengths):
        found = [(_runs(words[i], length), i) for i in range(len(words)) if lengths[i] == length]
        hashes = np.concatenate([h for h, _ in found])
        item = np.concatenate([np.full(len(h), i) for h, i in found])
        position = np.concatenate([np.arange(len(h)) for h, _ in found])
        order = np.argsort(hashes, kind="stable")
        anchors[length] = hashes[order], item[order], position[order]
    return Items(kept, words, edits, anchors)


def anchored_windows(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[np.ndarray]:
    """Rows of (text, item, first word, skipped): where items would lie, given a run of words they share.

    Where an item would begin before its text does, the window begins with the text,
    and ``skipped`` words of the item have no counterpart. The rows of a piece are distinct. A run
    that very many items share gives many pieces of about ``WINDOWS_AT_ONCE`` rows.
    """
    for length, (hashes, item, position) in items.anchors.items():
        runs = _runs(words, length)
        first = np.searchsorted(hashes, runs)
        hits = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == runs)
        counts = np.searchsorted(hashes, runs[hits], "right") - first[hits]
        pieces = np.cumsum(counts) // WINDOWS_AT_ONCE
        cuts = np.flatnonzero(np.diff(pieces)) + 1
        for hit, count in zip(np.split(hits, cuts), np.split(counts, cuts), strict=True):
            entry = np.repeat(first[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
            start = np.repeat(hit, count)
            text = np.searchsorted(bounds, start, "right") - 1
            within = start + length <= bounds[text + 1]
            skipped = np.maximum(bounds[text] - start + position[entry], 0)
            start = start - position[entry] + skipped
            yield np.unique(np.column_stack([text, item[entry], start, skipped])[within], axis=0)


def cgk_embed(rows: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
    """Embed word sequences so that few edits change few of the positions.

    Each step writes the current word and, by a random bit that depends on step and
    word, goes on to the next. Behind the end of a row 0 is written.
    """
    at, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
    embedded = np.zeros((3 * rows.shape[1], len(rows)), np.uint64)
    for step in range(len(embedded)):
        word = np.where(at < lengths, rows[every, np.minimum(at, rows.shape[1] - 1)], 0)
        embedded[step] = word
        at += (mix(word + np.uint64(1000 * walk + step)) & np.uint64(1)).astype(np.int64)
    return embedded.T


def similar_after_embedding(windows: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row, whether window and item agree in all positions of any random sample.

    ``lengths`` are those of the items. A walk takes about two steps a word: half of the
    samples come from the first half of the item, where walks have parted least, the
    others from all of it. Places behind an end agree with nothing.
    """
    alike = np.zeros(len(windows), bool)
    every = np.arange(len(windows))[:, None]
    draws = np.random.default_rng(0)
    for walk in range(WALKS):
        embedded = cgk_embed(items, lengths, walk)
        same = (cgk_embed(windows, lengths, walk) == embedded) & (embedded != 0)
        for _ in range(SAMPLES):
            for steps in (lengths, 2 * lengths):
                positions = (draws.random(SAMPLED_POSITIONS) * steps[:, None]).astype(np.int64)
                alike |= same[every, positions].all(1)
    return alike


def _gather(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """``words[start:end]`` for each row, filled up with 0 to ``width``."""
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], 0)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some part of ``text``."""
    costs = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for word in item:
        best = costs + 1
        best[1:] = np.minimum(best[1:], costs[:-1] + (text != word))
        costs = np.minimum.accumulate(best - steps) + steps
    return int(costs.min())


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_WORDS
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id`` and ``edits``, the fewest word edits between them.

    Case and punctuation do not count. An item of n words matches with up to
    ``(1 - similarity) * n`` edits, anywhere in the whole text; one of fewer than
    ``min_words`` words only without edits. In scripts without spaces each character
    counts as a word. Rows with a null text match nothing. Items are looked up in
    blocks of bounded size, each in one pass over the documents.
    """
    rows = benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    schema = "doc_id bigint, item_id bigint, edits bigint"
    found = documents.sparkSession.createDataFrame([], schema)
    more = True
    while more:
        block = [row for _, row in zip(range(ITEMS_AT_ONCE), rows)]
        more = len(block) == ITEMS_AT_ONCE
        items = prepare_items([row["item_id"] for row in block], [row["text"] for row in block], similarity, min_words)
        if items.ids:
            found = found.unionByName(_search(documents, items, schema))
    return found


def _search(documents: DataFrame, items: Items, schema: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(tuple(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hash_spans = Items(*shared.value), SpanHasher()
        flat, ends = np.concatenate(items.words), np.cumsum([0, *map(len, items.words)])
        unedited = np.array(items.edits) == 0
        for batch in batches:
            leaks = []
            for block in text_blocks(pc.utf8_lower(batch.column(1))):
                words, bounds = _words(block, hash_spans)
                best: dict[tuple[int, int], int] = {}
                for windows in anchored_windows(words, bounds, items):
                    # Without edits the shared run is the whole item.
                    whole = unedited[windows[:, 1]]
                    best |= {(row, number): 0 for row, number in windows[whole, :2].tolist()}
                    windows = windows[~whole]
                    if not len(windows):
                        continue
                    text, item, start, skipped = windows.T
                    length = ends[item + 1] - ends[item] - skipped
                    width = int(length.max())
                    rows = _gather(words, start, np.minimum(start + length, bounds[text + 1]), width)
                    alike = similar_after_embedding(rows, _gather(flat, ends[item] + skipped, ends[item + 1], width), length)
                    for row, number, first in np.unique(windows[alike, :3], axis=0).tolist():
                        edits, size = items.edits[number], len(items.words[number])
                        part = words[max(bounds[row], first - edits) : min(bounds[row + 1], first + size + edits)]
                        distance = edit_distance_within(items.words[number], part)
                        if distance <= edits:
                            best[row, number] = min(distance, best.get((row, number), distance))
                leaks += [(block.first + row, items.ids[number], distance) for (row, number), distance in best.items()]
            columns = list(zip(*leaks, strict=True)) or [(), (), ()]
            doc_ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["doc_id", "item_id", "edits"]
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, schema)
