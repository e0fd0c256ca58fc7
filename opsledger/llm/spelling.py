"""Grouping the spelling variants of words.

Two words are near if one code point inserted, deleted or replaced turns one into the other.
A word that is much rarer than one near it counts as a variant of that one.

Near words are alike but for a short piece, so they are gathered by all that is outside it.
Blocks of gathered words are compared as padded matrices of code points, once aligned to the
left and once to the right: they are near if the common beginning and the common end
together reach the length of the longer word less one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10

# Words are cut into pieces of two code points, or into so many longer ones.
MAX_PIECES = 8
BLOCK_ROWS = 64
_BLOCK_CELLS = 1 << 22
_COUNTED_AT_ONCE = 500_000

_LETTERS = re.compile("[a-zÀ-ÿ]+")


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``, its number in all texts: runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(found: Counter) -> pa.RecordBatch:
            words = [word for word in found if len(word) >= min_length]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": [found[word] for word in words]},
                                              pa.schema([("word", pa.string()), ("n", pa.int64())]))

        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes change the case of A-Z only.
                found.update(_LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > _COUNTED_AT_ONCE:
                    yield counted(found)
                    found = Counter()
        yield counted(found)

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _gathered(words: DataFrame, min_length: int) -> DataFrame:
    """Each word once for each piece that may hold an edit: ``key`` stands for all that is outside the piece.

    ``shorter`` is the length of the shorter word of the pairs sought, and ``first`` and ``end``
    the piece's place in it. A longer word's piece has one code point more.
    """
    length = F.length("word")

    def pieces(longer: int) -> Column:
        shorter = length - longer
        count = F.least(F.greatest(F.ceil(shorter / 2), F.lit(1)), F.lit(MAX_PIECES)).cast("int")

        def piece(number: Column) -> Column:
            first, end = (F.floor(n * shorter / count).cast("int") for n in (number, number + 1))
            before, after = F.substring("word", F.lit(1), first), F.substring("word", end + longer + 1, length)
            key = F.xxhash64(shorter, number, before, after)
            return F.struct(shorter.alias("shorter"), key.alias("key"), first.alias("first"), end.alias("end"))

        return F.when(shorter >= min_length, F.transform(F.sequence(F.lit(0), count - 1), piece)).otherwise(F.array())

    return words.select("word", "n", F.explode(F.concat(pieces(0), pieces(1))).alias("piece")).select("piece.*", "word", "n")


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, padded with zeros at the right and at the left."""
    lengths = np.array([len(word) for word in words])[:, None]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    left, right = np.zeros((2, len(words), width), np.uint32)
    left[np.arange(width) < lengths] = codes
    right[np.arange(width) >= width - lengths] = codes
    return left, right


class _Block:
    def __init__(self, rows: dict[str, np.ndarray]):
        self.rows = rows
        self.length = np.array([len(word) for word in rows["word"]])

    def near(self, other: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Which of these words are near which of the other block, by an edit within the piece they were gathered for."""
        mine, their = self.rows, other.rows
        width = int(max(self.length.max(), other.length.max()))
        (left, right), (their_left, their_right) = (code_points(b.rows["word"].tolist(), width) for b in (self, other))
        start = (left[:, None] != their_left).argmax(2)
        end = (right[:, None] != their_right)[:, :, ::-1].argmax(2)
        shorter, longer = (f(self.length[:, None], other.length) for f in (np.minimum, np.maximum))
        first, last, sought = (mine[name][:, None] for name in ("first", "end", "shorter"))
        within = (first <= start) & ((start < last) | ((start == sought) & (last == sought)))
        single = (start + end >= longer - 1) & (mine["word"][:, None] != their["word"])
        found = (mine["key"][:, None] == their["key"]) & (shorter == sought) & within & single
        return np.nonzero(np.triu(found) if self is other else found)


def _blocks(rows: dict[str, np.ndarray]) -> Iterator[_Block]:
    """Consecutive rows, fewer of them where words are very long."""
    begin, lengths = 0, np.array([len(word) for word in rows["word"]])
    while begin < len(lengths):
        size = min(BLOCK_ROWS, max(1, isqrt(_BLOCK_CELLS // int(lengths[begin : begin + BLOCK_ROWS].max()))))
        yield _Block({name: column[begin : begin + size] for name, column in rows.items()})
        begin += size


def near_pairs(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """``word``, ``n``, and the same of a word near it, for all pairs, each once, among gathered words sorted by key."""
    key = rows["key"]
    alone = np.ones(len(key), bool)
    alone[1:] &= key[1:] != key[:-1]
    alone[:-1] &= key[1:] != key[:-1]
    blocks = list(_blocks({name: column[~alone] for name, column in rows.items()}))
    for number, block in enumerate(blocks):
        for other in blocks[number:]:
            if other is not block and other.rows["key"][0] != block.rows["key"][-1]:
                break
            i, j = block.near(other)
            yield block.rows["word"][i], block.rows["n"][i], other.rows["word"][j], other.rows["n"][j]


def _near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two near words, in both directions."""
    names = ["shorter", "key", "first", "end", "word", "n"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for word, n, near, near_n in near_pairs(rows):
                if len(word):
                    columns = np.append(word, near), np.append(near, word), np.append(near_n, n)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["word", "near", "near_n"])

        held = {name: [] for name in names}
        for batch in batches:
            for name, column in zip(names, batch.columns, strict=True):
                held[name].append(column.to_numpy(zero_copy_only=False))
            key = held["key"][-1]
            if len(key) and (key[0] != key[-1] or held["key"][0][0] != key[-1]):
                # The last key may go on in the next batch.
                rows = {name: np.concatenate(held[name]) for name in names}
                whole = len(rows["key"]) - int(np.argmax(rows["key"][::-1] != rows["key"][-1]))
                yield from found({name: column[:whole] for name, column in rows.items()})
                held = {name: [column[whole:]] for name, column in rows.items()}
        if any(map(len, held["key"])):
            yield from found({name: np.concatenate(held[name]) for name in names})

    gathered = _gathered(words, min_length).repartition("key").sortWithinPartitions("shorter", "key")
    return gathered.select(*names).mapInArrow(compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the forms lead in the end. Each form is far more frequent, so no way is long."""
    links = stage(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = stage(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")


def group_spellings(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """The words of all texts, each with the frequent word that it is a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least
    ``min_length`` code points and ``min_count`` occurrences. A null text has none, and rows count
    as often as they are repeated. A word's form is the most frequent word near it (of equals the first
    in code-point order), if that is at least ``ratio`` times as frequent.

    Returns one row per word: ``word``, ``form`` or null, ``root`` (where the forms lead from word
    to word, or the word itself), ``n``, ``n_near`` (words near it) and ``form_n``.

    Words gathered for a comparison differ in two or three neighbouring letters only, or in an eighth
    of their letters if they are longer than 16, so even in a very large vocabulary they are few.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("a form must be more frequent than its variants, and words need two code points")
    words = stage(count_words(documents, min_length).where(F.col("n") >= min_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = stage(_near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best), "spelling")
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= ratio * F.col("n")
    forms = joined.select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    forms = stage(forms, "spelling")
    found = forms.join(_roots(forms.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
