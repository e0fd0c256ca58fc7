"""Removal of repeated passages against a plain search through all runs of words."""

from __future__ import annotations

import numpy as np
import pytest

from opsledger.llm.passages import COVER, PERIOD, remove_repeated_passages

SCHEMA = "doc_id bigint, text string, row string, Place int"


def plain(rows, length):
    first = {}
    split = [(row[0], [w.decode() for w in (row[1] or "").encode().split()]) for row in rows]
    place = [doc_id if doc_id is not None else float("inf") for doc_id, _ in split]
    for own, (_, words) in zip(place, split, strict=True):
        for i in range(len(words) - length + 1):
            run = tuple(words[i : i + length])
            first[run] = min(first.get(run, own), own)
    found = []
    for own, (doc_id, words) in zip(place, split, strict=True):
        gone = {
            j for i in range(len(words) - length + 1) if first[tuple(words[i : i + length])] < own for j in range(i, i + length)
        }
        found.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return found


def made_up_documents():
    """Texts that share passages of many lengths at many shifts; the words are invented."""
    random = np.random.default_rng(7)
    words = [f"w{i}" for i in range(3000)]

    def prose(count):
        return random.choice(words, count).tolist()

    passages = [prose(n) for n in (49, 50, 51, 80, 131, 400)]
    texts = []
    for i in range(150):
        parts = [prose(random.integers(0, 70))]
        for _ in range(random.integers(0, 3)):
            passage = passages[random.integers(len(passages))]
            begin = random.integers(0, max(1, len(passage) - 60))
            parts += [passage[begin:] if i % 3 else passage, prose(random.integers(0, 40))]
        texts.append(" ".join(sum(parts, [])))
    texts += [texts[3]] * 20 + ["same " * 200, "same " * 60, "a\x1cb c  \n" * 70, "\ta\x1cb c\n" * 90, "", "   ", None, "é" * 10]
    texts.append(" ".join(prose(200_000) + passages[-1] + prose(9)))
    order = random.permutation(len(texts)) * 3
    rows = [(int(i), text, "x", 1) for i, text in zip(order, texts, strict=True)]
    return [*rows, (rows[3][0], rows[4][1], "x", 1), rows[5], rows[5], (None, texts[4], None, None), (None, texts[4] + " end", None, None)]


@pytest.mark.parametrize("length", [32, 50])
def test_same_words_go_as_in_a_plain_search(spark, length):
    rows = made_up_documents()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), length)
    assert found.columns == ["doc_id", "text", "row", "Place", "n_words", "removed"]
    flat = [(r.doc_id, r.text, r.n_words, sum(s.end - s.first for s in r.removed)) for r in found.collect()]
    assert sorted(flat, key=str) == sorted(plain(rows, length), key=str)


def test_a_passage_in_very_many_documents_spans_ranges(spark):
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(i, f"{i} {passage} {i}") for i in range(3000)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found if r.removed} == set(range(1, 3000))
    assert {r.text for r in found if r.removed} == {f"{i} {i}" for i in range(1, 3000)}


def test_empty_tables_and_short_passages(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_passages(empty).count() == 0
    with pytest.raises(ValueError, match="31"):
        remove_repeated_passages(empty, 31)


def test_every_shift_meets_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
