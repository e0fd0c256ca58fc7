"""Corpus jobs over small tables of made-up documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from opsledger.llm import queries
from opsledger.llm.decontamination import find_leaks

TEXTS = ["one", "two", None, "", "one", "three", "one", "two", "  ", "one\n", "four", "two"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i * 5, text) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_exact_duplicates_of_both_halves(spark, tables):
    texts = [text or "" for text in TEXTS]
    wanted = set()
    for i, text in enumerate(texts):
        last = max(j for j, other in enumerate(texts) if other == text)
        wanted.add((i * 5, last * 5, texts.count(text), i == last, hashlib.sha256(text.encode()).hexdigest()))
    found = queries.exact_duplicates(spark, tables).collect()
    assert len(found) == len(TEXTS) and {tuple(row) for row in found} == wanted


def test_repeated_passages_are_digested(spark, tables):
    found = {r.doc_id: r for r in queries.documents_without_repeated_passages(spark, tables).collect()}
    assert {i: (r.n_words, r.n_removed) for i, r in found.items()} == {i * 5: (len((t or "").split()), 0) for i, t in enumerate(TEXTS)}
    assert found[45].kept_sha256 == hashlib.sha256(b"one").hexdigest()


def test_items_that_share_an_opening_are_found_in_bounded_pieces(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]
    opening = "which of the following is"
    items = [(i, f"{opening} {' '.join(random.choice(words, 20))}") for i in range(3000)]
    text = " ".join(f"{opening} {' '.join(random.choice(words, 20))}" for _ in range(60))
    rows = [(1, text), (2, f"{text} {items[7][1]} {text}"), (3, items[2999][1].replace(" is ", " was ")), (4, None)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [(2, 7, 0), (3, 2999, 1)]
