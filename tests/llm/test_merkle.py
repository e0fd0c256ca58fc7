"""The dataset manifest against plain trees of hashlib digests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from opsledger.llm.merkle import build_manifest, verify

SCHEMA = "text string, doc_id bigint, lang string, source string, n_chars int, tree string, path int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(text, doc_id, lang, source, n_chars, *_):
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def fold(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings on the way of every node."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in range(len(nodes)):
            run = i - i % 3
            for member in under[i]:
                paths[member] += nodes[run:i] + nodes[i + 1 : run + 3]
        nodes, under = [sha(*nodes[i : i + 3]) for i in runs], [sum(under[i : i + 3], []) for i in runs]
    return nodes[0], paths


def plain_manifest(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, leaf(*r))):
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    folded = [fold([leaf(*row) for row in sources[name]]) for name in names]
    root, paths = fold([subroot for subroot, _ in folded])
    return [
        (row[1], leaf(*row), subroot, root, "".join(own + above))
        for name, (subroot, owns), above in zip(names, folded, paths, strict=True)
        for row, own in zip(sources[name], owns, strict=True)
    ]


def made_up_rows():
    sizes = {"web": 31, "": 1, None: 4, "books": 9, "é": 10, "z": 3, "Web": 2, "news": 28}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            rows.append((f"text {number}\nline", number % 1009, "en", source, number, "a", 1))
    return [*rows, (None, None, None, "web", None, None, None), ("", 5, "", "web", 0, "a", 1), ("", 5, "", "web", 0, "a", 1),
            ("long " * 300_000, 6, "fr", None, 1_500_000, "a", 1)]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, levels):
    rows = made_up_rows()
    found = build_manifest(spark.createDataFrame(rows, SCHEMA), levels).collect()
    flat = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.path)) for r in found]
    assert sorted(flat, key=str) == sorted(plain_manifest(rows), key=str)


def test_single_documents_and_empty_tables(spark):
    [only] = build_manifest(spark.createDataFrame([("a", 1, None, None, 1, None, None)], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_verification_finds_every_altered_document(spark):
    rows = [row for row in made_up_rows() if row[1] not in (None, 5)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed, missing = {7, 77, 6}, {14}
    copy = [(row[0] + " " if row[1] in changed else row[0], *row[1:]) for row in rows if row[1] not in missing]
    checked = verify(spark.createDataFrame(copy, SCHEMA), manifest).collect()
    assert len(checked) == len(rows)
    assert {r.doc_id for r in checked if not r.verified} == changed | missing
    assert {r.doc_id for r in checked if r.folded_root is None} == missing


def test_repeated_ids_are_verified_row_by_row(spark):
    rows = [("a", 1, None, None, 1, None, 0), ("b", 1, None, None, 1, None, 0), ("c", None, None, "s", 1, None, 0), ("d", None, None, "s", 1, None, 0)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    checked = verify(spark.createDataFrame([rows[0], rows[0], ("x", *rows[1][1:]), rows[2], rows[3]], SCHEMA), manifest).collect()
    assert sorted((str(r.doc_id), r.verified) for r in checked) == [("1", False), ("1", True), ("None", True), ("None", True)]


def test_each_text_is_read_once(spark):
    rows = made_up_rows()
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    documents = spark.createDataFrame(rows, SCHEMA).withColumn("text", counted("text"))
    manifest = build_manifest(documents)
    assert manifest.count() == read.value == len(rows)
    assert verify(documents, manifest).where("verified").count() == len(rows)
    assert read.value == 2 * len(rows)
