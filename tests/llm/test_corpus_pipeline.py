"""The corpus pipeline over small tables of made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    texts = {i: prose(i) for i in range(30)}
    footer = "this very line stands at the end of several documents"
    texts |= {30: texts[3], 31: texts[4] + " end", 32: None, 33: "", 34: f"{prose(34)}\n{footer}", 35: f"{prose(35)}\n{footer}"}
    texts |= {36: f"{prose(36)} {prose(900, 30)} {prose(37)}", 38: "#$ %! " * 60, 39: "#$ %! " * 50, 40: prose(40, 30_000)}
    rows = [(i, text, "web", "en", None if text is None else len(text), "more") for i, text in texts.items()]
    schema = "doc_id bigint, text string, source string, lang string, n_chars int, `Extra.column` string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 38)) for i in [*range(20), 34, 35, 38, 39]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_is_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, tables)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        gone.append({r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()})
        docs = kept
    assert gone == [{32, 33, 38, 39}, {30}, {31}, {36}]
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert texts[34][0].count("\n") == 1 and texts[35] == (prose(35), len(prose(35)))
    assert texts[40][0] == prose(40, 30_000)
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_no_documents_give_no_sequences(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, tables)
    assert docs.count() == 0
