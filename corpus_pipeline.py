"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept. All but the last
return the columns of the ``documents`` table; the last returns the pieces of the
packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import quality
from opsledger.llm.columns import quoted
from opsledger.llm.decontamination import find_leaks
from opsledger.llm.jaccard_join import link_similar
from opsledger.llm.line_templates import drop_recurring_lines
from opsledger.llm.packing import pack
from opsledger.llm.queries import tokenizer_path
from opsledger.llm.staging import stage
from opsledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject the documents that most of the similar labelled ones speak against, and those without text."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    others = F.struct(*(quoted(c) for c in docs.columns if c.lower() != "text")).alias("others")
    kept = quality.score(docs.select("text", others), model).where("score >= 0.5").select("text", "others.*")
    return kept.select(*map(quoted, docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that earlier documents hold, and documents of which nothing is left."""
    cleaned = drop_recurring_lines(docs).where("size(dropped_lines) = 0 or text rlike '[^ \\\\n]'")
    n_chars = F.when(F.size("dropped_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*map(quoted, docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    groups = link_similar(docs, words=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 1024 ids."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good_documents),
    ("recurring lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
