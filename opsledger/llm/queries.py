"""Corpus jobs over the stored tables ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import language, quality
from opsledger.llm.decontamination import find_leaks
from opsledger.llm.exact_dedup import DigestIndex
from opsledger.llm.jaccard_join import link_similar
from opsledger.llm.line_templates import drop_recurring_lines
from opsledger.llm.packing import pack
from opsledger.llm.passages import remove_repeated_passages
from opsledger.llm.sharding import balanced_shards
from opsledger.llm.token_files import read_token_files, write_token_files
from opsledger.llm.warc import read_archives, write_archives
from opsledger.session import new_run_dir
from opsledger.sources.tables import read_table


# Tasks that the copies of one text are dealt to.
COPY_PARTS = 32


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which all machines must have."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document is in a given fold, dealt by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, by a new digest index that takes in the newer half of the documents first."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", new_run_dir(spark, "digest_index"), buckets)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    middle = documents.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    admitted = index.admit(documents.where(newer)).unionByName(index.admit(documents.where(~newer)))
    # Each half has counted its own copies of a text.
    halves = admitted.select("text_sha256", "group_size", (F.col("doc_id") > F.lit(middle)).alias("half")).distinct()
    sizes = halves.groupBy("text_sha256").agg(F.sum("group_size").alias("all"), F.count("*").alias("n")).where("n > 1")
    # A text that very many documents hold is dealt to several tasks by its copies' ids.
    parts = F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part")
    dealt = admitted.withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)), F.lit(0)).cast("int"))
    found = dealt.join(sizes.select("text_sha256", "all", parts), ["text_sha256", "part"], "left")
    return found.select("doc_id", "keep_id", F.coalesce("all", "group_size").alias("group_size"), "kept", "text_sha256")


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and each document's place and checksum read back from them."""
    folder = new_run_dir(spark, "token_sequences")
    documents = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(documents, folder, tokenizer_path("word_bpe_49k.json"), end_id=1), folder)


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template an earlier document holds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives, and their records read back."""
    folder = new_run_dir(spark, "archived_pages")
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(archives, folder, with_payload=False).drop("url")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", in_fold(2, 4))
    model = language.train(documents.where("not held_out").select("doc_id", "text", "lang"))
    return language.predict(documents.select("doc_id", "held_out", "text"), model)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links between those that share 85 percent of their four-word runs."""
    return link_similar(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 ids."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two folds of three."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(1, 3))
    scored = quality.score(documents.withColumn("held_out", in_fold(1, 3)), quality.train(documents, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of nearly equal bytes."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return shards.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, edited or not."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier document holds."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, part: total + part["end"] - part["first"])
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
