"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced
to one row per digest, those are anti-joined with the index by sort-merge
without moving the index, and the remaining ones are appended to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

DIGEST = "text_sha256"


class DigestIndex:
    """Digests of every text admitted so far, stored as a bucketed table at ``path``.

    ``buckets`` holds for the life of an index. Choose it for the final size:
    about one bucket per 20 million distinct texts.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int):
        self._spark, self._table, self._path, self._buckets = spark, table, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({DIGEST} STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def _append(self, groups: DataFrame) -> None:
        (
            groups.select(DIGEST, "keep_id")
            .repartition(self._buckets, DIGEST)
            .write.mode("append")
            .format("parquet")
            .option("path", self._path)
            .bucketBy(self._buckets, DIGEST)
            .sortBy(DIGEST)
            .saveAsTable(self._table)
        )

    def admit(self, documents: DataFrame) -> DataFrame:
        """Decide for each document whether it stays, and add the new texts to the index.

        Texts are equal when they are identical; null counts as empty. A text that
        the index holds already is dropped. Of equal new texts the one with the
        largest ``doc_id`` stays (rows that repeat this id too stay together). Documents that
        are admitted again, as after a job that failed later on, get the same answer again.

        Returns one row per document: ``doc_id``, ``keep_id`` (the document that
        stays in its place), ``group_size`` (equal texts among these documents),
        ``kept`` and ``text_sha256``. Only digests are moved, never texts.
        """
        digests = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias(DIGEST))
        groups = stage(
            digests.groupBy(DIGEST).agg(F.max("doc_id").alias("newest_id"), F.count("*").alias("group_size")),
            "exact_dedup",
        )
        index = self._spark.table(self._table)
        known = stage(
            groups.hint("merge").join(index, DIGEST).select(DIGEST, "keep_id", "group_size"), "exact_dedup"
        )
        fresh = groups.hint("merge").join(index, DIGEST, "left_anti").withColumnRenamed("newest_id", "keep_id")
        self._append(fresh)
        # Most texts are new and single; only the others need an answer from elsewhere.
        shared = groups.where("group_size > 1").join(known.select(DIGEST), DIGEST, "left_anti")
        answers = stage(
            known.unionByName(shared.select(DIGEST, F.col("newest_id").alias("keep_id"), "group_size")),
            "exact_dedup",
        )
        keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        return digests.join(answers, DIGEST, "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            DIGEST,
        )
