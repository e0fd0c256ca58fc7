"""Generic message-topic work: one-to-one transforms, redelivery removal and the search for lost records."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions.text import upper_full
from opsledger.operators.quarantine import keep_where
from opsledger.operators.running import running_value
from opsledger.session import checkpoint_root, new_run_dir
from opsledger.sources.tables import read_table

# A record is identified by its partition and offset; a redelivered copy shares both.
RECORD_ID = ("kafka_partition", "kafka_offset")
RECORD_COLUMNS = ("msg_id", "kafka_partition", "kafka_offset", "ts", "key", "value")
PLACE = ["topic", "kafka_partition"]
# Offsets are compared in pieces of 2 ** 13, so that the records of a large partition spread over tasks.
PIECE_BITS = 13


def transform_messages(messages: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a caller's ``Column -> Column`` function to every non-null payload.

    One output row per input record (redelivered copies included); a function
    that returns null drops the record, so filter-maps fit the same slot.
    """
    out = messages.where(F.col("value").isNotNull()).select("msg_id", fn(F.col("value")).alias("value"))
    return keep_where(out, F.col("value").isNotNull())


def python_transform(fn: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """Turn a plain Python text function into a column function for
    ``transform_messages``.

    The function runs inside an Arrow-batched pandas UDF, a batch of values
    per call rather than one row at a time; prefer a built-in column
    expression whenever one can state the transform.
    """

    @F.pandas_udf("string")
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return lambda c: apply(c)


def uppercase_messages(messages: DataFrame) -> DataFrame:
    """Each non-null payload upper-cased with the full Unicode mapping."""
    return transform_messages(messages, upper_full)


def dedup_redelivered(messages: DataFrame) -> DataFrame:
    """One row per record identity (partition and offset, and the topic where records of several are together).

    A redelivered record is an exact copy of the original, so removing equal
    rows removes the copies. ``distinct`` runs as a hash aggregate that drops
    copies map-side before the shuffle (a first-value aggregate over the text
    columns would instead sort every row).
    """
    return messages.select(*(c for c in ("topic", *RECORD_COLUMNS) if c in messages.columns)).distinct()


def united_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """The records of several topics, with the name of each record's ``topic``."""
    named = [records.select(F.lit(name).alias("topic"), *RECORD_COLUMNS) for name, records in topics.items()]
    return reduce(DataFrame.unionByName, named)


def offset_jumps(records: DataFrame) -> DataFrame:
    """Records whose offset doesn't follow the one ``before`` it, and the first record of each piece.

    ``records`` has one row per ``topic``, ``kafka_partition`` and ``kafka_offset``, with its ``deliveries``.
    The offsets of a partition are compared in pieces, so that they spread over tasks. The first record of
    a piece has no ``before``. Each row has the piece's number of ``records`` and ``copies``, and its ``last_offset``.
    """
    pieces = records.withColumn("piece", F.shiftright("kafka_offset", PIECE_BITS)).repartition(*PLACE, "piece")
    order = Window.partitionBy(*PLACE, "piece").orderBy("kafka_offset")
    piece = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = pieces.select(
        *PLACE,
        "kafka_offset",
        F.lag("kafka_offset").over(order).alias("before"),
        F.count(F.lit(1)).over(piece).alias("records"),
        F.sum(F.col("deliveries") - 1).over(piece).alias("copies"),
        F.max("kafka_offset").over(piece).alias("last_offset"),
    )
    return compared.where("before is null or kafka_offset > before + 1")


def offset_gaps(jumps: DataFrame) -> DataFrame:
    """Unbroken runs of offsets that are missing between the records of a topic's partition.

    The first record of each piece of offsets is compared with the last one of the pieces before it.
    """
    firsts = jumps.where("before is null").select(*PLACE, "kafka_offset", "last_offset")
    between = running_value(
        firsts, F.col("last_offset"), "before", [F.col("kafka_offset")], PLACE, how="max", before=True
    ).where("kafka_offset > before + 1")
    gap = [*PLACE, (F.col("before") + 1).alias("first_missing"), (F.col("kafka_offset") - 1).alias("last_missing")]
    return jumps.where("before is not null").select(*gap).unionByName(between.select(*gap))


def delivery_audit(messages: DataFrame, gaps_dir: str) -> DataFrame:
    """Lost and redelivered records per topic and partition.

    Writes every gap to ``gaps_dir``, so that the lost records can be fetched again. Losses before
    the first or after the last offset present can't be seen.
    """
    records = messages.groupBy(*PLACE, "kafka_offset").agg(F.count(F.lit(1)).alias("deliveries"))
    checkpoint_root(messages.sparkSession)
    jumps = offset_jumps(records).checkpoint()
    offset_gaps(jumps).write.mode("errorifexists").parquet(gaps_dir)
    gaps = messages.sparkSession.read.parquet(gaps_dir).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("gaps"))
    found = jumps.where("before is null").groupBy(*PLACE).agg(
        F.sum("records").alias("records"),
        F.sum("copies").alias("copies"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return found.join(gaps, PLACE, "left").select(
        *found.columns, missing.alias("missing"), F.coalesce("gaps", F.lit(0).cast("bigint")).alias("gaps")
    )


# Jobs over the stored topic tables.

TOPIC_TABLES = ("text_messages", "weather_messages", "transaction_messages")


def _topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return united_topics({name: read_table(spark, tables_dir, name) for name in TOPIC_TABLES})


def messages_dedup_redelivered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_redelivered(_topics(spark, tables_dir))


def message_delivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_audit(_topics(spark, tables_dir), posixpath.join(new_run_dir(spark, "message_delivery_audit"), "gaps"))


# Reference SQL (DuckDB dialect) over views of the topic tables, used by tests.
_TOPICS = " UNION ALL ".join(
    f"SELECT '{name}' AS topic, msg_id, kafka_partition, kafka_offset, ts, key, value FROM {name}" for name in TOPIC_TABLES
)

REDELIVERY_FREE_MESSAGES_SQL = f"""
SELECT * FROM ({_TOPICS})
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY msg_id) = 1
"""

DELIVERY_AUDIT_SQL = f"""
WITH records AS (
    SELECT topic, kafka_partition, kafka_offset, COUNT(*) AS deliveries FROM ({_TOPICS}) GROUP BY 1, 2, 3
), followed AS (
    SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS previous FROM records
)
SELECT topic, kafka_partition, COUNT(*) AS records, CAST(SUM(deliveries - 1) AS BIGINT) AS copies,
       MIN(kafka_offset) AS first_offset, MAX(kafka_offset) AS last_offset,
       CAST(COALESCE(SUM(kafka_offset - previous - 1), 0) AS BIGINT) AS missing,
       COUNT(*) FILTER (WHERE kafka_offset - previous > 1) AS gaps
FROM followed GROUP BY topic, kafka_partition
"""
