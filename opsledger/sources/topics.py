"""Message topics as tables and streams.

A topic record has one column layout whatever the transport:
``msg_id, kafka_partition, kafka_offset, ts, key, value``. Two transports are
offered: Kafka (needs the Kafka connector on the classpath) and a folder of
Parquet files holding records in that shape, which lets the same jobs run on
captured topic data and in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

TOPIC_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ts", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

# msg_id = partition * OFFSETS_PER_PARTITION + offset: a record's identity, for up to 32,768 partitions.
OFFSETS_PER_PARTITION = 1 << 48


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        (F.col("partition").cast("long") * OFFSETS_PER_PARTITION + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    *,
    path: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream the records of a topic.

    With ``bootstrap_servers`` and ``topic`` the Kafka source is used; the
    consumer position lives in the query checkpoint. Otherwise ``path`` is a
    folder (or file) of Parquet record files; ``file_glob`` narrows it.

    ``min_partitions`` asks Kafka to split offset ranges so that each micro-batch has
    at least that many tasks. The file transport is split by Spark's file settings.
    """
    if bootstrap_servers is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic(
    spark: SparkSession,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Read the current contents of a topic as a batch table."""
    if bootstrap_servers is not None:
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return _from_kafka(raw)
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)
