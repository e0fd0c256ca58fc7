"""Topic-to-topic processors: text, weather and generic transforms.

Each job reads a topic as a stream, applies the batch transform from
``opsledger.plans`` and publishes to an output topic. With the file transport
the output is a Parquet file sink whose metadata log makes it exactly-once;
with Kafka it is the Kafka sink (at-least-once). A second query on the same
source writes the quarantine where a job sets records aside.

The ``run_*`` functions read the record files under ``source_path``, or a Kafka topic
if given ``bootstrap_servers`` and ``topic``. These and further keyword arguments are
the options of ``opsledger.sources.topics.read_topic_stream``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.plans import messages as message_plans
from opsledger.plans import weather as weather_plans
from opsledger.sources.topics import read_topic_stream
from opsledger.streaming import sinks
from opsledger.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    checkpoint_of,
    run_with_restarts,
    start_file_sink,
    start_foreach_batch,
)


def start_topic_sink(
    records: DataFrame,
    run_dir: str,
    name: str,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
):
    """Publish ``records`` (``msg_id``, ``value`` and optional ``key``) to a topic.

    Kafka takes ``key`` and ``value``; the file transport keeps every column.
    """
    ckpt = checkpoint_of(run_dir, name)
    if bootstrap_servers is not None:
        cols = [F.col("value")] + ([F.col("key")] if "key" in records.columns else [])
        writer = (
            records.select(*cols)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", ckpt)
        )
        return trigger.apply(writer).start()
    return start_file_sink(records, topic_path(run_dir, name), ckpt, trigger=trigger)


def topic_path(run_dir: str, name: str) -> str:
    return posixpath.join(run_dir, "topics", name)


def read_published(spark: SparkSession, run_dir: str, name: str, schema) -> DataFrame:
    """What a file-transport topic sink has published so far."""
    return spark.read.schema(schema).parquet(topic_path(run_dir, name))


def run_message_transform(
    spark: SparkSession,
    source_path: str | None,
    run_dir: str,
    fn: Callable[[Column], Column],
    *,
    trigger: Trigger = AVAILABLE_NOW,
    **source_options,
) -> DataFrame:
    """Publish ``fn(value)`` for every message of a topic; returns what was published."""
    out = message_plans.transform_messages(read_topic_stream(spark, path=source_path, **source_options), fn)
    run_with_restarts(lambda: [start_topic_sink(out, run_dir, "output", trigger=trigger)])
    return read_published(spark, run_dir, "output", out.schema)


def run_uppercase(spark: SparkSession, source_path: str | None, run_dir: str, **kw) -> DataFrame:
    """Every text message upper-cased with the full Unicode mapping."""
    return run_message_transform(spark, source_path, run_dir, message_plans.upper_full, **kw)


def run_hot_weather(
    spark: SparkSession,
    source_path: str | None,
    run_dir: str,
    *,
    trigger: Trigger = AVAILABLE_NOW,
    **source_options,
) -> DataFrame:
    """Hot readings in Fahrenheit to the output topic, rejects to a quarantine.

    Two queries share the source, each with its own checkpoint; returns the
    published readings.
    """
    source = read_topic_stream(spark, path=source_path, **source_options)
    hot = weather_plans.hot_weather(source)
    rejects = weather_plans.weather_rejects(source)
    run_with_restarts(
        lambda: [
            start_topic_sink(hot, run_dir, "output", trigger=trigger),
            start_file_sink(rejects, posixpath.join(run_dir, "rejects"), checkpoint_of(run_dir, "rejects"), trigger=trigger),
        ]
    )
    return read_published(spark, run_dir, "output", hot.schema)


def run_station_averages(
    spark: SparkSession,
    source_path: str | None,
    run_dir: str,
    *,
    trigger: Trigger = AVAILABLE_NOW,
    **source_options,
) -> DataFrame:
    """Running per-station averages; each batch publishes the stations it changed.

    The upsert log under ``<run_dir>/topics/station_averages`` is the output
    topic; the current averages are each station's newest row in it.
    """
    source = read_topic_stream(spark, path=source_path, **source_options)
    averages = weather_plans.station_averages(source)
    path = topic_path(run_dir, "station_averages")
    sinks.init_batches(spark, path, averages.schema)
    run_with_restarts(
        lambda: [
            start_foreach_batch(
                averages, sinks.upsert_writer(path), checkpoint_of(run_dir, "station_averages"),
                output_mode="update", trigger=trigger,
            )
        ]
    )
    return sinks.read_upserts(spark, path, ["station"])


def run_weather_hourly_max(
    spark: SparkSession,
    source_path: str | None,
    run_dir: str,
    *,
    trigger: Trigger = AVAILABLE_NOW,
    **source_options,
) -> DataFrame:
    """Per-station hourly readings, maximum and mean, no reading dropped as late.

    Late readings may touch any past hour, so a stateful aggregate would keep
    every station-hour in its state forever. Instead each micro-batch writes
    its own partial aggregates (count, maximum, sum) and the current result
    merges them; the stream itself holds no state.
    """
    source = read_topic_stream(spark, path=source_path, **source_options)
    finite = weather_plans.finite_readings(source, columns=["station", "ts", "celsius"])
    path = posixpath.join(run_dir, "out", "hourly_partials")
    sinks.init_batches(spark, path, weather_plans.hourly_partials(finite).schema)
    run_with_restarts(
        lambda: [
            start_foreach_batch(
                finite, sinks.partials_writer(path, weather_plans.hourly_partials), checkpoint_of(run_dir, "hourly_max"),
                trigger=trigger,
            )
        ]
    )
    return weather_plans.merge_hourly_partials(spark.read.parquet(path).drop(sinks.BATCH_COL))
