"""The live fraud pipeline: detect, publish, store.

Stage one reads the transaction topic, keeps the records a fraud rule flags
and publishes them as alert JSON to an alert topic; undecodable records go to
a quarantine. Stage two reads the alert topic as a stream and appends each
alert as a time-series point to a store partitioned by measurement and day.
Both stages are checkpointed file-sink queries: a failed write fails the
batch, the restarted query replays it, and the sink's metadata log keeps the
output exactly-once, so a rerun over the same input adds nothing.

An alert record keeps the coordinates (ts, partition, offset) of the
transaction it came from; the store keeps them beside each point and the
reader lets the last write win per (user, millisecond) in that order.

The ``run_*`` functions read the record files under ``source_path``, or a Kafka topic
if given ``bootstrap_servers`` and ``topic``; further keyword arguments are the other
options of ``opsledger.sources.topics.read_topic_stream``.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.plans import alerts as alert_plans
from opsledger.plans import fraud as fraud_plans
from opsledger.session import ensure_folder
from opsledger.sources.topics import TOPIC_SCHEMA, read_topic_stream
from opsledger.streaming import sinks
from opsledger.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    checkpoint_of,
    run_with_restarts,
    start_file_sink,
    start_foreach_batch,
)
from opsledger.streaming.topics import read_published, start_topic_sink, topic_path

ALERT_TOPIC = "alerts"


def alert_records(transactions: DataFrame, rules=fraud_plans.DEFAULT_RULES) -> DataFrame:
    """Flagged transactions as alert-topic records (JSON payload keyed by user)."""
    alerts = fraud_plans.detect_alerts(transactions, rules)
    return alerts.select(
        "msg_id",
        "kafka_partition",
        "kafka_offset",
        "ts",
        F.col("user_id").alias("key"),
        fraud_plans.alert_payload().alias("value"),
    )


def start_detect(
    spark: SparkSession, transactions: DataFrame, run_dir: str, *, trigger: Trigger = AVAILABLE_NOW
) -> list:
    """Start stage one: alerts to the alert topic, rejects to the quarantine."""
    rejects = fraud_plans.transaction_rejects(transactions)
    return [
        start_topic_sink(alert_records(transactions), run_dir, ALERT_TOPIC, trigger=trigger),
        start_file_sink(rejects, posixpath.join(run_dir, "rejects"), checkpoint_of(run_dir, "rejects"), trigger=trigger),
    ]


def store_path(run_dir: str) -> str:
    return posixpath.join(run_dir, "store")


# Writers per (measurement, day) in one micro-batch, unless a caller gives another number: the
# current day receives nearly every point of a live batch, so it is split rather than sent to one task.
WRITERS_PER_DAY = 4


def start_store(
    spark: SparkSession,
    messages: DataFrame,
    run_dir: str,
    now: dt.datetime,
    *,
    trigger: Trigger = AVAILABLE_NOW,
    name: str = "store",
    writers_per_day: int = WRITERS_PER_DAY,
):
    """Start a store query: payloads to points, partitioned by measurement and day.

    Points are routed by (measurement, day, salt) before the sink, so each day
    is written by at most ``writers_per_day`` tasks: few files per day, and no
    single task writing a whole batch of the current day. Raise it with the rate
    of the topic.
    """
    points = alert_plans.to_points(messages, now)
    salt = F.pmod(F.xxhash64("user_id", "time"), F.lit(writers_per_day))
    points = points.repartition("measurement", "day", salt)
    return start_file_sink(
        points, store_path(run_dir), checkpoint_of(run_dir, name), partition_by=("measurement", "day"), trigger=trigger
    )


def read_store(spark: SparkSession, run_dir: str) -> DataFrame:
    """Current points: the last write per (user, time)."""
    return alert_plans.latest_stored(spark.read.schema(alert_plans.STORE_SCHEMA).parquet(store_path(run_dir)))


def read_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The alerts published so far as (msg_id, user_id, amount, timestamp)."""
    published = read_published(spark, run_dir, ALERT_TOPIC, TOPIC_SCHEMA)
    return fraud_plans.decoded_transactions(published).select("msg_id", "user_id", "amount", "timestamp")


def run_detect(
    spark: SparkSession, source_path: str | None, run_dir: str, *, trigger: Trigger = AVAILABLE_NOW, **source_options,
) -> DataFrame:
    """Stage one alone; returns the published alerts."""
    source = read_topic_stream(spark, path=source_path, **source_options)
    run_with_restarts(lambda: start_detect(spark, source, run_dir, trigger=trigger))
    return read_alerts(spark, run_dir)


def run_store(
    spark: SparkSession, source_path: str | None, run_dir: str, now: dt.datetime | None = None, *,
    trigger: Trigger = AVAILABLE_NOW, writers_per_day: int = WRITERS_PER_DAY, **source_options,
) -> DataFrame:
    """Store every decodable message of a topic as a point; returns the current points."""
    now = now or dt.datetime.now(dt.timezone.utc)
    source = read_topic_stream(spark, path=source_path, **source_options)
    run_with_restarts(lambda: [start_store(spark, source, run_dir, now, trigger=trigger, writers_per_day=writers_per_day)])
    return read_store(spark, run_dir)


def run_detect_and_store(
    spark: SparkSession, source_path: str | None, run_dir: str, now: dt.datetime | None = None, *,
    trigger: Trigger = AVAILABLE_NOW, writers_per_day: int = WRITERS_PER_DAY, **source_options,
) -> DataFrame:
    """Both stages, chained through the alert topic; returns the stored points.

    With ``available_now`` the stages run one after the other so stage two
    sees everything stage one published; with a periodic trigger they run
    side by side.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    source = read_topic_stream(spark, path=source_path, **source_options)
    alert_topic = topic_path(run_dir, ALERT_TOPIC)
    ensure_folder(spark, alert_topic)
    alerts = read_topic_stream(spark, path=alert_topic)

    def store():
        return start_store(
            spark, alerts, run_dir, now, trigger=trigger, name="store_alerts", writers_per_day=writers_per_day
        )

    if trigger.available_now:
        run_with_restarts(lambda: start_detect(spark, source, run_dir, trigger=trigger))
        run_with_restarts(lambda: [store()])
    else:
        run_with_restarts(lambda: [*start_detect(spark, source, run_dir, trigger=trigger), store()])
    return read_store(spark, run_dir)


def user_window_alerts(
    transactions: DataFrame, window: str = "1 hour", lateness: str = "1 day", rules=fraud_plans.DEFAULT_RULES
) -> DataFrame:
    """Alerts per user in tumbling event-time windows of the payload timestamp.

    The watermark trails the newest event time by ``lateness``; alerts for
    older windows are dropped, and a window's row is final once it closes.
    Alerts without a valid timestamp carry no event time and are left out.
    """
    flagged = fraud_plans.transactions_ingest(transactions)
    flagged = flagged.where(fraud_plans.any_rule(flagged, rules) & F.col("event_time").isNotNull())
    counts = (
        flagged.withWatermark("event_time", lateness)
        .groupBy("user_id", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("total_amount"))
    )
    return counts.select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "alerts", "total_amount"
    )


def run_user_window_alerts(
    spark: SparkSession, source_path: str | None, run_dir: str, *, trigger: Trigger = AVAILABLE_NOW,
    window: str = "1 hour", lateness: str = "1 day", **source_options,
) -> DataFrame:
    """Per-user alert windows, those that may still get alerts included; each batch writes the ones it changed."""
    source = read_topic_stream(spark, path=source_path, **source_options)
    result = user_window_alerts(source, window, lateness)
    path = posixpath.join(run_dir, "out", "user_windows")
    sinks.init_batches(spark, path, result.schema)
    run_with_restarts(
        lambda: [
            start_foreach_batch(
                result, sinks.upsert_writer(path), checkpoint_of(run_dir, "user_windows"), output_mode="update", trigger=trigger
            )
        ]
    )
    return sinks.read_upserts(spark, path, ["user_id", "window_start", "window_end"])
