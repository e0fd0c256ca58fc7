"""The fraud-alert time series: storing points and reading them back.

A point is identified by (measurement, user_id, field, time); the store is
append-only, and a higher ``seq`` (write order) replaces an earlier value of
the same point on read. An empty user id counts as null, and nulls are equal
to nulls in point identity. Stored tables are partitioned by measurement and
UTC day, and time-range reads derive a day predicate so only the days in range
are listed and scanned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from opsledger.functions.dates import parse_iso_instant, truncate_millis, utc_date, utc_hour
from opsledger.functions.json_records import decode_transactions
from opsledger.functions.line_protocol import point_line
from opsledger.operators import quarantine
from opsledger.operators.latest import empty_as_null, latest_per_key
from opsledger.operators.totals import exact_totals
from opsledger.plans.fraud import detect_alerts
from opsledger.session import new_run_dir
from opsledger.sources.tables import read_table

MEASUREMENT = "suspicious_transactions"
AMOUNT_FIELD = "amount"
RISK_FIELD = "risk_score"
FIELDS = (AMOUNT_FIELD, RISK_FIELD)
POINT_KEY = ("measurement", "user_id", "field", "time")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_LOOKBACK = dt.timedelta(hours=6)


def _instant(value: dt.datetime | Column | None) -> Column:
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def time_range(points: DataFrame, start: Column, stop: Column, *, inclusive_stop: bool = False) -> DataFrame:
    """Points with ``start <= time < stop`` (``<= stop`` when inclusive), plus
    the matching ``day`` predicate when the table is partitioned by day."""
    upper = F.col("time") <= stop if inclusive_stop else F.col("time") < stop
    cond = (F.col("time") >= start) & upper
    if "day" in points.columns:
        cond = cond & (F.col("day") >= utc_date(start)) & (F.col("day") <= utc_date(stop))
    return points.where(cond)


def latest_points(points: DataFrame) -> DataFrame:
    """One row per point identity: the value written last (highest seq)."""
    normalized = points.withColumn("user_id", empty_as_null(F.col("user_id")))
    return latest_per_key(normalized, POINT_KEY, ["seq"], ["value"])


def _last_values(points: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with the value written last for each field, in a single aggregate."""
    normalized = points.withColumn("user_id", empty_as_null(F.col("user_id")))
    last = [F.max_by("value", F.when(F.col("field") == field, F.col("seq"))).alias(field) for field in fields]
    return normalized.groupBy(*keys).agg(*last)


def _alerts_between(points: DataFrame, start, stop) -> DataFrame:
    return time_range(points.where(F.col("measurement") == MEASUREMENT), _instant(start), _instant(stop))


def _stored_alerts(points: DataFrame, start, stop) -> DataFrame:
    return latest_points(_alerts_between(points, start, stop))


def fraud_alerts_read(points: DataFrame, start: dt.datetime | None = EPOCH, stop: dt.datetime | None = None) -> DataFrame:
    """Stored alerts in ``[start, stop)`` (default: the epoch to now) as
    (time, user_id, amount), ordered by user (null first) then time."""
    return (
        _last_values(_alerts_between(points, start or EPOCH, stop), ["user_id", "time"], [AMOUNT_FIELD])
        .select("time", "user_id", "amount")
        .orderBy(F.col("user_id").asc_nulls_first(), "time")
    )


def fraud_amount_series(
    points: DataFrame, as_of: dt.datetime | None = None, lookback: dt.timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Raw alert amounts in ``[as_of - lookback, as_of]``, all users, ordered by time."""
    stop = _instant(as_of)
    start = stop - F.make_dt_interval(secs=F.lit(int(lookback.total_seconds())))
    selected = time_range(
        points.where((F.col("measurement") == MEASUREMENT) & (F.col("field") == AMOUNT_FIELD)),
        start,
        stop,
        inclusive_stop=True,
    )
    return latest_points(selected).select("time", F.col("value").alias("amount")).orderBy("time")


def alert_points_pivot(points: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per (measurement, user_id, time) with one column per field, its last written value."""
    return _last_values(points, ["measurement", "user_id", "time"], fields)


def alerts_line_protocol(points: DataFrame) -> DataFrame:
    """Each current point as a line-protocol text line, with its seq."""
    latest = latest_points(points)
    line = point_line(F.col("measurement"), F.col("user_id"), F.col("field"), F.col("value"), F.col("time"))
    return latest.select("seq", line.alias("line"))


def write_line_protocol(points: DataFrame, output_dir: str) -> None:
    alerts_line_protocol(points).select("line").write.mode("errorifexists").text(output_dir)


def alert_points_compact(points: DataFrame) -> DataFrame:
    """The store with only each point's latest value, and its UTC day."""
    latest = latest_points(points)
    return latest.select(
        "seq", "measurement", "user_id", "field", "value", "time", utc_date(F.col("time")).alias("day")
    )


def alert_points_rewrites(points: DataFrame) -> DataFrame:
    """Per measurement and field: points, points written more than once, and
    the writes a compaction would drop."""
    normalized = points.withColumn("user_id", empty_as_null(F.col("user_id")))
    writes = normalized.groupBy(*POINT_KEY).agg(F.count(F.lit(1)).alias("writes"))
    return writes.groupBy("measurement", "field").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("writes") > 1, 1)).alias("rewritten_points"),
        F.sum(F.col("writes") - 1).alias("superseded_writes"),
    )


def write_compacted(points: DataFrame, output_dir: str) -> None:
    """Write the compacted store partitioned by measurement and day.

    Days are gathered into few files each, but a day of more than Spark's advisory
    partition size is split among several writers.

    ``output_dir`` must differ from the source store, which stays untouched.
    """
    (
        alert_points_compact(points)
        .hint("rebalance", F.col("measurement"), F.col("day"))
        .write.mode("errorifexists")
        .partitionBy("measurement", "day")
        .parquet(output_dir)
    )


def _amount_points(points: DataFrame, start, stop) -> DataFrame:
    return _stored_alerts(points, start or EPOCH, stop).where(F.col("field") == AMOUNT_FIELD)


def fraud_alerts_per_user(points: DataFrame, start: dt.datetime | None = EPOCH, stop: dt.datetime | None = None) -> DataFrame:
    """Per user (null is one user): alerts, exact total, largest amount, first and last time."""
    others = {
        "alerts": (F.count(F.lit(1)), F.sum),
        "max_amount": (F.max("value"), F.max),
        "first_time": (F.min("time"), F.min),
        "last_time": (F.max("time"), F.max),
    }
    totals = exact_totals(_amount_points(points, start, stop), ["user_id"], "value", "total_amount", others)
    return totals.select("user_id", "alerts", "total_amount", "max_amount", "first_time", "last_time")


def fraud_alert_hourly_buckets(
    points: DataFrame, start: dt.datetime | None = EPOCH, stop: dt.datetime | None = None
) -> DataFrame:
    """Per UTC hour: alerts, exact total and largest amount."""
    others = {"alerts": (F.count(F.lit(1)), F.sum), "max_amount": (F.max("value"), F.max)}
    hour = utc_hour(F.col("time")).alias("hour")
    totals = exact_totals(_amount_points(points, start, stop), [hour], "value", "total_amount", others)
    return totals.select("hour", "alerts", "total_amount", "max_amount")


# Storing alerts: transaction (or alert) payloads to points.

ARRIVAL_ORDER = ("ts", "kafka_partition", "kafka_offset")
# Columns of a stored point: identity, value, arrival order and day partition.
STORE_SCHEMA = StructType(
    [
        StructField("measurement", StringType()),
        StructField("user_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("time", TimestampType()),
        StructField("ts", TimestampType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("day", DateType()),
    ]
)


def to_points(messages: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Decodable payloads as ``suspicious_transactions`` points (no rule applied).

    A missing or null amount is stored as 0.0 and a NaN amount drops the
    record. A missing or null timestamp takes ``now`` (one instant per run);
    a present one must be a strict ISO-8601 instant, else the record is
    dropped. Time is cut to whole milliseconds, an empty user id stored as
    null. The arrival order (ts, partition, offset) is kept for
    last-write-wins.
    """
    now_col = truncate_millis(_instant(now))
    decoded = decode_transactions(messages.select(*ARRIVAL_ORDER, "value"))
    storable = decoded.withColumn(
        "reason",
        F.when(
            (F.col("reason") == "amount") & ~F.col("amount_present"), F.lit(None).cast("string")
        ).otherwise(F.col("reason")),
    )
    parsed_time = truncate_millis(parse_iso_instant(F.col("timestamp")))
    points = quarantine.accepted(
        storable,
        [
            F.lit(MEASUREMENT).alias("measurement"),
            empty_as_null(F.col("user_id")).alias("user_id"),
            F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
            F.when(F.col("timestamp").isNull(), now_col).otherwise(parsed_time).alias("time"),
            *ARRIVAL_ORDER,
        ],
    )
    return points.where(~F.isnan("amount") & F.col("time").isNotNull()).withColumn("day", utc_date(F.col("time")))


def latest_stored(points: DataFrame) -> DataFrame:
    """Stored points with the last write winning per (user_id, time)."""
    latest = latest_per_key(points, ["measurement", "user_id", "time"], list(ARRIVAL_ORDER), ["amount"])
    return latest.select("measurement", "user_id", "amount", "time")


MISSING, UNEXPECTED, DIFFERS = "missing", "unexpected", "differs"


def fraud_store_reconcile(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Where the alert store and the alerts that the transaction topic should have left there disagree.

    Alerts without a timestamp are left out, as the time of their points can't be known.
    One row per (user_id, time), a null user equal to a null: ``status`` is ``missing`` for a
    lost point, ``unexpected`` for one that no alert explains and ``differs`` for another amount.

    Both sides are reduced to their last write per point in one aggregate, so they
    need no join, and a user with very many alerts is one group per millisecond.
    """
    alerts = detect_alerts(messages).where(F.col("timestamp").isNotNull())
    expected = alerts.select(
        empty_as_null(F.col("user_id")).alias("user_id"),
        truncate_millis(parse_iso_instant(F.col("timestamp"))).alias("time"),
        F.struct(*ARRIVAL_ORDER).alias("sent"),
        F.col("amount").alias("expected"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("double").alias("stored"),
    ).where("time is not null")
    stored = points.where((F.col("measurement") == MEASUREMENT) & (F.col("field") == AMOUNT_FIELD)).select(
        empty_as_null(F.col("user_id")).alias("user_id"),
        "time",
        F.lit(None).cast("struct<ts: timestamp, kafka_partition: int, kafka_offset: bigint>").alias("sent"),
        F.lit(None).cast("double").alias("expected"),
        "seq",
        F.col("value").alias("stored"),
    )
    both = expected.unionByName(stored).groupBy("user_id", "time").agg(
        F.max_by("expected", "sent").alias("expected_amount"), F.max_by("stored", "seq").alias("stored_amount")
    )
    status = (
        F.when(F.col("stored_amount").isNull(), MISSING)
        .when(F.col("expected_amount").isNull(), UNEXPECTED)
        .when(F.col("expected_amount") != F.col("stored_amount"), DIFFERS)
    )
    found = both.select("user_id", "time", status.alias("status"), "expected_amount", "stored_amount")
    return found.where("status is not null")


# Jobs over the stored table.


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_points")


def fraud_alerts_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_alerts_read(_points(spark, tables_dir))


def fraud_store_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_store_reconcile(read_table(spark, tables_dir, "transaction_messages"), _points(spark, tables_dir))


def fraud_amount_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_amount_series(_points(spark, tables_dir))


def alert_points_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_points_pivot(_points(spark, tables_dir))


def alerts_line_protocol_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current points as line-protocol text files; return (seq, line)."""
    points = _points(spark, tables_dir)
    write_line_protocol(points, new_run_dir(spark, "alerts_line_protocol_export"))
    return alerts_line_protocol(points)


def alert_points_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compacted store beside the source; return it as written."""
    points = _points(spark, tables_dir)
    out = new_run_dir(spark, "alert_points_compact")
    write_compacted(points, out)
    schema = alert_points_compact(points).schema
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def alert_points_rewrites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_points_rewrites(_points(spark, tables_dir))


def fraud_alerts_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_alerts_per_user(_points(spark, tables_dir))


def fraud_alert_hourly_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_alert_hourly_buckets(_points(spark, tables_dir))
