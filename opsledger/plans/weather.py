"""Weather readings from a message topic: ``station,celsius,humidity``.

A payload is split on every comma (trailing empty fields dropped); fewer than
three fields rejects it. The station is field 0 as written; celsius and
humidity are numbers in decimal text, or exactly ``NaN``, ``Infinity`` or
``-Infinity``, with surrounding white space ignored. Anything else rejects the
record, even a cold one. Null payloads are skipped, not rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.dates import utc_date, utc_hour
from opsledger.functions.formatting import one_decimal
from opsledger.functions.lines import field, split_fields
from opsledger.functions.numbers import is_finite, parse_measurement
from opsledger.operators import quarantine
from opsledger.operators.running import others_ahead, running_value
from opsledger.sources.tables import read_table

HOT_ABOVE_CELSIUS = 30.0
MIN_FIELDS = 3
REASON_SHORT = "short"
REASON_BAD_CELSIUS = "bad_celsius"
REASON_BAD_HUMIDITY = "bad_humidity"


def parse_readings(messages: DataFrame) -> DataFrame:
    """Non-null payloads with ``station``, ``celsius``, ``humidity`` and ``reason``.

    The split is computed once and the fields are read from it.
    """
    origin = [c for c in ("msg_id", "ts", "value", "kafka_partition", "kafka_offset") if c in messages.columns]
    split = messages.where(F.col("value").isNotNull()).select(*origin, split_fields(F.col("value")).alias("_parts"))
    parts = F.col("_parts")
    typed = split.select(
        *origin,
        F.size(parts).alias("n_fields"),
        field(parts, 0).alias("station"),
        parse_measurement(field(parts, 1)).alias("celsius"),
        parse_measurement(field(parts, 2)).alias("humidity"),
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit(REASON_SHORT))
        .when(F.col("celsius").isNull(), F.lit(REASON_BAD_CELSIUS))
        .when(F.col("humidity").isNull(), F.lit(REASON_BAD_HUMIDITY))
    )
    return typed.withColumn("reason", reason)


READING_COLUMNS = ("msg_id", "ts", "station", "celsius", "humidity")


def readings(messages: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """Accepted readings with the given columns."""
    return quarantine.accepted(parse_readings(messages), list(columns))


def is_hot(celsius, threshold: float = HOT_ABOVE_CELSIUS):
    """Above the threshold, or NaN (which compares above every number)."""
    return (celsius > threshold) | F.isnan(celsius)


def fahrenheit(celsius):
    return celsius * 9.0 / 5.0 + 32


def hot_weather(messages: DataFrame, threshold: float = HOT_ABOVE_CELSIUS) -> DataFrame:
    """Hot readings as ``station,fahrenheit,humidity`` with one decimal each."""
    hot = readings(messages).where(is_hot(F.col("celsius"), threshold))
    line = F.concat_ws(",", F.col("station"), one_decimal(fahrenheit(F.col("celsius"))), one_decimal(F.col("humidity")))
    return hot.select("msg_id", line.alias("value"))


def weather_rejects(messages: DataFrame) -> DataFrame:
    return quarantine.rejected(parse_readings(messages), ["msg_id", "value", "reason"])


def weather_hot_counts(messages: DataFrame, threshold: float = HOT_ABOVE_CELSIUS) -> DataFrame:
    """Per station: accepted readings, hot readings and the largest finite celsius."""
    c = F.col("celsius")
    return (
        readings(messages)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(is_hot(c, threshold), 1)).alias("hot"),
            F.max(F.when(is_finite(c), c)).alias("max_celsius"),
        )
    )


def hot_or_other(messages: DataFrame, threshold: float = HOT_ABOVE_CELSIUS) -> DataFrame:
    """Accepted readings without redelivered copies, with ``celsius`` only where it is hot.

    Of the others only their place in time matters.
    """
    place = ["station", "ts", "kafka_partition", "kafka_offset"]
    celsius = F.col("celsius")
    found = readings(messages, [*place, "celsius"])
    return found.select(*place, F.when(is_hot(celsius, threshold), celsius).alias("celsius")).distinct()


def hot_spells(messages: DataFrame, threshold: float = HOT_ABOVE_CELSIUS) -> DataFrame:
    """Unbroken runs of hot readings per station, numbered from 1 in order of time.

    Readings are ordered by broker time, then partition and offset, redelivered copies count
    once, and only an accepted reading that isn't hot ends a spell. With the stations one after the
    other, hot readings of a station have the same number of others ahead of them if none is between
    them, which tells the spells apart; so a station's readings are spread over ranges of time and no
    task needs all of them.
    """
    order = [F.col(c) for c in ("station", "ts", "kafka_partition", "kafka_offset")]
    hot = others_ahead(hot_or_other(messages, threshold), F.col("celsius").isNotNull(), "others", order)
    spells = hot.groupBy("station", "others").agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        F.max(F.when(is_finite(F.col("celsius")), F.col("celsius"))).alias("max_celsius"),
    )
    numbered = running_value(spells, F.lit(1), "spell", [F.col("others")], ["station"])
    return numbered.select("station", "spell", "start_time", "end_time", "readings", "max_celsius")


def finite_readings(messages: DataFrame, with_humidity: bool = False, columns=READING_COLUMNS) -> DataFrame:
    cond = is_finite(F.col("celsius"))
    if with_humidity:
        cond = cond & is_finite(F.col("humidity"))
    return readings(messages, columns).where(cond)


def station_averages(messages: DataFrame) -> DataFrame:
    """Per station over readings with finite celsius and humidity."""
    return (
        finite_readings(messages, with_humidity=True)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("celsius").alias("avg_celsius"),
            F.avg("humidity").alias("avg_humidity"),
            F.min("celsius").alias("min_celsius"),
            F.max("celsius").alias("max_celsius"),
        )
    )


def weather_hourly_max(messages: DataFrame) -> DataFrame:
    """Per station and UTC hour of broker time: readings, highest and mean celsius."""
    return (
        finite_readings(messages)
        .groupBy("station", utc_hour(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("celsius").alias("max_celsius"),
            F.avg("celsius").alias("avg_celsius"),
        )
    )


def station_daily(messages: DataFrame) -> DataFrame:
    """Per station and UTC day of broker time: readings, lowest, highest and
    mean of the finite temperatures."""
    return (
        finite_readings(messages)
        .groupBy("station", utc_date(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("celsius").alias("min_celsius"),
            F.max("celsius").alias("max_celsius"),
            F.avg("celsius").alias("avg_celsius"),
        )
    )


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per station and UTC hour: count, maximum and sum of finite temperatures,
    which merge across any split of the readings."""
    return readings.groupBy("station", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("celsius").alias("max_celsius"), F.sum("celsius").alias("sum_celsius")
    )


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Combine hourly partials into readings, highest and mean temperature."""
    return partials.groupBy("station", "hour").agg(
        F.sum("readings").alias("readings"),
        F.max("max_celsius").alias("max_celsius"),
        (F.sum("sum_celsius") / F.sum("readings")).alias("avg_celsius"),
    )


def celsius_quantiles_approx(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact reading count and approximate median and 95th percentile.

    The percentile sketch is merged map-side; with ``accuracy`` 10000 the
    returned values' ranks lie within 0.01 % of the readings count.
    """
    q = F.percentile_approx("celsius", [0.5, 0.95], accuracy)
    return (
        finite_readings(messages)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("station", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


# Jobs over the stored topic table.


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_messages")


def weather_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_rejects(_messages(spark, tables_dir))


def weather_hot_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_hot_counts(_messages(spark, tables_dir))


def weather_celsius_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return celsius_quantiles_approx(_messages(spark, tables_dir))


def weather_hot_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_spells(_messages(spark, tables_dir))


def weather_station_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily(_messages(spark, tables_dir))
