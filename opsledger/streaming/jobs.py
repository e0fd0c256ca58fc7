"""Stream jobs over stored topic tables.

Each job streams one stored topic table (a Parquet file below ``tables_dir``)
through its processor until caught up, in a fresh run folder below the
session's checkpoint folder, and returns what the processor published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.session import new_run_dir
from opsledger.streaming import fraud, topics


def _glob(table: str) -> str:
    return f"{table}.parquet"


def collapse_whitespace(value: Column) -> Column:
    """Example one-to-one transform: trim and collapse runs of white space."""
    return F.regexp_replace(F.trim(value), r"\s+", " ")


def stream_uppercase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_uppercase")
    return topics.run_uppercase(
        spark, tables_dir, run_dir, file_glob=_glob("text_messages"),
    )


def stream_message_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_message_transform")
    return topics.run_message_transform(
        spark, tables_dir, run_dir, collapse_whitespace, file_glob=_glob("text_messages")
    )


def stream_hot_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_hot_weather")
    return topics.run_hot_weather(
        spark, tables_dir, run_dir, file_glob=_glob("weather_messages"),
    )


def stream_station_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_station_averages")
    return topics.run_station_averages(
        spark, tables_dir, run_dir, file_glob=_glob("weather_messages"),
    )


def stream_weather_hourly_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_weather_hourly_max")
    return topics.run_weather_hourly_max(
        spark, tables_dir, run_dir, file_glob=_glob("weather_messages"),
    )


def stream_fraud_detect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_fraud_detect")
    return fraud.run_detect(
        spark, tables_dir, run_dir, file_glob=_glob("transaction_messages"),
    )


def stream_fraud_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_fraud_store")
    now = dt.datetime.now(dt.timezone.utc)
    return fraud.run_store(
        spark, tables_dir, run_dir, now, file_glob=_glob("transaction_messages"),
    )


# The times that stand in for missing timestamps in the two runs of the job below.
RERUN_CLOCKS = tuple(dt.datetime(2024, 7, day, tzinfo=dt.timezone.utc) for day in (1, 2))


def stream_fraud_store_rerun_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the same stream twice under one checkpoint; the second run finds nothing new and adds no points.

    Its clock is a day later, which would show in the points of records without a timestamp.
    """
    run_dir = new_run_dir(spark, "stream_fraud_store_rerun")
    for now in RERUN_CLOCKS:
        store = fraud.run_store(spark, tables_dir, run_dir, now, file_glob=_glob("transaction_messages"))
    return store


def fraud_detect_and_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "fraud_detect_and_store")
    now = dt.datetime.now(dt.timezone.utc)
    return fraud.run_detect_and_store(
        spark, tables_dir, run_dir, now, file_glob=_glob("transaction_messages"),
    )


def stream_fraud_user_window_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "stream_fraud_user_window_alerts")
    return fraud.run_user_window_alerts(
        spark, tables_dir, run_dir, file_glob=_glob("transaction_messages"),
    )
