"""Live incident reports over CSV files arriving in a landing folder.

The running reports are the batch transforms of ``opsledger.plans.incidents``
applied to a file stream: Spark keeps the per-key counts in its state store
and each micro-batch merges the new files into them. Counts never expire (an
incident is counted however old its date), so state grows with the number of
distinct keys: services and years stay tiny; per-day keys grow slowly.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions.dates import utc_date, utc_midnight
from opsledger.plans import incidents as batch
from opsledger.sources.csv import INCIDENT_SCHEMA, read_csv_stream
from opsledger.streaming import sinks
from opsledger.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    run_with_restarts,
    checkpoint_of,
    start_foreach_batch,
    state_partitions,
)

# State partitions for the running reports: their keys are services, years and days.
REPORT_STATE_PARTITIONS = 4



def by_service_order() -> tuple:
    return (F.col("count").desc(), F.col("service").asc_nulls_first())


def top_years_order() -> tuple:
    return (F.col("count").desc(), F.col("year").asc_nulls_first())


def incident_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident rows from CSV files as they arrive, with the fixed incident schema."""
    return read_csv_stream(spark, landing, INCIDENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def running_by_service(stream: DataFrame) -> DataFrame:
    """Running rows per service, sorted busiest first (complete mode)."""
    return stream.groupBy("service").agg(F.count(F.lit(1)).alias("count")).orderBy(*by_service_order())


def running_top_years(stream: DataFrame, k: int = 2) -> DataFrame:
    """Running ``k`` busiest years (complete mode); a year can enter and leave."""
    return batch.incident_year_counts(stream).orderBy(*top_years_order()).limit(k)


def running_by_service_day(stream: DataFrame) -> DataFrame:
    """Running rows per (service, incident day) (update mode)."""
    return stream.groupBy("service", batch.incident_day(stream).alias("day")).agg(F.count(F.lit(1)).alias("count"))


def windowed_by_service_day(stream: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Daily counts per service on the incident day, with a lateness bound.

    The watermark trails the newest incident day seen by ``lateness``; rows
    for days older than the watermark are dropped, and a day's count is final
    when the watermark passes it. Rows without a usable date carry no event time
    and are left out.
    """
    day_ts = utc_midnight(batch.incident_day(stream))
    dated = stream.select("service", day_ts.alias("day_ts")).where(F.col("day_ts").isNotNull())
    counts = (
        dated.withWatermark("day_ts", lateness)
        .groupBy("service", F.window("day_ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select("service", utc_date(F.col("w.start")).alias("day"), "count")


def _run(spark: SparkSession, *starts) -> None:
    """Start each query (few state partitions: the keys are few) and supervise
    them, restarting from their checkpoints after a failure."""

    def start_all():
        with state_partitions(spark, REPORT_STATE_PARTITIONS):
            return [start() for start in starts]

    run_with_restarts(start_all)


def _paths(run_dir: str, name: str) -> tuple[str, str]:
    return posixpath.join(run_dir, "out", name), checkpoint_of(run_dir, name)


def run_incident_reports(
    spark: SparkSession,
    landing: str,
    run_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    k: int = 2,
) -> DataFrame:
    """Both live reports as two concurrent queries on one file source.

    Each query has its own checkpoint and writes its whole sorted result after
    every batch. When either fails, both are stopped and started again from
    their checkpoints (the failed batch is replayed); a failure that persists
    is raised. Running again with the same ``run_dir`` resumes without
    recounting. Returns the final reports as (report, key, count).
    """
    stream = incident_stream(spark, landing, max_files_per_trigger)
    service_path, service_ckpt = _paths(run_dir, "by_service")
    years_path, years_ckpt = _paths(run_dir, "top_years")
    by_service = running_by_service(stream)
    top_years = running_top_years(stream, k)
    sinks.init_batches(spark, service_path, by_service.schema)
    sinks.init_batches(spark, years_path, top_years.schema)
    _run(
        spark,
        lambda: start_foreach_batch(
            by_service, sinks.snapshot_writer(service_path, by_service_order()), service_ckpt,
            output_mode="complete", trigger=trigger,
        ),
        lambda: start_foreach_batch(
            top_years, sinks.snapshot_writer(years_path, top_years_order()), years_ckpt,
            output_mode="complete", trigger=trigger,
        ),
    )
    services = sinks.read_latest_snapshot(spark, service_path).select(
        F.lit("by_service").alias("report"), F.col("service").alias("key"), "count"
    )
    years = sinks.read_latest_snapshot(spark, years_path).select(
        F.lit("top_years").alias("report"), F.col("year").cast("string").alias("key"), "count"
    )
    return services.unionByName(years)


def run_by_service(spark: SparkSession, landing: str, run_dir: str, **kw) -> DataFrame:
    """Running incidents per service; returns the newest sorted snapshot."""
    stream = incident_stream(spark, landing, kw.get("max_files_per_trigger"))
    path, ckpt = _paths(run_dir, "by_service")
    result = running_by_service(stream)
    sinks.init_batches(spark, path, result.schema)
    _run(
        spark,
        lambda: start_foreach_batch(
            result, sinks.snapshot_writer(path, by_service_order()), ckpt, output_mode="complete",
            trigger=kw.get("trigger", AVAILABLE_NOW),
        ),
    )
    return sinks.read_latest_snapshot(spark, path, by_service_order())


def run_top_years(spark: SparkSession, landing: str, run_dir: str, k: int = 2, **kw) -> DataFrame:
    """Running ``k`` busiest years; returns the newest snapshot."""
    stream = incident_stream(spark, landing, kw.get("max_files_per_trigger"))
    path, ckpt = _paths(run_dir, "top_years")
    result = running_top_years(stream, k)
    sinks.init_batches(spark, path, result.schema)
    _run(
        spark,
        lambda: start_foreach_batch(
            result, sinks.snapshot_writer(path, top_years_order()), ckpt, output_mode="complete",
            trigger=kw.get("trigger", AVAILABLE_NOW),
        ),
    )
    return sinks.read_latest_snapshot(spark, path, top_years_order())


def run_by_service_day(spark: SparkSession, landing: str, run_dir: str, **kw) -> DataFrame:
    """Running counts per (service, day); each batch writes only changed groups."""
    stream = incident_stream(spark, landing, kw.get("max_files_per_trigger"))
    path, ckpt = _paths(run_dir, "by_service_day")
    result = running_by_service_day(stream)
    sinks.init_batches(spark, path, result.schema)
    _run(
        spark,
        lambda: start_foreach_batch(
            result, sinks.upsert_writer(path), ckpt, output_mode="update", trigger=kw.get("trigger", AVAILABLE_NOW)
        ),
    )
    return sinks.read_upserts(spark, path, ["service", "day"])


def run_windowed_by_service_day(
    spark: SparkSession, landing: str, run_dir: str, lateness: str = "30 days", **kw
) -> DataFrame:
    """Daily counts per service under a lateness bound; each batch writes the days it changed.

    Days that may still get rows are part of the result."""
    stream = incident_stream(spark, landing, kw.get("max_files_per_trigger"))
    path, ckpt = _paths(run_dir, "windowed_by_service_day")
    result = windowed_by_service_day(stream, lateness)
    sinks.init_batches(spark, path, result.schema)
    _run(
        spark,
        lambda: start_foreach_batch(
            result, sinks.upsert_writer(path), ckpt, output_mode="update", trigger=kw.get("trigger", AVAILABLE_NOW)
        ),
    )
    return sinks.read_upserts(spark, path, ["service", "day"])


def arrivals_by_day(rows: DataFrame) -> DataFrame:
    """Rows per service and UTC day of arrival."""
    return rows.groupBy(utc_date(F.col("arrived_at")).alias("day"), "service").agg(F.count(F.lit(1)).alias("count"))


def merged_arrivals(arrivals: DataFrame) -> DataFrame:
    """Counts of the same service and day added up."""
    return arrivals.groupBy("day", "service").agg(F.sum("count").alias("count"))


def standing_by_day(arrivals: DataFrame) -> DataFrame:
    """Each service's count of all rows up to the end of each day on which any row arrived.

    A service begins on the day of its first row, and keeps its count on days without one.
    """
    own = Window.partitionBy("service").orderBy("day")
    steps = arrivals.select(
        "service", "day", F.sum("count").over(own).alias("count"), F.lead("day").over(own).alias("next")
    )
    # One entry per calendar day, however many rows there are.
    days = arrivals.agg(F.collect_set("day").alias("days"))
    standing = F.filter("days", lambda day: (day >= F.col("day")) & (F.col("next").isNull() | (day < F.col("next"))))
    return steps.crossJoin(F.broadcast(days)).select(F.explode(standing).alias("day"), "service", "count")


def run_report_history(spark: SparkSession, landing: str, run_dir: str, fold_every: int = 20, **kw) -> DataFrame:
    """How the running incidents per service stood at the end of each day of arrival.

    The stream stores only the arrivals per service and day, folded every
    ``fold_every`` batches, so neither its state nor its output grows with the number of batches.
    """
    stream = incident_stream(spark, landing, kw.get("max_files_per_trigger"))
    path, ckpt = _paths(run_dir, "report_history")
    write = sinks.folding_writer(path, arrivals_by_day, merged_arrivals, fold_every)
    _run(spark, lambda: start_foreach_batch(stream, write, ckpt, trigger=kw.get("trigger", AVAILABLE_NOW)))
    return standing_by_day(sinks.read_folded(spark, path, arrivals_by_day(stream).schema, merged_arrivals))
