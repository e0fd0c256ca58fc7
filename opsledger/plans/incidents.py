"""Incident reports: rows as received in CSV files, counted and ranked.

``service`` is used exactly as written (case, spaces, Unicode; empty string and
null are separate groups). An incident's day comes from its ``date`` text only
when it is a valid ``yyyy-MM-dd`` date, optionally followed by one space and
``HH:mm:ss``; anything else gives a null day and a null year, which is a group
like any other. Every row counts, including re-sent copies and reused ids,
unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from opsledger.functions.dates import day_from_text, utc_date
from opsledger.operators.ranking import top_k, top_k_per_group
from opsledger.session import new_run_dir
from opsledger.sources.csv import read_csv, read_csv_inferred
from opsledger.sources.tables import read_table

CONTENT = ("titre", "description", "service", "date")
LATE_AFTER_DAYS = 30


def incident_day(df: DataFrame, col: str = "date") -> Column:
    """The incident's calendar day, whatever type the ``date`` column was read as."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, DateType):
        return F.col(col)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(col)
    if isinstance(dtype, StringType):
        return day_from_text(F.col(col))
    return day_from_text(F.col(col).cast("string"))


def incident_year(df: DataFrame, col: str = "date") -> Column:
    return F.year(incident_day(df, col))


def _by_count(key: str, count_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(key).asc_nulls_first()]


def incidents_by_service(incidents: DataFrame) -> DataFrame:
    """Rows per service, busiest first; ties by service, null first."""
    counts = incidents.groupBy("service").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(*_by_count("service", "count"))


INCIDENTS_BY_SERVICE_SQL = """
SELECT service, COUNT(*) AS incident_count
FROM {view}
GROUP BY service
ORDER BY incident_count DESC, service ASC NULLS FIRST
"""


def incidents_by_service_sql(spark: SparkSession, incidents: DataFrame, view: str = "incidents") -> DataFrame:
    """The service report answered in SQL over ``incidents`` registered as ``view``."""
    incidents.createOrReplaceTempView(view)
    return spark.sql(INCIDENTS_BY_SERVICE_SQL.format(view=view))


def incident_year_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(incident_year(incidents).alias("year")).agg(F.count(F.lit(1)).alias("count"))


def incidents_top_years(incidents: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` years with the most rows; ties by year, null first."""
    best = top_k(incident_year_counts(incidents), _by_count("year", "count"), k)
    return best.select("year", F.col("count").alias("incident_count"))


def incidents_by_service_year(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("service", incident_year(incidents).alias("year")).agg(F.count(F.lit(1)).alias("count"))


def incidents_by_month(incidents: DataFrame) -> DataFrame:
    """Rows per first day of the incident month (null when the date is unusable)."""
    month = F.trunc(incident_day(incidents), "month")
    return incidents.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("count"))


def incidents_typed(incidents: DataFrame) -> DataFrame:
    """One typed row per input row: integer id, calendar day and year."""
    day = incident_day(incidents)
    return incidents.select(
        F.col("id").cast("long").alias("id"),
        "titre",
        "description",
        "service",
        day.alias("incident_date"),
        F.year(day).alias("year"),
        "source_file",
        "arrived_at",
    )


def write_typed_incidents(incidents: DataFrame, output_dir: str) -> str:
    """Write the typed incident table; returns its folder."""
    incidents_typed(incidents).write.mode("errorifexists").parquet(output_dir)
    return output_dir


def write_ordered_report(report: DataFrame, output_dir: str) -> str:
    """Write an ordered report as one file, in order; returns its folder.

    Reports are aggregates (one row per service or year), so one file is small.
    """
    report.coalesce(1).write.mode("errorifexists").parquet(output_dir)
    return output_dir


def incidents_distinct(incidents: DataFrame) -> DataFrame:
    """One row per distinct content (id and text columns, nulls equal), with the
    first arrival, the file it came in (ties by file name) and the copy count."""
    first = F.min(F.struct("arrived_at", "source_file"))
    return incidents.groupBy("id", *CONTENT).agg(
        first["arrived_at"].alias("first_arrived_at"),
        first["source_file"].alias("first_file"),
        F.count(F.lit(1)).alias("copies"),
    )


def incident_outages(incidents: DataFrame, max_gap: int = 1) -> DataFrame:
    """Reports of the same trouble merged into outages.

    Reports of one service and title (as written, nulls equal) belong to one outage if their days are
    at most ``max_gap`` days apart, or linked through others that are. Re-sent copies count once and
    reports without a usable day are left out. Reports are counted per day first, so however many
    there are of one title, only its days are put in order.
    """
    day = incident_day(incidents).alias("day")
    reports = incidents.select("id", *CONTENT, day).where("day is not null").distinct()
    days = reports.groupBy("service", "titre", "day").agg(F.count(F.lit(1)).alias("reports"))
    order = Window.partitionBy("service", "titre").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(order)) > max_gap, F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn("outage", F.sum("begins").over(order))
    return numbered.groupBy("service", "titre", "outage").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("reports").alias("reports")
    ).drop("outage")


def incidents_reused_ids(incidents: DataFrame) -> DataFrame:
    """Ids carried by rows with more than one distinct content."""
    versions = incidents.groupBy("id", *CONTENT).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def incidents_top_titles_per_service(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent titles in each service; ties by title, null first."""
    counts = incidents.groupBy("service", "titre").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["service"], _by_count("titre", "count"), k)
    return ranked.select("service", "rank", "titre", "count")


def service_key(service: Column) -> Column:
    """A service name folded for comparison: surrounding spaces removed, lower case."""
    return F.lower(F.trim(service))


def incidents_service_variants(incidents: DataFrame) -> DataFrame:
    """Per folded service name: how many spellings it is written in and its rows.

    Reports stay on the exact text; this sizes the data-entry variants behind
    each service (``Infra``, ``infra``, `` Infra``) so they can be fixed at the
    source. Null stays null.
    """
    per_spelling = incidents.groupBy("service").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy(service_key(F.col("service")).alias("service_key")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows")
    )


PREVIEW_ORDER = ("arrived_at", "source_file", "id", "titre", "description", "service", "date")


def incidents_preview(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in arrival order, all columns, text uncut."""
    cols = ("id", "titre", "description", "service", "date", "source_file", "arrived_at")
    return incidents.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)


def incidents_arrival_lag(incidents: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per service: rows with a usable date, the largest lag in days between
    the incident day and the UTC arrival date, and rows later than the bound."""
    lag = F.datediff(utc_date(F.col("arrived_at")), incident_day(incidents))
    dated = incidents.select("service", lag.alias("lag")).where(F.col("lag").isNotNull())
    return dated.groupBy("service").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_rows"),
    )


def _as_report(by_service: DataFrame, top_years: DataFrame) -> DataFrame:
    services = by_service.select(
        F.lit("by_service").alias("report"), F.col("service").alias("key"), F.col("incident_count").alias("count")
    )
    years = top_years.select(
        F.lit("top_years").alias("report"), F.col("year").cast("string").alias("key"), F.col("incident_count").alias("count")
    )
    return services.unionByName(years)


def incident_report(spark: SparkSession, incidents: DataFrame, k: int = 2, view: str = "incidents") -> DataFrame:
    """Both incident reports as (report, key, count).

    ``by_service`` is answered in SQL over a named view, ``top_years`` in
    DataFrame form; the year key is decimal text (null for the null year).
    """
    return _as_report(incidents_by_service_sql(spark, incidents, view), incidents_top_years(incidents, k))


def run_incident_report(
    spark: SparkSession, csv_path: str, output_dir: str | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """The whole batch incident job over CSV files read with inferred types.

    ``service`` and ``date`` stay text whatever they look like, so ``007`` and ``7``
    are two services. When ``output_dir`` is given, each ordered report is written
    there as Parquet (``by_service``, ``by_service_sql``, ``top_years``), and the
    result is read from these files.
    """
    inferred = read_csv_inferred(spark, csv_path, sampling_ratio=sampling_ratio).schema
    as_text = [StructField(f.name, StringType()) if f.name in ("service", "date") else f for f in inferred]
    incidents = read_csv(spark, csv_path, StructType(as_text))
    if output_dir is not None:
        incidents_by_service(incidents).coalesce(1).write.mode("errorifexists").parquet(f"{output_dir}/by_service")
        incidents_by_service_sql(spark, incidents).coalesce(1).write.mode("errorifexists").parquet(
            f"{output_dir}/by_service_sql"
        )
        incidents_top_years(incidents).coalesce(1).write.mode("errorifexists").parquet(f"{output_dir}/top_years")
        return _as_report(spark.read.parquet(f"{output_dir}/by_service_sql"), spark.read.parquet(f"{output_dir}/top_years"))
    return incident_report(spark, incidents)


# Jobs over the stored table.


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_reports")


def incidents_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered service report, written out and returned as written."""
    out = write_ordered_report(incidents_by_service(_incidents(spark, tables_dir)), new_run_dir(spark, "incidents_by_service"))
    return spark.read.parquet(out)


def incidents_by_service_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_by_service_sql(spark, _incidents(spark, tables_dir))


def incidents_top_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_top_years(_incidents(spark, tables_dir))


def incidents_by_service_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_by_service_year(_incidents(spark, tables_dir))


def incidents_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_by_month(_incidents(spark, tables_dir))


def incidents_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed incident table, written out and returned as written."""
    return spark.read.parquet(write_typed_incidents(_incidents(spark, tables_dir), new_run_dir(spark, "incidents_typed")))


def incident_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_outages(_incidents(spark, tables_dir))


def incidents_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_distinct(_incidents(spark, tables_dir))


def incidents_reused_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_reused_ids(_incidents(spark, tables_dir))


def incidents_top_titles_per_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_top_titles_per_service(_incidents(spark, tables_dir))


def incidents_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_preview(_incidents(spark, tables_dir))


def incidents_service_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_service_variants(_incidents(spark, tables_dir))


def incidents_arrival_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_arrival_lag(_incidents(spark, tables_dir))
