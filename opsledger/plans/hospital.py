"""Hospital visits: consultations, doctors (``medecins``) and patients.

Doctor reports join consultations to doctors on ``medecin_id = id``; rows with
a null or unlisted doctor drop out of them, and doctors are grouped by name
exactly as written, so namesakes merge. Validation reports look at what the
join loses: orphaned doctor ids and double entries.

The doctors table is small next to the visits; the planner broadcasts it when
its size is known (file statistics, or the runtime size of a JDBC read under
adaptive execution) and falls back to a shuffle join otherwise, where adaptive
skew handling splits a doctor holding an outsized share of visits.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.operators.ranking import top_k_per_group
from opsledger.session import new_run_dir
from opsledger.sources.jdbc import read_jdbc_table
from opsledger.sources.tables import read_table

TABLES = ("consultations", "medecins", "patients")
TABLE_KEYS = {"consultations": "consultation_id", "medecins": "id", "patients": "id"}


def load_hospital_tables(
    spark: SparkSession,
    url: str,
    *,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Load the three hospital tables from a database and register them as views.

    Each table is read in ``num_partitions`` parallel key ranges with the
    caller's credentials. Returns the consultations table.
    """
    frames = {}
    for name in TABLES:
        frames[name] = read_jdbc_table(
            spark,
            url,
            name,
            user=user,
            password=password,
            driver=driver,
            partition_column=TABLE_KEYS[name],
            num_partitions=num_partitions,
        )
        frames[name].createOrReplaceTempView(name)
    return frames["consultations"]


def register_tables(
    spark: SparkSession, consultations: DataFrame, medecins: DataFrame, patients: DataFrame | None = None
) -> None:
    """Register the hospital tables as the views the SQL reports read."""
    consultations.createOrReplaceTempView("consultations")
    medecins.createOrReplaceTempView("medecins")
    if patients is not None:
        patients.createOrReplaceTempView("patients")


def _with_doctor(consultations: DataFrame, medecins: DataFrame) -> DataFrame:
    doctors = medecins.select(F.col("id").alias("_doctor_id"), "name", "specialite")
    return consultations.join(doctors, consultations["medecin_id"] == doctors["_doctor_id"], "inner")


def consultations_per_day(consultations: DataFrame) -> DataFrame:
    """Consultation rows per date (every row counts), ordered by date."""
    return (
        consultations.groupBy("date")
        .agg(F.count(F.lit(1)).alias("nombre_consultations"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def consultations_per_doctor(consultations: DataFrame, medecins: DataFrame) -> DataFrame:
    """Joined consultation rows per doctor name, ordered by name."""
    return (
        _with_doctor(consultations, medecins)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("nombre_consultations"))
        .orderBy(F.col("name").asc_nulls_first())
    )


def patients_per_doctor(consultations: DataFrame, medecins: DataFrame) -> DataFrame:
    """Distinct non-null patients per doctor name, ordered by name."""
    return (
        _with_doctor(consultations, medecins)
        .groupBy("name")
        .agg(F.count_distinct("patient_id").alias("nombre_patients"))
        .orderBy(F.col("name").asc_nulls_first())
    )


def patients_per_doctor_approx(consultations: DataFrame, medecins: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct patients per doctor name (HyperLogLog++ sketches,
    merged map-side; memory per group is fixed whatever the history size)."""
    return (
        _with_doctor(consultations, medecins)
        .groupBy("name")
        .agg(F.approx_count_distinct("patient_id", rsd).alias("nombre_patients"))
        .orderBy(F.col("name").asc_nulls_first())
    )


def consultations_per_doctor_id(consultations: DataFrame, medecins: DataFrame) -> DataFrame:
    """Every listed doctor with its consultation count, 0 when idle.

    Visits are counted per doctor id first (partial aggregation absorbs a hot
    doctor), then attached to the doctors table.
    """
    counts = (
        consultations.where(F.col("medecin_id").isNotNull())
        .groupBy("medecin_id")
        .agg(F.count(F.lit(1)).alias("consultations"))
    )
    joined = medecins.join(counts, medecins["id"] == counts["medecin_id"], "left")
    return joined.select("id", "name", "specialite", F.coalesce("consultations", F.lit(0)).alias("consultations"))


def consultations_unknown_doctor(consultations: DataFrame, medecins: DataFrame) -> DataFrame:
    """Orphaned doctor ids (null or unlisted) with their row count and date span."""
    per_doctor = consultations.groupBy("medecin_id").agg(
        F.count(F.lit(1)).alias("consultations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = medecins.select(F.col("id"))
    return per_doctor.join(listed, per_doctor["medecin_id"] == listed["id"], "left_anti")


def consultations_double_entries(consultations: DataFrame) -> DataFrame:
    """Visits entered more than once: same date, doctor and patient (nulls equal)."""
    return (
        consultations.groupBy("date", "medecin_id", "patient_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("consultation_id").alias("first_id"))
        .where(F.col("entries") > 1)
    )


def consultations_per_doctor_month(consultations: DataFrame) -> DataFrame:
    """Rows and distinct patients per doctor id and month (unlisted ids kept)."""
    return (
        consultations.where(F.col("medecin_id").isNotNull())
        .groupBy("medecin_id", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("consultations"), F.count_distinct("patient_id").alias("patients"))
    )


def doctor_daily_top(consultations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest doctor ids of each day; ties by doctor id."""
    daily = (
        consultations.where(F.col("medecin_id").isNotNull())
        .groupBy("date", "medecin_id")
        .agg(F.count(F.lit(1)).alias("consultations"))
    )
    ranked = top_k_per_group(daily, ["date"], [F.col("consultations").desc(), F.col("medecin_id").asc()], k)
    return ranked.select("date", "rank", "medecin_id", "consultations")


def consultations_per_specialty(consultations: DataFrame, medecins: DataFrame) -> DataFrame:
    """Joined rows and distinct patients per specialty."""
    return (
        _with_doctor(consultations, medecins)
        .groupBy("specialite")
        .agg(F.count(F.lit(1)).alias("consultations"), F.count_distinct("patient_id").alias("patients"))
    )


def patient_visit_counts(consultations: DataFrame) -> DataFrame:
    """Per patient: visits, distinct doctors, first and last visit."""
    return (
        consultations.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("medecin_id").alias("doctors"),
            F.min("date").alias("first_visit"),
            F.max("date").alias("last_visit"),
        )
    )


# The hospital reports in SQL over the registered views. Per-doctor counts and
# distinct patients come from one join and one aggregate; ordering is applied
# once, to the combined result.
PER_DAY_SQL = """
SELECT date, COUNT(*) AS nombre_consultations
FROM consultations
GROUP BY date
"""

PER_DOCTOR_SQL = """
SELECT m.name, COUNT(*) AS nombre_consultations, COUNT(DISTINCT c.patient_id) AS nombre_patients
FROM consultations c JOIN medecins m ON c.medecin_id = m.id
GROUP BY m.name
"""


def hospital_report(spark: SparkSession) -> DataFrame:
    """The three reports over the ``consultations`` and ``medecins`` views as
    one table of (report, key, value), each report ordered by its key."""
    per_day = spark.sql(PER_DAY_SQL).select(
        F.lit("per_day").alias("report"),
        F.date_format("date", "yyyy-MM-dd").alias("key"),
        F.col("nombre_consultations").alias("value"),
    )
    doctors = spark.sql(PER_DOCTOR_SQL).select(
        F.col("name").alias("key"),
        F.explode(
            F.array(
                F.struct(F.lit("per_doctor").alias("report"), F.col("nombre_consultations").alias("value")),
                F.struct(F.lit("patients_per_doctor").alias("report"), F.col("nombre_patients").alias("value")),
            )
        ).alias("r"),
    )
    per_doctor = doctors.select("r.report", "key", "r.value")
    return per_day.unionByName(per_doctor).orderBy("report", F.col("key").asc_nulls_first())


def run_hospital_from_database(
    spark: SparkSession, url: str, *, user: str | None = None, password: str | None = None, driver: str | None = None
) -> DataFrame:
    """The whole hospital job: load the tables from the database, then report."""
    load_hospital_tables(spark, url, user=user, password=password, driver=driver)
    return hospital_report(spark)


def patient_return_rate(consultations: DataFrame, medecins: DataFrame, days: int = 30) -> DataFrame:
    """Per specialty, how many visits the same patient follows with another one within ``days`` days.

    A visit is one patient in one specialty on one date. It is compared with the patient's
    next visit alone, as later ones can't be nearer.
    """
    joined = _with_doctor(consultations, medecins).where("patient_id is not null")
    visits = joined.select("specialite", "patient_id", "date").distinct()
    next_date = F.lead("date").over(Window.partitionBy("patient_id", "specialite").orderBy("date"))
    returned = F.when(F.date_diff(next_date, "date") <= days, 1)
    counts = visits.withColumn("returned", returned).groupBy("specialite").agg(
        F.count(F.lit(1)).alias("visits"), F.count("returned").alias("returns")
    )
    return counts.withColumn("return_rate", F.col("returns") / F.col("visits"))


def keyed_codes(secret: bytes) -> Callable[[Column], Column]:
    """A column function that gives each id a code which can't be worked out without ``secret``.

    The secret travels inside the function that tasks run. As a literal it would
    show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), "sha256").hexdigest())

    return code


def research_extract(
    consultations: DataFrame, medecins: DataFrame, patients: DataFrame, secret: bytes, k: int = 5
) -> DataFrame:
    """Visits without names or ids, of patients who share their age and city with ``k`` or more.

    A group is a decade of birth and a city as written, nulls equal. Only listed patients with a
    visit count, and all visits of smaller groups are left out. ``patient_code`` is the same in all
    rows of a patient; without the ``secret`` nobody can tell whose it is.
    """
    if not secret:
        raise ValueError("codes need a secret")
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade")
    seen = patients.select(F.col("id").alias("patient_id"), decade, "city").join(
        consultations.select("patient_id").distinct(), "patient_id", "left_semi"
    )
    large = seen.groupBy("birth_decade", "city").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    large = large.select(F.col("birth_decade").alias("decade"), F.col("city").alias("town"))
    same = F.col("birth_decade").eqNullSafe(F.col("decade")) & F.col("city").eqNullSafe(F.col("town"))
    released = seen.join(large, same, "left_semi").withColumn("patient_code", keyed_codes(secret)(F.col("patient_id")))
    doctors = medecins.select(F.col("id").alias("medecin_id"), "specialite")
    return consultations.join(released, "patient_id").join(doctors, "medecin_id", "left").select(
        "patient_code", F.trunc("date", "month").alias("month"), "specialite", "birth_decade", "city"
    )


# Jobs over stored tables.


def _consultations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consultations")


def _medecins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "medecins")


def consultations_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_per_day(_consultations(spark, tables_dir))


def consultations_per_doctor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_per_doctor(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def patients_per_doctor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients_per_doctor(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def patients_per_doctor_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients_per_doctor_approx(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def consultations_per_doctor_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_per_doctor_id(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def consultations_unknown_doctor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_unknown_doctor(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def consultations_double_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_double_entries(_consultations(spark, tables_dir))


def consultations_per_doctor_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_per_doctor_month(_consultations(spark, tables_dir))


def doctor_daily_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doctor_daily_top(_consultations(spark, tables_dir))


def consultations_per_specialty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_per_specialty(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def patient_return_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_return_rate(_consultations(spark, tables_dir), _medecins(spark, tables_dir))


def hospital_research_extract_job(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the research extract as a table and return it as written.

    Without a ``secret`` a new one is drawn and forgotten, so the codes of two extracts can't be linked.
    """
    patients = read_table(spark, tables_dir, "patients")
    extract = research_extract(
        _consultations(spark, tables_dir), _medecins(spark, tables_dir), patients, secret or secrets.token_bytes(32)
    )
    out = new_run_dir(spark, "hospital_research_extract")
    extract.write.mode("errorifexists").parquet(out)
    return spark.read.schema(extract.schema).parquet(out)


def patient_visit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_visit_counts(_consultations(spark, tables_dir))


def hospital_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hospital reports with the stored tables registered as the views."""
    patients = read_table(spark, tables_dir, "patients")
    register_tables(spark, _consultations(spark, tables_dir), _medecins(spark, tables_dir), patients)
    return hospital_report(spark)
