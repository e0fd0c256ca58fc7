"""Planning of hospital care: staff needed per specialty, and doctors who treat the same patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.sources.tables import read_table

FORECAST_START = dt.date(2024, 6, 3)
HISTORY_DAYS = 56
FORECAST_DAYS = 28


def _days(first: dt.date, n: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=n - 1)))).alias("date")


def consultations_forecast(consultations: DataFrame, medecins: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Expected and actual consultations of each specialty, for the four weeks from ``start``.

    The forecast is the specialty's daily mean over the eight weeks before, moved towards the mean
    of the same weekday as far as weekdays differ by more than chance: with ``f`` the variance
    between weekdays over the variance within them, by ``1 - 1/f``. Only consultations before
    ``start`` count, and specialties without any in these weeks have no rows.

    Consultations are counted per specialty and day first, so later steps see at most
    84 rows of a specialty.
    """
    first = start - dt.timedelta(days=HISTORY_DAYS)
    end = start + dt.timedelta(days=FORECAST_DAYS)
    doctors = medecins.select(F.col("id").alias("medecin_id"), "specialite")
    daily = (
        consultations.where(F.col("date").between(first, end - dt.timedelta(days=1)))
        .join(doctors, "medecin_id")
        .groupBy("specialite", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Days without consultations count as zero.
    known = daily.where(F.col("date") < start).select("specialite").distinct()
    empty_days = known.select("specialite", _days(first, HISTORY_DAYS + FORECAST_DAYS), F.lit(0).alias("n"), F.lit(True).alias("known"))
    counts = (
        daily.select("*", F.lit(False).alias("known"))
        .union(empty_days)
        .groupBy("specialite", "date")
        .agg(F.sum("n").alias("actual"), F.max("known").alias("known"))
        .where("known")
        .withColumn("past", F.when(F.col("date") < start, F.col("actual")))
        .withColumn("weekday", F.dayofweek("date"))
    )
    specialty = Window.partitionBy("specialite")
    means = counts.select(
        "*",
        F.avg("past").over(specialty).alias("mean"),
        F.avg("past").over(Window.partitionBy("specialite", "weekday")).alias("weekday_mean"),
    )
    past_only = F.col("past").isNotNull()
    within = F.sum(F.when(past_only, (F.col("past") - F.col("weekday_mean")) ** 2)).over(specialty) / (HISTORY_DAYS - 7)
    between = F.sum(F.when(past_only, (F.col("weekday_mean") - F.col("mean")) ** 2)).over(specialty) / 6
    weighted = means.select("*", F.when(between > within, 1 - within / between).otherwise(0.0).alias("weight"))
    forecast = F.col("mean") + F.col("weight") * (F.col("weekday_mean") - F.col("mean"))
    return weighted.where(F.col("date") >= start).select(
        "specialite", "date", F.greatest(forecast, F.lit(0.0)).alias("forecast"), "actual"
    )


# Doctors of one patient that are compared in one group.
DOCTOR_BLOCK = 200


def doctor_shared_patients(consultations: DataFrame, medecins: DataFrame, block: int = DOCTOR_BLOCK) -> DataFrame:
    """Pairs of doctors with the number of patients they share.

    ``overlap`` is this number over the patients of whichever doctor has fewer. Doctors are told
    apart by id; unlisted doctors and visits without a patient don't count.

    A patient's doctors are paired within groups of about two times ``block``: those of a patient with more are
    dealt to several blocks, and each pair of blocks is a group of its own. Pairs are counted
    before they are shuffled.
    """
    listed = medecins.select(F.col("id").alias("doctor"))
    seen = (
        consultations.where("patient_id is not null")
        .select("patient_id", F.col("medecin_id").alias("doctor"))
        .distinct()
        .join(listed, "doctor", "left_semi")
    )
    # Few patients have more doctors than a block holds, so this side is small.
    crowded = seen.groupBy("patient_id").agg(F.count(F.lit(1)).alias("doctors")).where(F.col("doctors") > block)
    blocks = F.coalesce(F.ceil(F.col("doctors") / block), F.lit(1)).cast("int")
    dealt = seen.join(crowded, "patient_id", "left").select("patient_id", "doctor", blocks.alias("blocks"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doctor"), F.col("blocks")).cast("int"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = dealt.groupBy(
        "patient_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).agg(F.sort_array(F.collect_list(F.struct("doctor", "own"))).alias("members"))
    firsts = groups.select("low", "high", "members", F.explode("members").alias("a"))
    pairs = firsts.select("low", "high", "a", F.explode("members").alias("b")).where(
        # Doctors of one block also meet in its groups with other blocks, where they don't count.
        "a.doctor < b.doctor and (low = high or a.own <> b.own)"
    )
    shared = pairs.groupBy(F.col("a.doctor").alias("doctor_a"), F.col("b.doctor").alias("doctor_b")).agg(
        F.count(F.lit(1)).alias("shared_patients")
    )
    patients = seen.groupBy("doctor").agg(F.count(F.lit(1)).alias("patients"))
    for side in ("a", "b"):
        own = patients.select(F.col("doctor").alias(f"doctor_{side}"), F.col("patients").alias(f"patients_{side}"))
        shared = shared.join(own, f"doctor_{side}")
    overlap = F.col("shared_patients") / F.least("patients_a", "patients_b")
    return shared.select("doctor_a", "doctor_b", "shared_patients", overlap.alias("overlap"))


# Jobs over stored tables.


def consultations_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consultations_forecast(read_table(spark, tables_dir, "consultations"), read_table(spark, tables_dir, "medecins"))


def doctor_shared_patients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doctor_shared_patients(read_table(spark, tables_dir, "consultations"), read_table(spark, tables_dir, "medecins"))
