"""Review of the fraud rule: what other limits would give, and which alerts strict decoding lost."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions.json_records import decode_loosely
from opsledger.operators import quarantine
from opsledger.plans.fraud import DEFAULT_RULES, Rule, any_rule, decode, decoded_transactions
from opsledger.session import new_run_dir
from opsledger.sources.tables import read_table

LIMITS = tuple(range(1_000, 51_000, 1_000))


def fraud_threshold_curve(messages: DataFrame, limits: Sequence[float] = LIMITS) -> DataFrame:
    """Alerts and users that each limit of the amount would give; redelivered copies count once.

    A user exceeds a limit if their largest amount does, so one pass over the records serves all
    limits: records and users are counted by how many limits they exceed, then summed from the
    highest limit down.
    """
    ordered = sorted({float(limit) for limit in limits})
    if not ordered or any(math.isnan(limit) for limit in ordered):
        raise ValueError("limits must be numbers, one at least")
    exceeded = F.size(F.filter(F.lit(ordered), lambda limit: limit < F.col("amount")))
    records = (
        decoded_transactions(messages)
        .select("msg_id", "user_id", "amount")
        .where((F.col("amount") > ordered[0]) & ~F.isnan("amount"))
        .distinct()
        .select("user_id", exceeded.alias("place"))
    )
    none = F.lit(0).cast("bigint")
    alerts = records.groupBy("place").agg(F.count(F.lit(1)).alias("alerts")).withColumn("users", none)
    highest = records.where("user_id is not null").groupBy("user_id").agg(F.max("place").alias("place"))
    users = highest.groupBy("place").agg(F.count(F.lit(1)).alias("users")).select("place", none.alias("alerts"), "users")
    thresholds = messages.sparkSession.createDataFrame(list(enumerate(ordered, 1)), "place int, threshold double")
    counts = alerts.union(users).groupBy("place").agg(F.sum("alerts").alias("alerts"), F.sum("users").alias("users"))
    # One row per limit, however many records there are.
    down = Window.orderBy(F.col("place").desc())
    return thresholds.join(counts, "place", "left").select(
        "threshold",
        F.sum(F.coalesce("alerts", none)).over(down).alias("alerts"),
        F.sum(F.coalesce("users", none)).over(down).alias("users"),
    )


def replay_rejects(messages: DataFrame, output_dir: str, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Alerts among the records that strict decoding rejects, read again by looser rules.

    Writes all rejected records to ``output_dir``, once each and parted by ``outcome``: those that are
    ``readable`` now and those that stay ``unreadable``, with the reason of their rejection.
    """
    rejects = quarantine.rejected(decode(messages), ["msg_id", "value", "reason"]).distinct()
    outcome = F.when(F.col("amount").isNotNull(), "readable").otherwise("unreadable")
    replayed = decode_loosely(rejects).withColumn("outcome", outcome)
    replayed.write.mode("errorifexists").partitionBy("outcome").parquet(output_dir)
    found = messages.sparkSession.read.schema(replayed.schema).parquet(output_dir).where("outcome = 'readable'")
    return found.where(any_rule(found, rules)).select("msg_id", "user_id", "amount", "timestamp")


# Jobs over the stored topic table.


def fraud_threshold_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_threshold_curve(read_table(spark, tables_dir, "transaction_messages"))


def fraud_rejects_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_rejects(read_table(spark, tables_dir, "transaction_messages"), new_run_dir(spark, "fraud_rejects_replay"))
