"""Erasure of everything held about given users."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.json_records import decode_transactions
from opsledger.session import new_run_dir
from opsledger.sources.tables import read_table, table_path

USERS = ("usr_5d1c0a77",)


def _pieces(text: Column, length: int) -> Column:
    """All pieces of ``text`` with ``length`` characters; none if it is null or shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    pieces = F.transform(starts, lambda start: F.substr(text, start, F.lit(length)))
    return F.when(F.length(text) >= length, pieces).otherwise(F.array().cast("array<string>"))


def _mentions(messages: DataFrame, users: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """The ``msg_id`` of each record that belongs to one of ``users``.

    Accepted records belong to their key and their decoded user. A rejected one has no user that could be
    trusted, so it belongs to every id that its text contains. Its pieces of an id's
    length are looked up like keys, which takes no longer for many users than for one.
    """
    decoded = decode_transactions(messages.select("msg_id", "key", "value"))
    pieces = [_pieces(F.col("value"), n) for n in lengths]
    ids = F.when(F.col("reason").isNull(), F.array("key", "user_id")).otherwise(F.concat(F.array("key"), *pieces))
    return decoded.select("msg_id", F.explode(ids).alias("user")).join(users, "user", "left_semi").select("msg_id").distinct()


def erase_users(messages: DataFrame, points: DataFrame, users: Sequence[str], output_dir: str) -> DataFrame:
    """Erase the transaction records and stored points of ``users``; return what was erased.

    Writes ``transaction_messages`` and ``alert_points`` without the erased rows to
    ``output_dir``, all other rows unchanged, and the list of erased records as ``erased``. Ids are compared by
    exact text. The given tables stay as they are, so replace them once the job has ended.
    """
    spark = messages.sparkSession
    ids = sorted(set(users))
    if not all(ids):
        raise ValueError("an empty user id would match every rejected record")
    wanted = spark.createDataFrame([(user,) for user in ids], "user string")
    lengths = sorted({len(user) for user in ids})

    copies = F.count(F.lit(1)).alias("copies")
    records = messages.join(_mentions(messages, wanted, lengths), "msg_id", "left_semi").groupBy("msg_id").agg(copies)
    stored = points.join(wanted, points["user_id"] == wanted["user"], "left_semi").groupBy("seq").agg(copies)
    listed = records.select(F.lit("transaction_messages").alias("source"), F.col("msg_id").alias("record_id"), "copies").union(
        stored.select(F.lit("alert_points"), "seq", "copies")
    )
    erased_dir = posixpath.join(output_dir, "erased")
    listed.write.mode("errorifexists").parquet(erased_dir)
    erased = spark.read.schema(listed.schema).parquet(erased_dir)
    for name, table, key in (("transaction_messages", messages, "msg_id"), ("alert_points", points, "seq")):
        gone = erased.where(F.col("source") == name).select(F.col("record_id").alias(key))
        table.join(gone, key, "left_anti").select(*table.columns).write.mode("errorifexists").parquet(table_path(output_dir, name))
    return erased


def user_data_erasure_job(spark: SparkSession, tables_dir: str, users: Sequence[str] = USERS) -> DataFrame:
    """Write the stored tables without ``users`` to a new folder and return what was erased."""
    return erase_users(
        read_table(spark, tables_dir, "transaction_messages"),
        read_table(spark, tables_dir, "alert_points"),
        users,
        new_run_dir(spark, "user_data_erasure"),
    )
