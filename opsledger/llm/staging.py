"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opsledger.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read back.

    This cuts the lineage, fixes values that a second evaluation could deal out
    differently, and gives joins on the result a plain scan, whose large
    partitions adaptive execution can split. The shuffle files behind it are
    no longer needed once the table is written, so they are removed at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
