"""Parquet tables stored one folder (or file) per table below a root path."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``tables_dir``.

    Nothing is selected here: each job projects its own columns so Catalyst
    prunes the scan down to them and pushes its filters into the reader.
    """
    return spark.read.parquet(table_path(tables_dir, name))
