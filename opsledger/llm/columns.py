"""Column names of any kind."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """``name`` as Spark reads it back, whatever dots and quotes it holds."""
    return "`" + name.replace("`", "``") + "`"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with plain numbers as names, as functions over Arrow batches take no dots in those of their input."""
    return df.toDF(*map(str, range(len(df.columns))))
