"""Relational tables read over JDBC in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _properties(user: str | None, password: str | None, driver: str | None, fetch_size: int) -> dict[str, str]:
    props = {"fetchsize": str(fetch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Smallest and largest key, computed by the database itself (one row)."""
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return row["lo"] if row else None, row["hi"] if row else None


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` with one query per key range of ``partition_column``.

    Credentials come from the caller. The key range is split into
    ``num_partitions`` strides; rows outside the probed bounds still land in
    the first or last stride, so nothing is dropped. Without a partition
    column the table is read by a single query.
    """
    props = _properties(user, password, driver, fetch_size)
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
