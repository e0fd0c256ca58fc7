"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="opsledger-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("opsledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def tables_medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="opsledger-run-")


def make_lines(spark, values, source_file="exports/test.csv"):
    """Sales export lines as the stored table holds them."""
    rows = [(i + 1, source_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, value string")


def make_messages(spark, values, start_ts="2024-01-01 00:00:00"):
    """Topic records with one partition and rising offsets."""
    import datetime as dt

    base = dt.datetime.fromisoformat(start_ts).replace(tzinfo=dt.timezone.utc)
    rows = [(i, 0, i, base + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "msg_id bigint, kafka_partition int, kafka_offset bigint, ts timestamp, key string, value string"
    )


def explain_text(df) -> str:
    """The formatted physical plan of ``df``."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
