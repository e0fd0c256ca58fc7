"""Session helpers: UTC handling and shared working folders.

Jobs that materialise intermediate data (stream checkpoints, staged files,
compacted tables) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must live on shared storage so that any
executor, and a restarted driver, can see it. When a session has none (a local
test session, for example) a folder under the SQL warehouse is used and
registered as the checkpoint folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC, as every job here expects."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder); when
    neither is set, falls back to ``<warehouse>/_checkpoints`` and registers it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = posixpath.join(warehouse, "_checkpoints")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "opsledger", job, uuid.uuid4().hex)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on whatever file system it names."""
    system, hadoop_path = _file_system(spark, path)
    system.mkdirs(hadoop_path)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path`` whose writing job has finished."""
    system, hadoop_path = _file_system(spark, path)
    if not system.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in system.listStatus(hadoop_path) if status.isDirectory()]
    return [name for name in names if system.exists(_file_system(spark, posixpath.join(path, name, "_SUCCESS"))[1])]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    system, hadoop_path = _file_system(spark, path)
    system.delete(hadoop_path, True)
