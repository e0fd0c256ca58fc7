"""Files that tasks write by themselves, for formats that Spark has no writer for.

Each task writes under a name of its own and reports it only when the file is
complete. The table of reported names decides which files count, so what a lost
or repeated task leaves behind is never read.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (local or shared disk, HDFS, S3, GCS) and the path in it; it is created."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def new_file(path: str, ending: str) -> str:
    return posixpath.join(path, f"{uuid.uuid4().hex}{ending}")


def one_task_each(files: DataFrame) -> DataFrame:
    """The reported files dealt out so that each is read by a task of its own."""
    return files.repartition(max(1, files.count()))
