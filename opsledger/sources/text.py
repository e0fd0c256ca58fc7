"""Text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.session import new_run_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), splittable across tasks."""
    return spark.read.text(path)


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its file and 1-based line number.

    A line ends at a line feed, a carriage return or both in a row. Large files
    are read in pieces by many tasks: each line gets its place within its piece,
    and the numbers of lines in the pieces before are added. The lines are stored
    in between, so that both steps see the same pieces. Every task gets the list of
    pieces, about as long as the list of files to read, so that lines stay where
    they are: gathered by piece, they would fill a task's memory. ``line_id`` is a
    stable 64-bit hash of the file and line number. A byte order mark at the start
    of a file is not part of its first line.
    """
    folder = new_run_dir(spark, "numbered_lines")
    placed = read_lines(spark, path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    placed.write.parquet(folder)
    lines = spark.read.schema(placed.schema).parquet(folder)
    pieces = lines.groupBy("source_file", "piece").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    before = Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("source_file", "piece", "first_row", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    line_no = F.col("earlier") + F.col("row") - F.col("first_row") + 1
    numbered = lines.join(F.broadcast(pieces), ["source_file", "piece"]).select("source_file", line_no.alias("line_no"), "value")
    return numbered.select(F.xxhash64("source_file", "line_no").alias("line_id"), "source_file", "line_no", "value")
