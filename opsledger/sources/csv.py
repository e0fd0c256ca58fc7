"""CSV files: typed reads with an inferred or a fixed schema, batch and stream.

Incident files follow one dialect: a header line, fields quoted with ``"`` and
quotes doubled inside them, text that may span lines, ``\\N`` for null so an
empty field (``""``) stays an empty string, and white space kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

INCIDENT_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

INCIDENT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("titre", StringType()),
        StructField("description", StringType()),
        StructField("service", StringType()),
        StructField("date", StringType()),
        StructField("source_file", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)


def read_csv_inferred(
    spark: SparkSession, path: str, options: dict[str, str] | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """Read CSV with a header and column types inferred from the data.

    Inference costs an extra pass over the files; ``sampling_ratio`` below 1
    infers from that fraction of the rows instead (a rare value outside the
    sample then reads as null under the inferred type). Prefer a fixed schema
    for large inputs (``read_csv``).
    """
    opts = dict(INCIDENT_CSV_OPTIONS if options is None else options)
    opts["inferSchema"] = "true"
    opts["samplingRatio"] = str(sampling_ratio)
    return spark.read.options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV with a fixed schema (no inference pass)."""
    opts = INCIDENT_CSV_OPTIONS if options is None else options
    return spark.read.options(**opts).schema(schema).csv(path)


def read_csv_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream CSV files as they arrive under ``path`` (a folder or glob).

    Files are taken oldest first; each micro-batch takes at most
    ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.options(**(INCIDENT_CSV_OPTIONS if options is None else options)).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)
