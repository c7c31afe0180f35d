"""Writers for job outputs: headed CSV exports, Parquet tables and small JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Timestamps are written with microseconds and an offset so a CSV export reads
# back to the same instants.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quoted text may hold line breaks, so one task reads a file from its start to its end;
# large tables come in many files.
CSV_OPTIONS = {
    "multiLine": "true",
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new headed CSV folder."""
    df.write.options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def write_json_document(spark: SparkSession, text: str, path: str) -> None:
    """Store one JSON document (fitted statistics, centres) as a one-line text file."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def read_json_document(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()["value"]
