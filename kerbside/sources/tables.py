"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import schemas

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "accidents": schemas.ACCIDENTS_SCHEMA,
    "accident_updates": schemas.ACCIDENT_UPDATES_SCHEMA,
    "source_files": schemas.SOURCE_FILES_SCHEMA,
    "trip_lines": schemas.LINES_SCHEMA,
    "accident_lines": schemas.LINES_SCHEMA,
}

# The default maxFileAge ignores files over a week older than the newest, which can drop late files.
UNLIMITED_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidents")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table as a stream that picks up new files regardless of their age."""
    # The file source requires a directory or a glob. The braces turn a single file into a glob.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
