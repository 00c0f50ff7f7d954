"""Resume a pipeline from its completed stages without overwriting or deleting any output."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.filesystem import FileSystemClient
from kerbside.workspace import write_table

log = logging.getLogger(__name__)


def bind_folder_to_source(folder: str, source: DataFrame) -> None:
    """Record a fingerprint of the ``source`` files in ``folder``; raise if it conflicts."""
    metadata = source.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    file_hashes = source.select(file_hash.alias("version")).distinct()
    fingerprint = str(file_hashes.agg(F.bit_xor("version")).first()[0])

    fs = FileSystemClient(source.sparkSession)
    fingerprint_path = f"{folder}/_source"
    if not fs.exists(fingerprint_path):
        fs.publish(fingerprint_path, fingerprint)
    elif fs.first_line(fingerprint_path) != fingerprint:
        raise ValueError(
            f"{folder} holds the results of other input files; choose a new folder"
        )


def read_or_compute_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path`` if a write completed; otherwise compute and write it.

    Partial output is left in place, and later attempts write to ``<path>-2`` and so on.
    """
    fs = FileSystemClient(spark)
    attempt_path = path
    attempt = 1
    while fs.exists(attempt_path):
        if fs.exists(f"{attempt_path}/_SUCCESS"):
            log.info("Taking up the finished table %s", attempt_path)
            return spark.read.parquet(attempt_path)
        attempt += 1
        attempt_path = f"{path}-{attempt}"
    log.info("Writing %s", attempt_path)
    return write_table(compute(), attempt_path)
