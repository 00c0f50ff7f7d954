"""Incremental reads of input files that a target table has not yet processed.

Progress is tracked by file rather than by timestamp, so late or out-of-order rows are never missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import epoch_micros, from_epoch_micros
from kerbside.sources.day_table import PartitionedTable
from kerbside.sources.filesystem import FileSystemClient, map_concurrently
from kerbside.sources.tables import TABLE_SCHEMAS, read_table


class FileBatch(NamedTuple):
    """Rows from new files, and the file identifiers that a commit records as processed."""

    rows: DataFrame
    files: list[str]


class TimeBatch(NamedTuple):
    """A time range within a file batch. Only the last range lists the files in ``covers``."""

    name: str
    holds: Column
    covers: Sequence[str]


def read_new_files(
    target: PartitionedTable, data_dir: str, table_name: str
) -> FileBatch:
    """Read the input files that ``target`` has not processed. A rewritten file counts as new."""
    spark = target.spark
    entries = map_concurrently(
        FileSystemClient(spark).describe,
        read_table(spark, data_dir, table_name).inputFiles(),
    )
    entries_by_id = {
        f"{entry.uri} {entry.size} {entry.modified}": entry for entry in entries
    }
    new_ids = sorted(target.lacks(list(entries_by_id)))
    reader = spark.read.schema(TABLE_SCHEMAS[table_name])
    return FileBatch(
        reader.parquet(*(entries_by_id[file_id].pattern for file_id in new_ids)),
        new_ids,
    )


def make_batch_name(files: Sequence[str]) -> str:
    """Return a deterministic batch name for ``files``, regardless of their order."""
    return f"files {hashlib.sha256(repr(sorted(files)).encode()).hexdigest()}"


def split_into_time_batches(
    df: DataFrame, time_col: str, num_batches: int, files: Sequence[str]
) -> Iterator[TimeBatch]:
    """Split ``df``, read from ``files``, into ``num_batches`` equal time ranges, earliest first."""
    min_time, max_time = df.agg(
        epoch_micros(F.min(time_col)), epoch_micros(F.max(time_col))
    ).first()
    start = (min_time or 0) - num_batches
    end = max_time or 0
    boundaries = [
        start + (end - start) * step // num_batches for step in range(num_batches + 1)
    ]
    for lower, upper in pairwise(boundaries):
        in_range = (F.col(time_col) > from_epoch_micros(lower)) & (
            F.col(time_col) <= from_epoch_micros(upper)
        )
        name = f"{lower} to {upper} of {make_batch_name(files)}"
        yield TimeBatch(name, in_range, files if upper == end else ())
