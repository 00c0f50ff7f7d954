"""Incremental CSV ingestion that loads each file name exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.functions.geo import Position, has_finite_coordinates
from kerbside.operators.joins import union_all
from kerbside.operators.temporal import add_day_key
from kerbside.plans.ingest import name_accident_columns
from kerbside.plans.records import PICKUP, ACCIDENT_SITE
from kerbside.sources.arrivals import make_batch_name
from kerbside.sources.csv_files import (
    read_accepted_layouts,
    list_csv_files,
    scan_csv,
    stream_csv_paths,
)
from kerbside.sources.day_table import DayTable, PartitionedTable
from kerbside.sources.schemas import ACCIDENT_FILE_SCHEMA, TRIP_FILE_SCHEMA
from kerbside.streaming.batches import start_foreach_batch
from kerbside.workspace import create_local_dataframe

FILES_PER_BATCH = 256

_SUMMARY_SCHEMA = (
    "file_name string, feed string, rows_landed long, located_rows long,"
    " first_time timestamp_ntz, last_time timestamp_ntz"
)


@dataclass(frozen=True)
class Feed:
    """A CSV feed: its input schema, pre-write transform, and output time and position columns."""

    name: str
    schema: StructType
    time: str
    position: Position
    reshape: Callable[[DataFrame], DataFrame] = lambda df: df

    def table(self, spark: SparkSession, store_dir: str) -> DayTable:
        return DayTable(spark, f"{store_dir}/{self.name}/rows", "day")

    def land(self, spark: SparkSession, input_dir: str, store_dir: str) -> None:
        """Append the typed rows of each new CSV file in ``input_dir`` to the feed's table."""

        def transform(df: DataFrame) -> DataFrame:
            return add_day_key(self.reshape(df.drop("line")), self.time, "day")

        ingest_folder(self.table(spark, store_dir), input_dir, self.schema, transform)


TRIP_FEED = Feed("trips", TRIP_FILE_SCHEMA, "pickup_datetime", PICKUP)
ACCIDENT_FEED = Feed(
    "accidents",
    ACCIDENT_FILE_SCHEMA,
    "accident_timestamp",
    ACCIDENT_SITE,
    name_accident_columns,
)


def ingest_folder(
    table: PartitionedTable,
    input_dir: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append the rows of each CSV file in ``input_dir`` whose name ``table`` has not recorded.

    ``transform`` receives each batch's typed rows, with line numbers in ``line``. File names are
    committed with their rows, so a failure neither loses nor duplicates data. Rejected files are
    reported but not recorded, so they are ingested once fixed.
    """
    all_files = list_csv_files(table.spark, input_dir)
    new_names = table.lacks([file.name for file in all_files])
    new_files = list(
        read_accepted_layouts(
            table.spark, [f for f in all_files if f.name in new_names], schema
        )
    )
    for start in range(0, len(new_files), FILES_PER_BATCH):
        batch_files = new_files[start : start + FILES_PER_BATCH]
        batch_df = scan_csv(table.spark, batch_files, schema, "line")
        names = [file.name for file in batch_files]
        table.commit(make_batch_name(names), transform(batch_df), covers=names)


def ingest_new_files(
    spark: SparkSession, trip_dir: str, accident_dir: str, store_dir: str
) -> None:
    """Ingest new files from the trip and accident directories."""
    TRIP_FEED.land(spark, trip_dir, store_dir)
    ACCIDENT_FEED.land(spark, accident_dir, store_dir)


def start_ingestion(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    store_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest pending files in ``input_dir``, then start a stream that ingests new arrivals."""
    feed.land(spark, input_dir, store_dir)
    return start_foreach_batch(
        stream_csv_paths(spark, input_dir),
        f"{store_dir}/{feed.name}",
        lambda batch_name, batch_df: feed.land(spark, input_dir, store_dir),
        trigger_interval,
    )


def summarize_ingested_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each ingested file's row count, count of rows with coordinates, and time range."""
    summaries = [create_local_dataframe(spark, [], _SUMMARY_SCHEMA)]
    for feed in (TRIP_FEED, ACCIDENT_FEED):
        table = feed.table(spark, store_dir)
        if table.last_batch():
            counts = F.count("*"), F.count_if(has_finite_coordinates(feed.position))
            by_file = table.read().groupBy("file_name", F.lit(feed.name))
            summaries.append(by_file.agg(*counts, F.min(feed.time), F.max(feed.time)))
    return union_all(summaries)
