"""Upsert corrections, late-arriving reports and withdrawals into stored tables.

An accident's current version is the update with the latest ``updated_at``, with ties broken by the
highest ``update_id``, or the original report if it has no updates. Withdrawals are kept as
tombstones, so an older update that arrives out of order cannot restore the accident.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import epoch_days, is_on_days
from kerbside.operators.joins import sized_lookup_join
from kerbside.operators.ranking import top_k_per_group
from kerbside.plans.enrichment import list_neighbours
from kerbside.plans.records import accident_day
from kerbside.sources.arrivals import (
    make_batch_name,
    read_new_files,
    split_into_time_batches,
)
from kerbside.sources.day_table import (
    Day,
    DayTable,
    PartitionedTable,
    collect_distinct_days,
)
from kerbside.sources.filesystem import FileSystemClient
from kerbside.sources.schemas import REPORT_COLUMNS
from kerbside.sources.tables import read_accidents, read_trips
from kerbside.workspace import checkpoint, new_work_dir

INITIAL_BATCH_NAME = "first load"

# Part of the storage layout: a store must be opened with the bucket count it was created with.
INDEX_BUCKETS = 32


class AccidentStore:
    """The current version of every accident, partitioned by accident day.

    An index, bucketed by id, records every day that each accident has been assigned to, so a merge
    reads only those partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DayTable(spark, path, "accident_day")
        bucket = F.pmod(F.xxhash64("accident_id"), F.lit(INDEX_BUCKETS))
        self._index = PartitionedTable(spark, f"{path}/index", bucket)

    def load(self, accidents: DataFrame) -> None:
        """Commit the initial load of accident reports, unless it is already committed."""
        versions = _to_initial_versions(accidents)
        self._index.commit(
            INITIAL_BATCH_NAME, versions.select("accident_id", "accident_day")
        )
        self.table.commit(INITIAL_BATCH_NAME, versions)

    def merge(
        self, batch_name: str, updates: DataFrame, covers: Sequence[str] = ()
    ) -> None:
        """Upsert a batch idempotently, rewriting the partitions where a current version changes."""
        if self.table.has(batch_name):
            return
        changes = checkpoint(_get_latest_versions(_to_versions(updates)))
        change_count = changes.count()

        def filter_by_id(
            df: DataFrame, lookup: DataFrame, how: str = "left_semi"
        ) -> DataFrame:
            return sized_lookup_join(
                df, lookup.select("accident_id"), change_count, ["accident_id"], how
            )

        self._index.commit(batch_name, changes.select("accident_id", "accident_day"))
        index_rows = filter_by_id(
            self._index.read(self._index.changed_by(batch_name)), changes
        )
        existing = checkpoint(
            filter_by_id(
                self.table.read(collect_distinct_days(index_rows, "accident_day")),
                changes,
            )
        )
        latest = _get_latest_versions(existing.unionByName(changes)).filter(
            F.isnotnull("last_update_id")
        )
        upserts = checkpoint(
            latest.join(existing, ["accident_id", "last_update_id"], "left_anti")
        )
        changed_days = collect_distinct_days(
            filter_by_id(existing, upserts).unionByName(upserts), "accident_day"
        )
        unchanged = filter_by_id(self.table.read(changed_days), upserts, "left_anti")
        self.table.commit(
            batch_name,
            unchanged.unionByName(upserts),
            replace=changed_days,
            covers=covers,
        )

    def current(self, days: set[Day] | None = None) -> DataFrame:
        """Return the accidents that are not withdrawn, optionally restricted to ``days``."""
        return self.table.read(days).filter(~F.col("withdrawn"))


class NeighbourStore:
    """Each trip's nearest accidents, partitioned by pickup day.

    ``previous_accident_id`` is the accident at that rank in the initial load, regardless of how the
    updates were batched. It is looked up in a write-once Parquet snapshot under ``first_load``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DayTable(spark, path, "pickup_day")

    def catch_up(self, trips: DataFrame, accident_store: AccidentStore) -> None:
        """Idempotently recompute the partitions changed by the latest accident batch."""
        batch_name = accident_store.table.last_batch()
        join_keys = ["trip_id", "distance_rank"]
        if self.table.has(batch_name):
            return
        if batch_name == INITIAL_BATCH_NAME:
            neighbours = list_neighbours(trips, accident_store.current())
            initial_rows = neighbours.withColumn(
                "previous_accident_id", F.col("accident_id")
            )
            self.table.commit(batch_name, initial_rows, clustered=True)
            return
        changed_days = accident_store.table.changed_by(batch_name) - {None}
        affected_trips = trips.filter(is_on_days("pickup_datetime", changed_days))
        neighbours = list_neighbours(
            affected_trips, accident_store.current(changed_days)
        )
        snapshot = (
            self._first_load(join_keys)
            .filter(F.col("day").isin(*changed_days))
            .drop("day")
        )
        self.table.commit(
            batch_name,
            neighbours.join(snapshot, join_keys, "left"),
            replace=changed_days,
        )

    def _first_load(self, join_keys: Sequence[str]) -> DataFrame:
        """Return the initial load snapshot, partitioned by ``day`` and saved before any update."""
        spark = self.table.spark
        snapshot_dir = f"{self.table.folder}/first_load"
        fs = FileSystemClient(spark)
        marker_path = f"{snapshot_dir}/_finished"
        columns = (
            *join_keys,
            "previous_accident_id",
            epoch_days("pickup_day").alias("day"),
        )
        if not fs.exists(marker_path):
            # A partial write never publishes the marker, and a retry writes to a new directory.
            attempt_id = uuid.uuid4().hex
            snapshot = self.table.added_by(INITIAL_BATCH_NAME).select(*columns)
            snapshot.write.parquet(f"{snapshot_dir}/{attempt_id}", partitionBy="day")
            fs.publish(marker_path, attempt_id)
        schema = self.table.read(()).select(*columns).schema
        return spark.read.schema(schema).parquet(
            f"{snapshot_dir}/{fs.first_line(marker_path)}"
        )


def upsert_accident_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the accidents in ``<output_dir>/accidents`` and merge new update files in batches."""
    output_dir = output_dir or new_work_dir(spark, "upsert")
    store = AccidentStore(spark, f"{output_dir}/accidents")
    store.load(read_accidents(spark, data_dir))
    updates, new_files = read_new_files(store.table, data_dir, "accident_updates")
    if new_files:
        for batch_name, predicate, covers in split_into_time_batches(
            updates, "updated_at", batches, new_files
        ):
            store.merge(batch_name, updates.filter(predicate), covers)
    return store.current().select("accident_id", *REPORT_COLUMNS, "last_update_id")


def refresh_nearest_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all neighbours in ``<output_dir>/neighbours``, then refresh the changed partitions."""
    output_dir = output_dir or new_work_dir(spark, "refresh")
    trips = read_trips(spark, data_dir)
    accident_store = AccidentStore(spark, f"{output_dir}/accidents")
    neighbour_store = NeighbourStore(spark, f"{output_dir}/neighbours")
    accident_store.load(read_accidents(spark, data_dir))
    neighbour_store.catch_up(trips, accident_store)
    updates, new_files = read_new_files(
        accident_store.table, data_dir, "accident_updates"
    )
    if new_files:
        accident_store.merge(make_batch_name(new_files), updates, covers=new_files)
        neighbour_store.catch_up(trips, accident_store)
    return neighbour_store.table.read().drop("pickup_day")


def apply_updates(accidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current version of every accident that is not withdrawn, without using a store."""
    versions = _to_initial_versions(accidents).unionByName(_to_versions(updates))
    return _get_latest_versions(versions).filter(~F.col("withdrawn"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [F.desc_nulls_last("updated_at"), F.desc("last_update_id")]
    return top_k_per_group(versions, ["accident_id"], newest_first, 1).drop("rank")


def _to_initial_versions(accidents: DataFrame) -> DataFrame:
    update_defaults = {
        "update_id": F.lit(None).cast("long"),
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "withdrawn": F.lit(False),
    }
    return _to_versions(accidents.withColumns(update_defaults))


def _to_versions(updates: DataFrame) -> DataFrame:
    return updates.select(
        "accident_id",
        *REPORT_COLUMNS,
        F.col("update_id").alias("last_update_id"),
        "updated_at",
        "withdrawn",
        accident_day().alias("accident_day"),
    )
