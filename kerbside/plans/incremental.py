"""Incrementally maintain a materialized join of trips and accidents as new data arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.spatial import filter_finite_coordinates
from kerbside.plans.enrichment import enrich_trips, slot_columns
from kerbside.plans.records import (
    CASUALTIES,
    PICKUP_COLUMNS,
    ACCIDENT_SITE,
    accident_day,
    pickup_day,
)
from kerbside.sources.arrivals import (
    make_batch_name,
    read_new_files,
    split_into_time_batches,
)
from kerbside.sources.day_table import Day, DayTable
from kerbside.workspace import new_work_dir


class IncrementalJoinStore:
    """Day-partitioned storage for ingested trips, accidents and their joined ``results``.

    ``join`` takes trips and accidents and returns rows with the trips' ``pickup_day``. New trips
    are joined and appended. Result partitions are overwritten only if a new accident, however late
    it arrives, can affect them: the accident's day and the following ``days_after`` days.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        join: Callable[[DataFrame, DataFrame], DataFrame],
        days_after: int = 0,
    ):
        self.trips = DayTable(spark, f"{base_dir}/trips", "pickup_day")
        self.accidents = DayTable(spark, f"{base_dir}/accidents", "accident_day")
        self.results = DayTable(spark, f"{base_dir}/results", "pickup_day")
        self._join, self._days_after = join, days_after

    def add(
        self,
        batch: str,
        trips: DataFrame,
        accidents: DataFrame,
        source_files: Sequence[str] = (),
    ) -> None:
        """Ingest a batch, excluding ids that are already stored. Committed batches are skipped.

        An interrupted batch is completed first, whether or not it is the incoming batch.
        """
        if self.results.has(batch):
            return
        if (previous_batch := self.trips.last_batch()) not in (None, batch):
            # If its accidents were never committed, their files are still new and will be reread.
            self.accidents.commit(previous_batch, accidents.limit(0))
            self._join_batch(previous_batch)
        if not self.trips.has(batch):
            self.trips.commit(batch, self.trips.unseen(trips, ["trip_id"]))
        if not self.accidents.has(batch):
            self.accidents.commit(
                batch, self.accidents.unseen(accidents, ["accident_id"])
            )
        self._join_batch(batch, source_files)

    def _join_batch(self, batch: str, source_files: Sequence[str] = ()) -> None:
        if self.results.has(batch):
            return
        overwrite_days = self._spread(self.accidents.changed_by(batch), +1)
        append_days = self.trips.changed_by(batch) - overwrite_days
        trips = self.trips.read(overwrite_days).union(
            self.trips.added_by(batch, append_days)
        )
        joined = self._join(
            trips, self.accidents.read(self._spread(overwrite_days | append_days, -1))
        )
        self.results.commit(
            batch, joined, replace=overwrite_days, clustered=True, covers=source_files
        )

    def _spread(self, days: set[Day], direction: int) -> set[Day]:
        offsets = range(self._days_after + 1)
        return {day + direction * offset for day in days - {None} for offset in offsets}


def incremental_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update the enriched trips in ``<output_dir>/results``, in arrival order.

    Each run reads only files not yet processed for this output directory, splits them into
    ``batches`` ranges of ``received_at``, and inserts the ids that are not already stored.
    """
    store = IncrementalJoinStore(
        spark, output_dir or new_work_dir(spark, "incremental"), _build_slots_by_day
    )
    trips, accidents = (
        read_new_files(store.results, data_dir, table)
        for table in ("trips", "accidents")
    )
    new_files = trips.files + accidents.files
    if new_files or store.results.last_batch() is None:
        arrival_times = trips.rows.select("received_at").union(
            accidents.rows.select("received_at")
        )
        for batch, in_batch, source_files in split_into_time_batches(
            arrival_times, "received_at", batches, new_files
        ):
            pickups = trips.rows.filter(in_batch).withColumn("pickup_day", pickup_day())
            sites = select_accident_sites(accidents.rows.filter(in_batch))
            store.add(
                batch,
                pickups.select(*PICKUP_COLUMNS, "pickup_day"),
                sites,
                source_files,
            )
    return store.results.read()


def select_accident_sites(accidents: DataFrame) -> DataFrame:
    """Select the columns needed for enrichment from accidents with finite coordinates."""
    return filter_finite_coordinates(accidents, ACCIDENT_SITE).select(
        "accident_id", accident_day().alias("accident_day"), *ACCIDENT_SITE, *CASUALTIES
    )


def store_accident_sites(
    spark: SparkSession, data_dir: str, table_dir: str
) -> DayTable:
    """Append ``select_accident_sites`` rows from new files to ``table_dir``, partitioned by day."""
    table = DayTable(spark, table_dir, "accident_day")
    accidents, new_files = read_new_files(table, data_dir, "accidents")
    if new_files or table.last_batch() is None:
        sites = table.unseen(select_accident_sites(accidents), ["accident_id"])
        table.commit(make_batch_name(new_files), sites, covers=new_files)
    return table


def _build_slots_by_day(trips: DataFrame, accidents: DataFrame) -> DataFrame:
    return enrich_trips(trips, accidents).select(
        "trip_id", "pickup_day", *slot_columns()
    )
