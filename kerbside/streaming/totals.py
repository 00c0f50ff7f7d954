"""Running totals of trips, speeds and casualties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import epoch_days, as_date, as_timestamp_ntz
from kerbside.functions.geo import is_valid, grid_cell_columns
from kerbside.operators.joins import union_all
from kerbside.operators.temporal import add_day_key
from kerbside.plans.corrections import INITIAL_BATCH_NAME, AccidentStore
from kerbside.plans.records import (
    PICKUP,
    TRIP_COLUMNS,
    casualty_totals,
    duration_seconds,
    has_speed,
    mph,
    pickup_day,
)
from kerbside.sources.day_table import DayTable, PartitionedTable, collect_distinct_days
from kerbside.sources.schemas import JOURNEY_COLUMNS
from kerbside.sources.tables import read_accidents, stream_table
from kerbside.streaming.batches import await_and_read_results, start_foreach_batch
from kerbside.workspace import checkpoint, new_work_dir

# Trips received more than this many hours after dropoff are too stale to reflect current traffic.
LATENESS_THRESHOLD_HOURS = 24

# Tables with one row per day stay small at any scale, so they use a single partition.
SINGLE_PARTITION_ID = 0


def volumes_table(spark: SparkSession, job_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{job_dir}/volumes", F.lit(SINGLE_PARTITION_ID))


def speeds_table(spark: SparkSession, job_dir: str) -> DayTable:
    return DayTable(spark, f"{job_dir}/speeds", "window_day")


def late_trips_table(spark: SparkSession, job_dir: str) -> DayTable:
    return DayTable(spark, f"{job_dir}/late_trips", "received_day")


def casualties_table(spark: SparkSession, job_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{job_dir}/casualties", F.lit(SINGLE_PARTITION_ID))


def start_daily_volume(
    trips: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct counts of trip IDs and journeys per pickup day.

    Each micro-batch appends the IDs and journeys that are new for their day and increments the counts.
    """
    spark = trips.sparkSession
    volumes = volumes_table(trips.sparkSession, job_dir)
    metrics = {
        "count_distinct": (
            DayTable(spark, f"{job_dir}/trips", "pickup_day"),
            ["trip_id"],
        ),
        "journeys": (
            DayTable(spark, f"{job_dir}/journeys", "pickup_day"),
            JOURNEY_COLUMNS,
        ),
    }

    def update_counts(batch_name: str, batch_df: DataFrame) -> None:
        if volumes.has(batch_name):
            return
        counts = [volumes.read()] if volumes.last_batch() else []
        for name, (state_table, key_columns) in metrics.items():
            keys = batch_df.select("pickup_day", *key_columns)
            state_table.commit(batch_name, state_table.unseen(keys, keys.columns))
            increments = (
                F.lit(int(metric == name)).alias(metric) for metric in metrics
            )
            counts.append(
                state_table.added_by(batch_name).select(
                    as_timestamp_ntz("pickup_day"), *increments
                )
            )
        by_day = (
            union_all(counts).toDF("window_start", *metrics).groupBy("window_start")
        )
        totals = by_day.agg(*(F.sum(name).alias(name) for name in metrics))
        volumes.commit(batch_name, totals, replace=[SINGLE_PARTITION_ID])

    dated_trips = trips.filter(F.isnotnull("pickup_datetime"))
    dated_trips = dated_trips.select(*TRIP_COLUMNS, pickup_day().alias("pickup_day"))
    return start_foreach_batch(dated_trips, job_dir, update_counts, trigger_interval)


def start_cell_speeds(
    trips: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain speed per pickup cell over one-hour dropoff-time windows that slide by 30 minutes.

    Lateness is based on each trip's dropoff and receipt timestamps rather than a watermark, so
    results are independent of arrival order. Late trips are written to a separate table.
    """
    speeds = speeds_table(trips.sparkSession, job_dir)
    late_trips = late_trips_table(trips.sparkSession, job_dir)
    deadline = F.col("dropoff_datetime") + F.expr(
        f"INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS"
    )
    is_late = F.col("received_at") > deadline
    group_keys = ["window_day", "window_start", "cell_lat", "cell_lon"]
    metrics = {
        "trip_count": F.lit(1),
        "miles": F.col("trip_distance"),
        "seconds": duration_seconds(),
    }
    sum_exprs = [F.sum(name).alias(name) for name in metrics]

    def update_speeds(batch_name: str, batch_df: DataFrame) -> None:
        late_trips.commit(
            batch_name,
            add_day_key(batch_df.filter(is_late), "received_at", "received_day"),
        )
        totals = checkpoint(
            batch_df.filter(~is_late & has_speed() & is_valid(PICKUP))
            .withColumns(metrics)
            .select("dropoff_datetime", *grid_cell_columns(PICKUP), *metrics)
            .withColumn(
                "window_start",
                F.window("dropoff_datetime", "1 hour", "30 minutes").start,
            )
            .withColumn("window_day", as_date("window_start"))
            .groupBy(*group_keys)
            .agg(*sum_exprs)
        )
        changed_days = collect_distinct_days(totals, "window_day")
        if speeds.last_batch():
            totals = (
                totals.union(speeds.read(changed_days).drop("mph"))
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        speeds.commit(
            batch_name,
            totals.withColumn("mph", mph("miles", "seconds")),
            replace=changed_days,
        )

    return start_foreach_batch(trips, job_dir, update_speeds, trigger_interval)


def start_daily_casualties(
    accidents: DataFrame,
    updates: DataFrame,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily totals of ``accidents``, applying corrections and deletes from ``updates``."""
    store = AccidentStore(accidents.sparkSession, f"{job_dir}/accidents")
    casualties = casualties_table(accidents.sparkSession, job_dir)

    def recompute_totals(batch_name: str) -> None:
        changed_days = store.table.changed_by(batch_name) - {None}
        totals = (
            store.current(changed_days).groupBy("accident_day").agg(*casualty_totals())
        )
        if casualties.last_batch():
            totals = totals.union(
                casualties.read().filter(~epoch_days("accident_day").isin(changed_days))
            )
        casualties.commit(batch_name, totals, replace=[SINGLE_PARTITION_ID])

    def apply_updates(batch_name: str, batch_df: DataFrame) -> None:
        store.merge(batch_name, batch_df)
        recompute_totals(batch_name)

    store.load(accidents)
    if not casualties.last_batch():
        recompute_totals(INITIAL_BATCH_NAME)
    return start_foreach_batch(updates, job_dir, apply_updates, trigger_interval)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily trip counts from the trip stream, with and without duplicate journeys."""
    job_dir = output_dir or new_work_dir(spark, "daily-volume")
    query = start_daily_volume(stream_table(spark, data_dir, "trips"), job_dir)
    schema_ddl = "window_start timestamp_ntz, count_distinct long, journeys long"
    return await_and_read_results(query, volumes_table(spark, job_dir), schema_ddl)


def stream_cell_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return speed per grid cell and one-hour sliding window from the stream of completed trips."""
    job_dir = output_dir or new_work_dir(spark, "cell-speeds")
    query = start_cell_speeds(stream_table(spark, data_dir, "trips"), job_dir)
    schema_ddl = "window_start timestamp_ntz, cell_lat int, cell_lon int, trip_count long, mph double"
    return await_and_read_results(query, speeds_table(spark, job_dir), schema_ddl)


def stream_daily_casualties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily accident and casualty totals after applying the stream of corrections."""
    job_dir = output_dir or new_work_dir(spark, "daily-casualties")
    updates = stream_table(spark, data_dir, "accident_updates")
    query = start_daily_casualties(read_accidents(spark, data_dir), updates, job_dir)
    schema_ddl = "accident_day date, accident_count long, killed long, injured long"
    return await_and_read_results(query, casualties_table(spark, job_dir), schema_ddl)
