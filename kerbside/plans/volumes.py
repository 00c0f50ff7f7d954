"""Daily data volume and arrival lateness metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    as_date,
    epoch_seconds,
)
from kerbside.functions.geo import has_finite_coordinates
from kerbside.operators.running import with_running_aggregate
from kerbside.operators.summary import daily_volume
from kerbside.plans.records import PICKUP, accident_day, accident_datetime, pickup_day
from kerbside.sources.outputs import store_once
from kerbside.sources.schemas import JOURNEY_COLUMNS
from kerbside.sources.tables import read_accidents, read_trips
from kerbside.workspace import new_work_dir

BASELINE_WEEKS = 4

# Sketches have 2^14 registers, for a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def daily_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct trips and accidents per day into ``<output_dir>/trips`` and ``/accidents``.

    Existing output is read back instead of being recomputed.
    """
    output_dir = output_dir or new_work_dir(spark, "daily-volumes")

    def build_series(dataset: str, df: DataFrame, day: Column, key: str) -> DataFrame:
        saved = store_once(
            daily_volume(df, day, key, unique=True), f"{output_dir}/{dataset}"
        )
        return saved.select(F.lit(dataset).alias("dataset"), "*")

    trips = build_series("trips", read_trips(spark, data_dir), pickup_day(), "trip_id")
    accidents = build_series(
        "accidents", read_accidents(spark, data_dir), accident_day(), "accident_id"
    )
    return trips.union(accidents)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gap-filled daily volumes with the same weekday's mean over the prior four weeks."""
    volumes = (
        _union_feeds(spark, data_dir, pickup_day(), accident_day())
        .groupBy("dataset", F.col("time").alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    # Each dataset now has one row per day, so the date range bounds the window partition size.
    next_day = F.lead("day").over(Window.partitionBy("dataset").orderBy("day"))
    has_rows = F.col("calendar_day") == F.col("day")
    calendar = (
        volumes.withColumn("last_empty_day", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("calendar_day", F.explode(F.sequence("day", "last_empty_day")))
        .withColumn("volume", F.when(has_rows, F.col("rows")).otherwise(0))
    )
    day_window = Window.partitionBy("dataset").orderBy("calendar_day")
    lags = [
        F.lag("volume", 7 * week).over(day_window)
        for week in range(1, BASELINE_WEEKS + 1)
    ]
    volume = F.col("volume")
    baseline = F.col("baseline")
    verdict = (
        F.when(baseline.isNull(), "unknown")
        .when(volume < baseline / 2, "low")
        .when(volume > baseline * 2, "high")
        .otherwise("normal")
    )
    return calendar.select(
        "dataset",
        "calendar_day",
        "volume",
        (sum(lags) / BASELINE_WEEKS).alias("baseline"),
    ).withColumn("verdict", verdict)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far rows lag the maximum event time received before them, per arrival day.

    A streaming watermark, or the delay before a daily batch run, must cover this lag.
    """
    event_times = epoch_seconds("pickup_datetime"), epoch_seconds(accident_datetime())
    events = _union_feeds(spark, data_dir, *event_times)
    # Break ties by event time so that rows received together do not make each other look late.
    events = with_running_aggregate(
        events, ["dataset"], ["received_at", "time", "id"], F.max, "time", "newest"
    )
    lateness = F.col("newest") - F.col("time")
    return events.groupBy("dataset", as_date("received_at").alias("received_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(lateness > SECONDS_PER_HOUR).alias("over_hour"),
        F.count_if(lateness > SECONDS_PER_DAY).alias("over_day"),
        F.max(lateness).alias("max_lateness"),
    )


def approx_distinct_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct journey and pickup point counts per day, month and year.

    Trips are scanned once into daily HyperLogLog sketches, which are merged for the coarser grains.
    """
    distinct_keys = {
        # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
        "journeys": F.xxhash64(*JOURNEY_COLUMNS, *map(F.isnull, JOURNEY_COLUMNS)),
        "pickup_points": F.when(has_finite_coordinates(PICKUP), F.xxhash64(*PICKUP)),
    }
    sketches = (
        read_trips(spark, data_dir)
        .filter(F.isnotnull("pickup_datetime"))
        .select(
            pickup_day().alias("day"),
            *(key.alias(name) for name, key in distinct_keys.items()),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("trips"),
            *(
                F.hll_sketch_agg(name, HLL_PRECISION_BITS).alias(name)
                for name in distinct_keys
            ),
        )
    )
    periods = F.map_from_arrays(
        F.lit(["day", "month", "year"]),
        F.array("day", F.trunc("day", "month"), F.trunc("day", "year")),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trip_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def _union_feeds(
    spark: SparkSession, data_dir: str, trip_time: Column, accident_time: Column
) -> DataFrame:
    """Union the feeds as ``dataset``, ``id``, ``received_at`` and ``time``, dropping null times."""
    trips = read_trips(spark, data_dir).select(
        F.lit("trips"), "trip_id", "received_at", trip_time
    )
    accidents = read_accidents(spark, data_dir).select(
        F.lit("accidents"), "accident_id", "received_at", accident_time
    )
    events = trips.union(accidents).toDF("dataset", "id", "received_at", "time")
    return events.filter(F.isnotnull("time"))
