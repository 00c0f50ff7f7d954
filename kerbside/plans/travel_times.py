"""Trip duration statistics by hour of the week and by origin and destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import iso_weekday
from kerbside.functions.geo import is_valid, grid_cell_columns
from kerbside.operators.quantiles import ROWS, cumulative, histogram, quantile
from kerbside.plans.records import (
    DROPOFF,
    PICKUP,
    duration_seconds,
    has_speed,
    has_times,
    mph,
)
from kerbside.sources.tables import read_trips

QUANTILES = {
    "p01_seconds": 0.01,
    "p50_seconds": 0.5,
    "p90_seconds": 0.9,
    "p99_seconds": 0.99,
}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def duration_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration and speed by fleet, weekday and hour, with subtotals and exact medians.

    Subtotals are rolled up from a duration histogram, so only pre-aggregated rows are shuffled.
    """
    levels = ["fleet", "day_of_week", "hour_of_day"]
    trips = (
        read_trips(spark, data_dir)
        .filter(has_speed())
        .select(
            "fleet",
            *_hour_of_week(),
            duration_seconds().alias("seconds"),
            "trip_distance",
        )
    )
    grouping_sets = [["seconds", *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = sum(1 - F.grouping(level).cast("int") for level in levels)
    counts = (
        histogram(trips, levels, "seconds", F.sum("trip_distance").alias("miles"))
        .groupingSets(grouping_sets, "seconds", *levels)
        .agg(
            depth.alias("group_depth"),
            F.sum(ROWS).alias(ROWS),
            F.sum("miles").alias("miles"),
        )
    )
    keys = ["group_depth", *levels]
    return (
        cumulative(counts, keys, "seconds")
        .groupBy(*keys)
        .agg(*_duration_summary(), mph(F.sum("miles"), _total_seconds()).alias("mph"))
    )


def origin_destination_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile duration per pair of grid cells."""
    keys = ["from_lat", "from_lon", "to_lat", "to_lon"]
    trips = (
        read_trips(spark, data_dir)
        .filter(is_valid(PICKUP) & is_valid(DROPOFF) & (duration_seconds() > 0))
        .select(
            *grid_cell_columns(PICKUP, "from"),
            *grid_cell_columns(DROPOFF, "to"),
            duration_seconds().alias("seconds"),
        )
    )
    return (
        cumulative(histogram(trips, keys, "seconds"), keys, "seconds")
        .groupBy(*keys)
        .agg(*_duration_summary(), quantile("seconds", 90).alias("p90_seconds"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for each hour of the week, including invalid durations."""
    estimates = F.percentile_approx(
        "seconds", list(QUANTILES.values()), SKETCH_ACCURACY
    )
    return (
        read_trips(spark, data_dir)
        .filter(has_times())
        .select(*_hour_of_week(), duration_seconds().alias("seconds"))
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.count("*").alias("trip_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _hour_of_week() -> list[Column]:
    return [
        iso_weekday("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ]


def _total_seconds() -> Column:
    return F.sum(F.col("seconds").cast("double") * F.col(ROWS))


def _duration_summary() -> list[Column]:
    return [
        F.sum(ROWS).alias("trip_count"),
        (_total_seconds() / F.sum(ROWS)).alias("mean_seconds"),
        quantile("seconds", 50).alias("median_seconds"),
    ]
