"""Data quality checks to run on the loaded tables before training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import SECONDS_PER_HOUR
from kerbside.functions.geo import haversine_miles, is_valid
from kerbside.functions.values import is_finite
from kerbside.operators.outliers import sigma_clip
from kerbside.operators.summary import column_profile
from kerbside.plans.records import (
    DROPOFF,
    PICKUP,
    TRIP_COLUMNS,
    duration_seconds,
    has_times,
    is_complete,
)
from kerbside.sources.outputs import store
from kerbside.sources.schemas import JOURNEY_COLUMNS
from kerbside.sources.tables import read_table, read_trips
from kerbside.workspace import new_work_dir

log = logging.getLogger(__name__)

MAX_TRIP_SECONDS = 3 * SECONDS_PER_HOUR
MAX_SPEED_MPH = 100
MAX_MILE_BAND = 20


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row, missing-value and distinct counts per column of trips and accidents."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        log.info("Columns of %s:\n%s", table_name, df.schema.treeString())
        return column_profile(df).select(F.lit(table_name).alias("table_name"), "*")

    return profile_table("trips").union(profile_table("accidents"))


def with_verdict(trips: DataFrame) -> DataFrame:
    """Add ``label``, ``straight_miles`` and ``verdict`` (the first failed check, or ``ok``)."""
    label = F.col("label")
    metered_miles = F.col("trip_distance")
    straight_miles = F.col("straight_miles")
    has_valid_positions = is_valid(PICKUP) & is_valid(DROPOFF)
    verdict = (
        F.when(~is_complete(), "incomplete")
        .when(~has_valid_positions, "bad_position")
        .when(~label.between(1, MAX_TRIP_SECONDS), "bad_duration")
        .when(
            (metered_miles <= 0) | (metered_miles < straight_miles / 2), "bad_distance"
        )
        .when(metered_miles * (SECONDS_PER_HOUR / MAX_SPEED_MPH) > label, "too_fast")
        .otherwise("ok")
    )
    return (
        trips.withColumn("label", duration_seconds())
        .withColumn(
            "straight_miles",
            F.when(has_valid_positions, haversine_miles(PICKUP, DROPOFF)),
        )
        .withColumn("verdict", verdict)
    )


def screen_trip_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every trip and quarantine the invalid ones in a single pass.

    Writes the tables ``<output_dir>/trips/table=clean`` and ``/trips/table=quarantine``.
    """
    output_dir = output_dir or new_work_dir(spark, "screened")
    target_table = F.when(F.col("verdict") == "ok", "clean").otherwise("quarantine")
    validated = with_verdict(read_trips(spark, data_dir)).withColumn(
        "table", target_table
    )
    stored = store(validated, f"{output_dir}/trips", partition_by="table")
    return stored.select("trip_id", "label", "straight_miles", "verdict")


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per journey, with its earliest received id and row count (``copies``)."""
    return deduplicate_journeys(read_trips(spark, data_dir))


def deduplicate_journeys(trips: DataFrame) -> DataFrame:
    """Deduplicate trips on both timestamps, all coordinates and the distance."""
    return (
        trips.groupBy(*JOURNEY_COLUMNS)
        .agg(
            F.min(F.struct("received_at", "trip_id"))["trip_id"].alias("trip_id"),
            F.count("*").alias("copies"),
        )
        .select(*TRIP_COLUMNS, "copies")
    )


def trim_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duration outliers by iterative three-sigma clipping within each distance band."""
    metered_miles = F.col("trip_distance")
    mile_band = F.floor(F.least(metered_miles, F.lit(MAX_MILE_BAND))).try_cast("int")
    trips = (
        read_trips(spark, data_dir)
        .filter(has_times() & is_finite(metered_miles) & (metered_miles >= 0))
        .select(
            "trip_id", duration_seconds().alias("label"), mile_band.alias("mile_band")
        )
    )
    return sigma_clip(
        trips, "mile_band", MAX_MILE_BAND + 1, "label"
    ).withColumnsRenamed(
        {"clipped_in": "removed_in_round", "clipped_mean": "band_mean"}
    )
