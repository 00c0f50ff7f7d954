"""Enrich trips with the same-day accidents nearest to the pickup point.

An accident is a candidate for a trip if it is dated on the pickup day and both have finite
coordinates. There is no distance limit, and the time of day is ignored: an accident later that
day matches, while one just before midnight does not match a trip just after midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.geo import Position, has_finite_coordinates
from kerbside.functions.values import all_of
from kerbside.operators.joins import attach_features, same_day_join
from kerbside.operators.proximity import (
    Match,
    enrich_with_nearest,
    nearest_events,
    with_nearest,
)
from kerbside.operators.ranking import Ties, slot_column_names
from kerbside.operators.spatial import filter_finite_coordinates
from kerbside.plans.records import (
    CASUALTIES,
    DISTANCE_COLUMN,
    NUM_NEIGHBOURS,
    PICKUP,
    PICKUP_COLUMNS,
    ROUTE_COLUMNS,
    ACCIDENT_SITE,
    TRIP_COLUMNS,
    accident_day,
    casualty_totals,
    has_times,
    pickup_day,
)
from kerbside.sources.tables import read_accidents, read_trips


def read_dated_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accidents and add the ``accident_day`` column that this module requires."""
    return read_accidents(spark, data_dir).withColumn("accident_day", accident_day())


def match_on_pickup_day(*endpoints: Position) -> Match:
    """Match trips to accidents on the pickup day, summing the distances from ``endpoints``."""
    return Match.same_day(
        "pickup_datetime",
        "accident_day",
        *((endpoint, ACCIDENT_SITE) for endpoint in endpoints),
    )


def slot_columns(k: int = NUM_NEIGHBOURS) -> list[str]:
    """Return the names of the columns that ``enrich_trips`` adds."""
    return [
        name
        for prefix in (DISTANCE_COLUMN, *CASUALTIES)
        for name in slot_column_names(prefix, k)
    ]


def enrich_trips(
    trips: DataFrame,
    accidents: DataFrame,
    k: int = NUM_NEIGHBOURS,
    ties: Ties = "id",
    order_by: Sequence[str] = ("accident_id",),
    payload: Sequence[str] = CASUALTIES,
) -> DataFrame:
    """Add the distance, deaths and injuries of each trip's ``k`` nearest accidents as columns."""
    match = match_on_pickup_day(PICKUP)
    return enrich_with_nearest(
        trips, accidents, match, order_by, payload, k, ties, DISTANCE_COLUMN
    )


def with_nearest_accidents(trips: DataFrame, accidents: DataFrame, k: int) -> DataFrame:
    """Add ``nearest``: an array with the ``miles``, id and casualties of the nearest accidents."""
    return with_nearest(
        trips, accidents, match_on_pickup_day(PICKUP), ["accident_id"], CASUALTIES, k
    )


def list_neighbours(
    trips: DataFrame, accidents: DataFrame, k: int = NUM_NEIGHBOURS, ties: Ties = "id"
) -> DataFrame:
    """Return one row per trip and neighbouring accident, with the trip's ``pickup_day``."""
    pickups = trips.select(*PICKUP_COLUMNS)
    match = match_on_pickup_day(PICKUP)
    return nearest_events(
        pickups, accidents, match, ["accident_id"], CASUALTIES, k, ties
    ).select(
        "trip_id",
        F.col("rank").alias("distance_rank"),
        "accident_id",
        F.col("miles").alias(DISTANCE_COLUMN),
        *CASUALTIES,
        pickup_day().alias("pickup_day"),
    )


def enrich_trips_with_accidents(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Add slot columns for each trip's ``k`` nearest accidents. Ties go to the lower accident id."""
    trips = read_trips(spark, data_dir).select(*TRIP_COLUMNS)
    return enrich_trips(trips, read_dated_accidents(spark, data_dir), k)


def nearest_accidents(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each trip's ``k`` nearest accidents, one per row. Unmatched trips are omitted."""
    trips = read_trips(spark, data_dir)
    accidents = read_dated_accidents(spark, data_dir)
    return list_neighbours(trips, accidents, k).drop("pickup_day")


def approx_nearest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five accidents per trip using a cheaper, approximate nearest neighbour search.

    Reported distances are exact. The n-th result is at most 10% and 0.05 miles farther away than
    the true n-th nearest.
    """
    pickups = read_trips(spark, data_dir).select(*PICKUP_COLUMNS)
    accidents = read_dated_accidents(spark, data_dir)
    match = match_on_pickup_day(PICKUP)
    enriched = with_nearest(
        pickups, accidents, match, ["accident_id"], tolerance=(0.1, 0.05)
    )
    return enriched.select("trip_id", F.posexplode("nearest")).select(
        "trip_id",
        (F.col("pos") + 1).alias("distance_rank"),
        "col.accident_id",
        F.col("col.miles").alias(DISTANCE_COLUMN),
    )


def nearest_accidents_with_ties(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each trip's accidents up to rank ``k``. Equidistant accidents share a rank."""
    trips = read_trips(spark, data_dir)
    accidents = read_dated_accidents(spark, data_dir)
    return list_neighbours(trips, accidents, k, ties="rank").select(
        "trip_id", "accident_id", "distance_rank", DISTANCE_COLUMN
    )


def enrich_with_shared_ranks(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Fill slot columns by shared rank, leaving nulls for the ranks skipped after a tie.

    ``is_complete`` flags trips with no null or NaN values, which shows how many trips a model loses
    if it drops every row with a missing value.
    """
    has_required_fields = has_times() & all_of(
        F.isnotnull(c) & ~F.isnan(c) for c in ROUTE_COLUMNS
    )
    trips = read_trips(spark, data_dir).select(
        *PICKUP_COLUMNS, has_required_fields.alias("is_known")
    )
    slot_names = slot_columns(k)
    is_complete = F.col("is_known") & all_of(map(F.isnotnull, slot_names))
    return enrich_trips(
        trips, read_dated_accidents(spark, data_dir), k, ties="rank"
    ).select("trip_id", *slot_names, is_complete.alias("is_complete"))


def same_day_accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with the accident count and casualty totals for its pickup day.

    Only accidents with finite coordinates are counted.
    """
    trips = read_trips(spark, data_dir).select(
        "trip_id", pickup_day().alias("pickup_day")
    )
    accidents = filter_finite_coordinates(
        read_dated_accidents(spark, data_dir), ACCIDENT_SITE
    )
    joined = same_day_join(
        trips, accidents, "pickup_day", "accident_day", *casualty_totals()
    )
    return joined.na.fill(0, ["accident_count", "killed", "injured"])


def accident_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that have each accident as a neighbour and summarise their pickup distances."""
    accidents = read_dated_accidents(spark, data_dir)
    neighbour_stats = (
        list_neighbours(read_trips(spark, data_dir), accidents)
        .groupBy("accident_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("distance_rank") == 1).alias("nearest_count"),
            F.avg(DISTANCE_COLUMN).alias("mean_miles"),
            F.max(DISTANCE_COLUMN).alias("max_miles"),
        )
    )
    joined = attach_features(
        accidents.select("accident_id"), neighbour_stats, "accident_id"
    )
    return joined.na.fill(0, ["trip_count", "nearest_count"])


def enrichment_coverage(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Count the matchable rows, candidate pairs and empty slots for each day.

    This uses only daily counts, so it is a cheap check to run before the enrichment.
    """
    trips = read_trips(spark, data_dir).select(
        pickup_day(), F.lit(True), has_finite_coordinates(PICKUP)
    )
    accidents = read_accidents(spark, data_dir).select(
        accident_day(), F.lit(False), has_finite_coordinates(ACCIDENT_SITE)
    )
    is_trip = F.col("is_trip")
    has_coordinates = F.col("located")
    filled_slots = F.col("located_trips") * F.least("located_accidents", F.lit(k))
    return (
        trips.union(accidents)
        .toDF("calendar_day", "is_trip", "located")
        .filter(F.col("calendar_day").isNotNull())
        .groupBy("calendar_day")
        .agg(
            F.count_if(is_trip).alias("trip_count"),
            F.count_if(is_trip & has_coordinates).alias("located_trips"),
            F.count_if(~is_trip).alias("accident_count"),
            F.count_if(~is_trip & has_coordinates).alias("located_accidents"),
        )
        .withColumn(
            "candidate_pairs", F.col("located_trips") * F.col("located_accidents")
        )
        .withColumn("empty_slots", F.col("trip_count") * k - filled_slots)
    )
