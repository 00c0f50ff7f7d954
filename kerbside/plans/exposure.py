"""Candidate model features that measure a trip's exposure to accidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    seconds_between,
)
from kerbside.functions.geo import (
    Position,
    has_finite_coordinates,
    is_valid,
    grid_cell_columns,
)
from kerbside.operators.proximity import (
    Match,
    nearest_events,
    with_nearest,
    with_totals_within,
)
from kerbside.operators.running import with_running_aggregate
from kerbside.operators.spatial import add_distance
from kerbside.operators.temporal import with_latest_event
from kerbside.plans.enrichment import read_dated_accidents, match_on_pickup_day
from kerbside.plans.records import (
    DISTANCE_COLUMN,
    DROPOFF,
    INJURED,
    KILLED,
    NUM_NEIGHBOURS,
    PICKUP,
    PICKUP_COLUMNS,
    ACCIDENT_SITE,
    accident_day,
    accident_datetime,
)
from kerbside.sources.tables import read_accidents, read_table, read_trips
from kerbside.workspace import checkpoint

DENSITY_RADII = {
    "within_tenth_mile": 0.1,
    "within_quarter_mile": 0.25,
    "within_half_mile": 0.5,
}


def match_prior_accidents(hours: int) -> Match:
    """Match pickups to accidents whose ``moment`` is in the preceding ``hours``, inclusive."""
    pickup_micros = epoch_micros("pickup_datetime")
    accident_micros = epoch_micros("moment")
    lookback = hours * MICROS_PER_HOUR
    return Match.during(
        pickup_micros,
        accident_micros,
        accident_micros + lookback,
        lookback,
        (PICKUP, ACCIDENT_SITE),
    )


def nearest_prior_accidents(
    spark: SparkSession, data_dir: str, hours: int = 3
) -> DataFrame:
    """Return each trip's five nearest accidents in the ``hours`` before pickup.

    Unlike the same-day join, this excludes accidents after pickup and can look back past midnight.
    """
    pickups = read_trips(spark, data_dir).select(*PICKUP_COLUMNS)
    accidents = read_accidents(spark, data_dir).withColumn(
        "moment", accident_datetime()
    )
    neighbours = nearest_events(
        pickups,
        accidents,
        match_prior_accidents(hours),
        ["accident_id"],
        ["moment"],
        NUM_NEIGHBOURS,
    )
    return neighbours.select(
        "trip_id",
        F.col("rank").alias("distance_rank"),
        "accident_id",
        F.col("miles").alias(DISTANCE_COLUMN),
        seconds_between("moment", "pickup_datetime").alias("seconds_before"),
    )


def nearest_accidents_either_end(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` same-day accidents nearest to either trip endpoint, and the closer endpoint.

    Each result must be in the top ``k`` of one endpoint, so merging the two lists is sufficient.
    """
    endpoint = Position("end_latitude", "end_longitude")
    stacked_endpoints = F.stack(F.lit(2), F.lit(False), *PICKUP, F.lit(True), *DROPOFF)
    endpoints = read_trips(spark, data_dir).select(
        "trip_id", "pickup_datetime", stacked_endpoints.alias("is_dropoff", *endpoint)
    )
    accidents = read_dated_accidents(spark, data_dir)
    neighbours = with_nearest(
        endpoints, accidents, match_on_pickup_day(endpoint), ["accident_id"], k=k
    )

    tagged_hits = F.transform(
        "nearest", lambda hit: hit.withField("is_dropoff", F.col("is_dropoff"))
    )
    deduplicated_hits = F.filter(
        "hits",
        lambda hit, index: F.array_position("ids", hit["accident_id"]) == index + 1,
    )
    return (
        neighbours.groupBy("trip_id")
        .agg(F.sort_array(F.flatten(F.collect_list(tagged_hits))).alias("hits"))
        .withColumn("ids", F.col("hits.accident_id"))
        .select(
            "trip_id",
            F.posexplode(F.slice(deduplicated_hits, 1, k)).alias("index", "hit"),
        )
        .select(
            "trip_id",
            (F.col("index") + 1).alias("distance_rank"),
            "hit.accident_id",
            "hit.miles",
            F.when(F.col("hit.is_dropoff"), "dropoff")
            .otherwise("pickup")
            .alias("nearer_end"),
        )
    )


def build_accident_history(accidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 accident history, with rows valid from ``known_from`` to ``replaced_at``.

    The original report has a null ``update_id``. Withdrawals only close the previous version. When
    updates share a timestamp, all but the highest id are superseded immediately.
    """
    revisions = with_running_aggregate(
        updates.distinct(),
        keys=["accident_id"],
        order_by=[F.desc("updated_at"), F.desc("update_id")],
        aggregate=F.min,
        value="updated_at",
        out="replaced_at",
        inclusive=False,
    )
    revisions = revisions.filter(~F.col("withdrawn")).drop("withdrawn")
    first_updates = updates.groupBy("accident_id").agg(
        F.min("updated_at").alias("replaced_at")
    )
    originals = accidents.join(first_updates, "accident_id", "left")
    return originals.withColumnRenamed("received_at", "known_from").unionByName(
        revisions.withColumnRenamed("updated_at", "known_from"),
        allowMissingColumns=True,
    )


def nearest_accident_known_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's nearest same-day accident, using a point-in-time join as of pickup.

    Later reports and corrections are ignored, so the feature matches its value at serving time.
    """
    versions = build_accident_history(
        read_accidents(spark, data_dir), read_table(spark, data_dir, "accident_updates")
    )
    day_start = epoch_micros(accident_day())
    valid_from = F.greatest(epoch_micros("known_from"), day_start)
    valid_to = F.least(epoch_micros("replaced_at"), day_start + MICROS_PER_DAY) - 1
    version_intervals = checkpoint(
        versions.filter(day_start.isNotNull()).select(
            "accident_id",
            "update_id",
            INJURED,
            *ACCIDENT_SITE,
            valid_from.alias("since"),
            valid_to.alias("until"),
        )
    )
    pickup_micros = epoch_micros("pickup_datetime")
    match = Match.during(
        pickup_micros,
        F.col("since"),
        F.col("until"),
        MICROS_PER_DAY,
        (PICKUP, ACCIDENT_SITE),
    )
    pickups = read_trips(spark, data_dir).select(*PICKUP_COLUMNS)
    neighbours = with_nearest(
        pickups, version_intervals, match, ["accident_id"], ["update_id", INJURED], k=1
    )
    return neighbours.select("trip_id", F.inline_outer("nearest")).select(
        "trip_id",
        "accident_id",
        "update_id",
        F.col("miles").alias(DISTANCE_COLUMN),
        INJURED,
    )


def accidents_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-day accidents within 0.1, 0.25 and 0.5 miles of pickup, and casualties within 0.5.

    The counts are null for a trip without a pickup time or position.
    """
    pickups = read_trips(spark, data_dir).select(*PICKUP_COLUMNS)
    accidents = read_dated_accidents(spark, data_dir)
    totals = with_totals_within(
        pickups,
        accidents,
        match_on_pickup_day(PICKUP),
        DENSITY_RADII,
        _casualty_columns(),
    )
    count_paths = {name: f"{name}.accident_count" for name in DENSITY_RADII}
    count_paths |= {name: f"within_half_mile.{name}" for name in ("killed", "injured")}
    has_pickup = F.isnotnull("pickup_datetime") & has_finite_coordinates(PICKUP)
    return totals.select(
        "trip_id",
        *(
            F.when(has_pickup, F.col(path).cast("long")).alias(name)
            for name, path in count_paths.items()
        ),
    )


def accidents_along_route(
    spark: SparkSession, data_dir: str, detour_miles: float = 0.1
) -> DataFrame:
    """Count same-day accidents reachable by adding at most ``detour_miles`` to the direct route."""
    trips = (
        read_trips(spark, data_dir)
        .filter(F.isnotnull("pickup_datetime") & is_valid(PICKUP) & is_valid(DROPOFF))
        .select(*PICKUP_COLUMNS, *DROPOFF)
    )
    totals = with_totals_within(
        add_distance(trips, PICKUP, DROPOFF, "straight_miles"),
        read_dated_accidents(spark, data_dir).filter(is_valid(ACCIDENT_SITE)),
        match_on_pickup_day(PICKUP, DROPOFF),
        {"route": F.col("straight_miles") + detour_miles},
        _casualty_columns(),
    )
    counts = [
        F.col("route")[name].cast("long").alias(name) for name in _casualty_columns()
    ]
    return totals.select("trip_id", "straight_miles", *counts)


def time_since_last_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cell's latest accident as of pickup and its age, with no lookback limit."""
    pickups = read_trips(spark, data_dir).select(
        "trip_id", "pickup_datetime", _grid_cell(PICKUP)
    )
    accidents = read_accidents(spark, data_dir).select(
        "accident_id", accident_datetime().alias("moment"), _grid_cell(ACCIDENT_SITE)
    )
    joined = with_latest_event(
        pickups,
        accidents,
        ["cell"],
        "pickup_datetime",
        "trip_id",
        "moment",
        "accident_id",
    )
    age = seconds_between("moment", "pickup_datetime")
    return joined.select("trip_id", "accident_id", age.alias("seconds_since"))


def _grid_cell(position: Position) -> Column:
    return F.when(is_valid(position), F.struct(*grid_cell_columns(position))).alias(
        "cell"
    )


def _casualty_columns() -> dict[str, Column]:
    return {
        "accident_count": F.lit(1),
        "killed": F.col(KILLED),
        "injured": F.col(INJURED),
    }
