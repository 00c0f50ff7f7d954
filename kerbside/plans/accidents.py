"""Accident hotspots, duplicate report linkage and the traffic impact of accidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import epoch_seconds, month_start, period_index
from kerbside.functions.geo import is_valid, grid_cell_columns
from kerbside.functions.values import ColumnOrName, zero_if_null
from kerbside.operators.clustering import cluster_by_density, cluster_by_proximity
from kerbside.operators.proximity import Match, with_totals_within
from kerbside.operators.ranking import top_k_per_group
from kerbside.plans.enrichment import read_dated_accidents, with_nearest_accidents
from kerbside.plans.records import (
    CASUALTIES,
    PICKUP,
    PICKUP_COLUMNS,
    ACCIDENT_SITE,
    accident_datetime,
    casualty_totals,
    duration_seconds,
    has_speed,
    mph,
)
from kerbside.sources.tables import read_accidents, read_trips
from kerbside.workspace import checkpoint

# Exclusive upper bounds of the distance bands, in miles.
DISTANCE_BANDS = (0.1, 0.25, 0.5, 1)

# Reports within these distance and time thresholds are treated as the same collision.
LINK_MILES, LINK_MINUTES = 0.05, 10


def monthly_accident_hotspots(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's ``top`` grid cells by accidents, then injuries, with pickup counts."""
    cell_totals = (
        read_dated_accidents(spark, data_dir)
        .filter(is_valid(ACCIDENT_SITE) & F.isnotnull("accident_day"))
        .groupBy(
            month_start("accident_day").alias("month_start"),
            *grid_cell_columns(ACCIDENT_SITE),
        )
        .agg(*casualty_totals())
    )
    order_by = [F.desc("accident_count"), F.desc("injured"), "cell_lat", "cell_lon"]
    hotspots = top_k_per_group(
        cell_totals, ["month_start"], order_by, top, out="hotspot_rank"
    )
    pickup_counts = (
        read_trips(spark, data_dir)
        .filter(is_valid(PICKUP))
        .groupBy(
            month_start("pickup_datetime").alias("month_start"),
            *grid_cell_columns(PICKUP),
        )
        .agg(F.count("*").alias("pickups"))
    )
    return hotspots.join(
        pickup_counts, ["month_start", "cell_lat", "cell_lon"], "left"
    ).select(
        "month_start",
        "hotspot_rank",
        "cell_lat",
        "cell_lon",
        "accident_count",
        "killed",
        "injured",
        zero_if_null("pickups").alias("pickups"),
        (1000 * F.col("accident_count") / F.col("pickups")).alias(
            "accidents_per_1000_pickups"
        ),
    )


def accident_black_spots(
    spark: SparkSession, data_dir: str, miles: float = 0.05, min_accidents: int = 5
) -> DataFrame:
    """Find accident black spots across all dates using density-based clustering, without a grid."""
    accidents = (
        read_accidents(spark, data_dir)
        .filter(is_valid(ACCIDENT_SITE))
        .select("accident_id", *ACCIDENT_SITE)
    )
    return cluster_by_density(
        accidents, "accident_id", ACCIDENT_SITE, miles, min_accidents
    ).select(
        "accident_id",
        "role",
        F.col("cluster").alias("spot_id"),
        F.col("cluster_rows").alias("spot_size"),
    )


def link_duplicate_accident_reports(
    spark: SparkSession,
    data_dir: str,
    miles: float = LINK_MILES,
    minutes: int = LINK_MINUTES,
) -> DataFrame:
    """Group reports into incidents by transitively linking those close in space and time."""
    return link_reports(read_accidents(spark, data_dir), miles, minutes)


def merge_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per incident.

    Keeps the day and position of the report with the lowest id, and the maximum casualty counts.
    """
    first_report = F.min_by(
        F.struct("accident_day", *ACCIDENT_SITE), "accident_id"
    ).alias("first")
    return (
        reports.join(link_reports(reports), "accident_id")
        .groupBy("incident_id")
        .agg(
            first_report,
            *(F.max(name).alias(name) for name in (*CASUALTIES, "report_count")),
        )
        .select(
            F.col("incident_id").alias("accident_id"),
            "first.*",
            *CASUALTIES,
            "report_count",
        )
    )


def link_reports(
    reports: DataFrame, miles: float = LINK_MILES, minutes: int = LINK_MINUTES
) -> DataFrame:
    """Return each report's ``incident_id`` (the lowest id in its cluster) and ``report_count``."""
    reports = reports.withColumn("minute", _epoch_minute(accident_datetime()))
    reports = checkpoint(reports.select("accident_id", *ACCIDENT_SITE, "minute"))
    minute = F.col("minute")
    can_link = is_valid(ACCIDENT_SITE) & minute.isNotNull()
    linked = cluster_by_proximity(
        reports.filter(can_link), "accident_id", ACCIDENT_SITE, miles, minute, minutes
    )
    singletons = reports.filter(~can_link).select(
        "accident_id", "accident_id", F.lit(1)
    )
    incidents = linked.select("accident_id", "cluster", "cluster_rows").union(
        singletons
    )
    return incidents.toDF("accident_id", "incident_id", "report_count")


def accident_slowdown(
    spark: SparkSession, data_dir: str, miles: float = 0.5, minutes: int = 120
) -> DataFrame:
    """Compare the count and speed of trips starting near each accident, before and after it."""
    minute = F.col("minute")
    period_starts = F.create_map(
        F.lit("before"), minute - minutes, F.lit("after"), minute
    )
    periods = (
        read_accidents(spark, data_dir)
        .withColumn("minute", _epoch_minute(accident_datetime()))
        .filter(is_valid(ACCIDENT_SITE) & minute.isNotNull())
        .select(
            "accident_id",
            *ACCIDENT_SITE,
            F.explode(period_starts).alias("period", "start"),
        )
    )
    trips = (
        read_trips(spark, data_dir)
        .filter(has_speed() & is_valid(PICKUP))
        .withColumn("minute", _epoch_minute("pickup_datetime"))
    )
    # A trip matches a period if its pickup minute is in [start, start + minutes).
    match = Match.during(
        F.col("start"), minute - minutes + 1, minute, minutes, (ACCIDENT_SITE, PICKUP)
    )
    measures = {
        "trips": F.lit(1),
        "miles": "trip_distance",
        "seconds": duration_seconds(),
    }
    period_totals = with_totals_within(periods, trips, match, {"near": miles}, measures)

    metrics = {
        "trips": F.col("near.trips").cast("long"),
        "mph": mph("near.miles", "near.seconds"),
    }
    return period_totals.groupBy("accident_id").agg(
        *(
            F.max(F.when(F.col("period") == period, value)).alias(f"{name}_{period}")
            for name, value in metrics.items()
            for period in ("before", "after")
        )
    )


def duration_by_accident_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip duration and speed by distance and severity of the nearest same-day accident."""
    trips = (
        read_trips(spark, data_dir)
        .filter(has_speed())
        .select(*PICKUP_COLUMNS, "trip_distance", duration_seconds().alias("seconds"))
    )
    enriched = with_nearest_accidents(trips, read_dated_accidents(spark, data_dir), k=1)
    band = F.when(F.isnull("miles"), "none")
    for upper_bound in DISTANCE_BANDS:
        band = band.when(F.col("miles") < upper_bound, f"under_{upper_bound}")
    return (
        enriched.select("trip_distance", "seconds", F.inline_outer("nearest"))
        .groupBy(
            band.otherwise("far").alias("distance_band"),
            (F.greatest(*CASUALTIES, F.lit(0)) > 0).alias("with_casualties"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("seconds").alias("mean_seconds"),
            mph(F.sum("trip_distance"), F.sum("seconds")).alias("mph"),
        )
    )


def _epoch_minute(timestamp: ColumnOrName) -> Column:
    return period_index(epoch_seconds(timestamp), 60)
