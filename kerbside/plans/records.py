"""Shared constants, predicates and column expressions for trip and accident records."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    SECONDS_PER_HOUR,
    as_date,
    seconds_between,
    as_timestamp_ntz,
)
from kerbside.functions.geo import Position
from kerbside.functions.parsing import parse_date, parse_date_time
from kerbside.functions.values import ColumnOrName, as_column, is_finite, total
from kerbside.sources.schemas import JOURNEY_COLUMNS

PICKUP = Position("pickup_latitude", "pickup_longitude")
DROPOFF = Position("dropoff_latitude", "dropoff_longitude")
ACCIDENT_SITE = Position("latitude", "longitude")

TRIP_COLUMNS = ("trip_id", *JOURNEY_COLUMNS)
TRIP_TIMES = JOURNEY_COLUMNS[:2]
ROUTE_COLUMNS = JOURNEY_COLUMNS[2:]
PICKUP_COLUMNS = ("trip_id", "pickup_datetime", *PICKUP)

KILLED, INJURED = CASUALTIES = ("number_of_persons_killed", "number_of_persons_injured")

# Number of nearest accidents used as features per trip, and the name of their distance column.
NUM_NEIGHBOURS = 5
DISTANCE_COLUMN = "pickup_to_accident"

# Jobs with a time-based split train on trips picked up before this date.
HISTORY_END = datetime.date(2016, 4, 1)


def pickup_day() -> Column:
    return as_date("pickup_datetime")


def duration_seconds() -> Column:
    """Return dropoff time minus pickup time in whole seconds, which may be negative."""
    return seconds_between(*TRIP_TIMES)


def has_times() -> Column:
    return F.isnotnull("pickup_datetime") & F.isnotnull("dropoff_datetime")


def has_route() -> Column:
    """True if the four coordinates and the metered distance are finite."""
    return is_finite(*ROUTE_COLUMNS)


def is_complete() -> Column:
    """True if a trip has every field required for training."""
    return has_times() & has_route()


def has_speed() -> Column:
    """True if duration and metered distance are positive and finite."""
    return (
        (duration_seconds() > 0)
        & (F.col("trip_distance") > 0)
        & is_finite("trip_distance")
    )


def is_history(cutoff: datetime.date = HISTORY_END) -> Column:
    """True if a trip was picked up before ``cutoff``; null if the pickup time is null."""
    return F.col("pickup_datetime") < as_timestamp_ntz(F.lit(cutoff.isoformat()))


def mph(miles: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the speed in miles per hour, or null if ``seconds`` is zero."""
    return F.try_divide(miles, as_column(seconds) / SECONDS_PER_HOUR)


def accident_day() -> Column:
    return parse_date("accident_date")


def accident_datetime() -> Column:
    return parse_date_time("accident_date", "accident_time")


def casualty_totals() -> list[Column]:
    """Return ``accident_count``, ``killed`` and ``injured`` aggregates, summing nulls as 0."""
    return [
        F.count("*").alias("accident_count"),
        total(KILLED).alias("killed"),
        total(INJURED).alias("injured"),
    ]
