"""Row-level spatial operators. See ``proximity`` for distance joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbside.functions.geo import (
    EARTH_RADIUS_MILES,
    Position,
    haversine_miles,
    has_finite_coordinates,
)


def filter_finite_coordinates(df: DataFrame, position: Position) -> DataFrame:
    """Keep rows where both coordinates are finite. There is no range check, so (0, 0) is kept."""
    return df.filter(has_finite_coordinates(position))


def add_distance(
    df: DataFrame,
    start: Position,
    end: Position,
    out: str,
    radius: float = EARTH_RADIUS_MILES,
) -> DataFrame:
    """Add the great-circle distance between two positions, or null if either is invalid."""
    return df.withColumn(out, haversine_miles(start, end, radius))
