"""Geospatial column expressions for coordinates and distances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.values import is_finite

# Mean Earth radius, and the grid resolution used in reports.
EARTH_RADIUS_MILES = 3959.0
GRID_CELLS_PER_DEGREE = 100


class Position(NamedTuple):
    """Names of the latitude and longitude columns, whose values are in degrees."""

    latitude: str
    longitude: str


def has_finite_coordinates(position: Position) -> Column:
    """Check that both coordinates are finite, even if (0, 0) or out of range. Never null."""
    return is_finite(*position)


def is_valid(position: Position) -> Column:
    """Check that coordinates are in range and not the missing-value sentinel (0, 0). Never null."""
    latitude, longitude = map(F.col, position)
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & latitude.between(-90.0, 90.0)
        & longitude.between(-180.0, 180.0)
        & ((latitude != 0.0) | (longitude != 0.0))
    )


def haversine_miles(
    start: Position, end: Position, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Return the great-circle distance, or null if any coordinate is null or non-finite."""
    (start_lat, start_lon), (end_lat, end_lon) = map(F.col, start), map(F.col, end)
    sin_half_dlat = F.sin(F.radians(end_lat - start_lat) / 2)
    sin_half_dlon = F.sin(F.radians(end_lon - start_lon) / 2)
    cos_lat_product = F.cos(F.radians(start_lat)) * F.cos(F.radians(end_lat))
    # Floating-point error can push the haversine slightly outside [0, 1].
    haversine = F.least(
        F.abs(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2), F.lit(1.0)
    )
    return F.when(is_finite(*start, *end), 2 * radius * F.asin(F.sqrt(haversine)))


def unit_vector(position: Position) -> tuple[Column, Column, Column]:
    """Return (x, y, z) on the unit sphere, avoiding discontinuities at the poles and date line."""
    latitude, longitude = map(F.radians, position)
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def grid_cell_columns(position: Position, prefix: str = "cell") -> list[Column]:
    """Map a valid position to 0.01-degree grid indices ``<prefix>_lat`` and ``<prefix>_lon``."""
    return [
        F.floor(F.col(name) * GRID_CELLS_PER_DEGREE)
        .try_cast("int")
        .alias(f"{prefix}_{suffix}")
        for name, suffix in zip(position, ("lat", "lon"))
    ]
