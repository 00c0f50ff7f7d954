"""k-means zones over a geographic area small enough to treat as planar."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import Position
from kerbside.workspace import checkpoint

# Positions are binned into grid cells of this side length before clustering. Zones are far larger.
_GRID_CELL_MILES = 0.1

Centroid = tuple[float, float]


@dataclass(frozen=True)
class ProjectedArea:
    """An inclusive bounding box and its miles per degree of latitude and longitude."""

    latitudes: tuple[float, float]
    longitudes: tuple[float, float]
    miles_per_degree: tuple[float, float]

    def contains(self, position: Position) -> Column:
        latitude, longitude = map(F.col, position)
        return latitude.between(*self.latitudes) & longitude.between(*self.longitudes)


def fit_centroids(
    df: DataFrame,
    position: Position,
    area: ProjectedArea,
    num_zones: int,
    seed: int = 1,
) -> list[Centroid]:
    """Fit up to ``num_zones`` centroids to the positions within ``area``, sorted south to north.

    One pass aggregates the rows into grid cells, each with a mean position and a count. k-means then
    runs on the cells, whose number is bounded by the area. Weighting by count treats all rows equally.
    """
    projected = [
        F.col(name) * scale for name, scale in zip(position, area.miles_per_degree)
    ]
    cells = checkpoint(
        df.filter(area.contains(position))
        .groupBy(
            *(
                F.floor(axis / _GRID_CELL_MILES).alias(name)
                for axis, name in zip(projected, ("row", "col"))
            )
        )
        .agg(
            F.array(*map(F.avg, projected)).alias("centre"),
            F.count("*").alias("weight"),
        )
        .sortWithinPartitions("row", "col")
        .select(array_to_vector("centre").alias("features"), "weight")
    )
    if cells.isEmpty():
        return []
    model = KMeans(
        k=num_zones, weightCol="weight", seed=seed, tol=_GRID_CELL_MILES / 10
    ).fit(cells)
    lat_scale, lon_scale = area.miles_per_degree
    return sorted(
        {
            (float(y) / lat_scale, float(x) / lon_scale)
            for y, x in model.clusterCenters()
        }
    )


def with_zone(
    df: DataFrame, position: Position, area: ProjectedArea, centroids: list[Centroid]
) -> DataFrame:
    """Add ``zone_id``, ``centre_latitude`` and ``centre_longitude`` of the nearest centroid."""

    def squared_distance(centroid: Centroid) -> Column:
        dy, dx = (
            (F.col(name) - degrees) * scale
            for name, degrees, scale in zip(position, centroid, area.miles_per_degree)
        )
        return dy * dy + dx * dx

    def get_centroid_coordinate(axis: int) -> Column:
        return F.get(
            F.lit([centroid[axis] for centroid in centroids]).cast("array<double>"),
            "zone_id",
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    zone_id = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return df.withColumn("zone_id", zone_id).withColumns(
        {
            "centre_latitude": get_centroid_coordinate(0),
            "centre_longitude": get_centroid_coordinate(1),
        }
    )
