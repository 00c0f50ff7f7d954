"""Exact proximity clustering of positions, without materialising all neighbour pairs.

Space, and optionally time, is divided into grid cells small enough that all rows in a cell are
linked (Gan and Tao, "DBSCAN Revisited", 2015). Clusters are the connected components of the cell
graph. Each cell has a bounded number of neighbouring cells, regardless of its row count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.functions.clock import period_index
from kerbside.functions.geo import (
    EARTH_RADIUS_MILES,
    Position,
    haversine_miles,
    unit_vector,
)
from kerbside.functions.values import all_of, array_sum, total
from kerbside.operators.components import connected_components
from kerbside.operators.joins import lookup_join, sized_lookup_join
from kerbside.operators.proximity import Match, with_nearest
from kerbside.workspace import checkpoint

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")
_CELL_COLUMNS = [f"_cell_{axis}" for axis in _AXES]
_POSITION = Position("_latitude", "_longitude")

# Linked rows are at most this many cells apart along each axis.
_SEARCH_RADIUS_CELLS = {"x": 2, "y": 2, "z": 2, "t": 1}

# Neighbouring cells are found by a self-join on blocks of this many cells along each axis.
_CELLS_PER_BLOCK = {"x": 8, "y": 8, "z": 8, "t": 4}

# Tolerance that stops rounding errors from putting unlinked rows in one cell or pruning linked ones.
_MARGIN = 1e-6


def cluster_by_proximity(
    df: DataFrame,
    id_col: str,
    position: Position,
    radius_miles: float,
    time: Column | None = None,
    max_time_diff: int = 0,
) -> DataFrame:
    """Add ``cluster``, the lowest ``id_col`` among transitively linked rows, and ``cluster_rows``.

    Two rows are linked if they are at most ``radius_miles`` apart and, given an integer ``time``,
    differ in it by at most ``max_time_diff``. Ids must be unique, and positions and times finite.
    """
    threshold = _LinkThreshold(radius_miles, max_time_diff)
    binned_df = threshold.into_cells(df, position, F.lit(0) if time is None else time)
    sites = checkpoint(
        binned_df.groupBy(*_CELL_COLUMNS, *_POSITION, "_t").agg(
            F.min(id_col).cast("long").alias("site"), F.count("*").alias("rows")
        )
    )
    cells = checkpoint(_summarize_cells(sites))
    cell_count = cells.count()
    cell_sites = sized_lookup_join(
        sites, cells.select(*_CELL_COLUMNS, "node"), cell_count, _CELL_COLUMNS, "inner"
    )

    components = connected_components(threshold.edges(cells, cell_sites))
    labelled_cells = checkpoint(
        cells.join(components, "node", "left").select(
            *_CELL_COLUMNS,
            "node",
            "rows",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = labelled_cells.groupBy("component").agg(
        F.min("node").alias("cluster"), F.sum("rows").alias("cluster_rows")
    )
    cell_clusters = sized_lookup_join(
        labelled_cells, clusters, cell_count, ["component"], "inner"
    )
    cell_clusters = cell_clusters.select(*_CELL_COLUMNS, "cluster", "cluster_rows")
    return sized_lookup_join(
        binned_df, cell_clusters, cell_count, _CELL_COLUMNS, "inner"
    ).select(*df.columns, "cluster", "cluster_rows")


def cluster_by_density(
    df: DataFrame, id_col: str, position: Position, radius_miles: float, min_rows: int
) -> DataFrame:
    """Run DBSCAN, adding ``role``, ``cluster`` and ``cluster_rows``. Positions must be finite.

    A row is ``core`` if at least ``min_rows`` rows, itself included, lie within ``radius_miles``.
    Connected core rows form a cluster, labelled with their lowest id. A non-core row near a core row
    is ``border`` and takes the lowest cluster id in range. The rest are ``noise``, with null clusters.
    """
    sites = checkpoint(
        df.groupBy(*position).agg(
            F.min(id_col).alias("site"), F.count("*").alias("rows")
        )
    )
    # The k nearest sites are enough to identify core sites, and cover all neighbours of non-core ones.
    spatial_match = Match.anywhere((position, position))
    sites = checkpoint(
        with_nearest(
            sites,
            sites,
            spatial_match,
            ["site"],
            ["rows"],
            k=min_rows,
            radius=radius_miles,
        ).select(
            *sites.columns,
            (array_sum("nearest.rows", min_rows) >= min_rows).alias("is_core"),
            F.col("nearest.site").alias("neighbours"),
        )
    )
    core_sites = cluster_by_proximity(
        sites.filter("is_core").select("site", *position),
        "site",
        position,
        radius_miles,
    )

    candidate_core_ids = F.when(F.col("is_core"), F.array("site")).otherwise(
        F.col("neighbours")
    )
    clustered_sites = checkpoint(
        sites.withColumn("anchor", F.explode(candidate_core_ids))
        .join(core_sites.select(F.col("site").alias("anchor"), "cluster"), "anchor")
        .groupBy(*position, "is_core", "rows")
        .agg(F.min("cluster").alias("cluster"))
    )
    site_count = clustered_sites.count()
    cluster_sizes = clustered_sites.groupBy("cluster").agg(
        F.sum("rows").alias("cluster_rows")
    )
    site_lookup = sized_lookup_join(
        clustered_sites.drop("rows"), cluster_sizes, site_count, ["cluster"], "inner"
    )
    role = (
        F.when(F.col("is_core"), "core")
        .when(~F.col("is_core"), "border")
        .otherwise("noise")
    )
    return sized_lookup_join(df, site_lookup, site_count, position, "left").select(
        *df.columns, role.alias("role"), "cluster", "cluster_rows"
    )


def _summarize_cells(sites: DataFrame) -> DataFrame:
    """Return each cell's lowest id as ``node``, with its bounding box and a representative site."""
    coordinates = dict(zip(_AXES, [*unit_vector(_POSITION), F.col("_t")]))
    return sites.groupBy(*_CELL_COLUMNS).agg(
        F.min("site").alias("node"),
        F.count("*").alias("sites"),
        F.sum("rows").alias("rows"),
        *(F.min_by(name, "site").alias(name) for name in (*_POSITION, "_t")),
        *(F.min(value).alias(f"low_{axis}") for axis, value in coordinates.items()),
        *(F.max(value).alias(f"high_{axis}") for axis, value in coordinates.items()),
    )


@dataclass(frozen=True)
class _LinkThreshold:
    """The maximum distance and time difference between two linked rows."""

    miles: float
    ticks: int

    @property
    def chord(self) -> float:
        return 2 * math.sin(self.miles / EARTH_RADIUS_MILES / 2)

    def into_cells(self, df: DataFrame, position: Position, time: Column) -> DataFrame:
        cell_size = self.chord / math.sqrt(len(_SPATIAL_AXES)) * (1 - _MARGIN)
        cell_indices = [F.floor(axis / cell_size) for axis in unit_vector(position)]
        cell_indices.append(period_index(time, self.ticks + 1))
        position_cols = dict(zip(_POSITION, map(F.col, position)))
        return df.withColumns(
            {**position_cols, "_t": time, **dict(zip(_CELL_COLUMNS, cell_indices))}
        )

    def edges(self, cells: DataFrame, cell_sites: DataFrame) -> DataFrame:
        """Return edges that connect exactly those cells whose rows are transitively linked."""
        pairs = checkpoint(self._close_pairs(cells))
        confirmed = pairs.filter("linked").select("a", "b")
        candidates = pairs.filter(~F.col("linked"))
        (search_count,) = candidates.agg(total("searches")).first()
        if search_count > settings.MAX_ROWS_PER_TASK.get(cells.sparkSession):
            # Prune candidates that are already connected indirectly. In dense areas, nearly all are.
            confirmed = checkpoint(connected_components(confirmed))
            for endpoint in ("a", "b"):
                candidates = candidates.join(
                    confirmed.toDF(endpoint, f"{endpoint}_in"), endpoint, "left"
                )
            candidates = candidates.filter(
                F.coalesce("a_in", "a") != F.coalesce("b_in", "b")
            )
        return (
            confirmed.union(self._confirm(candidates, cell_sites))
            if search_count
            else confirmed
        )

    def _close_pairs(self, cells: DataFrame) -> DataFrame:
        """Return candidate cell pairs ``a``, ``b`` and whether their representatives are ``linked``.

        ``a`` is the cell with fewer sites. Verifying the pair takes that many ``searches``.
        """
        blocked_df, expanded_df = cells, cells
        for axis, cell in zip(_AXES, map(F.col, _CELL_COLUMNS)):
            radius, block_size = _SEARCH_RADIUS_CELLS[axis], _CELLS_PER_BLOCK[axis]
            first_block, cell_block, last_block = (
                period_index(cell + radius + offset, block_size)
                for offset in (-radius, 0, radius)
            )
            blocked_df = blocked_df.withColumn(f"block_{axis}", cell_block)
            expanded_df = expanded_df.withColumn(
                f"block_{axis}", F.explode(F.sequence(first_block, last_block))
            )

        def bbox_gap(axis: str) -> Column:
            a_after_b = F.col(f"a.low_{axis}") - F.col(f"b.high_{axis}")
            b_after_a = F.col(f"b.low_{axis}") - F.col(f"a.high_{axis}")
            return F.greatest(a_after_b, b_after_a, F.lit(0))

        a_sites = F.col("a.sites")
        b_sites = F.col("b.sites")
        is_candidate = all_of(
            [
                (a_sites < b_sites)
                | ((a_sites == b_sites) & (F.col("a.node") < F.col("b.node"))),
                sum(bbox_gap(axis) * bbox_gap(axis) for axis in _SPATIAL_AXES)
                <= (self.chord * (1 + _MARGIN)) ** 2,
                bbox_gap("t") <= self.ticks,
            ]
        )
        representatives = (
            Position(*(f"{side}.{name}" for name in _POSITION)) for side in ("a", "b")
        )
        in_time_window = F.abs(F.col("a._t") - F.col("b._t")) <= self.ticks
        is_linked = in_time_window & (haversine_miles(*representatives) <= self.miles)
        return (
            expanded_df.alias("a")
            .join(blocked_df.alias("b"), [f"block_{axis}" for axis in _AXES])
            .filter(is_candidate & (is_linked | (b_sites > 1)))
            .select("a.node", "b.node", is_linked, a_sites)
            .toDF("a", "b", "linked", "searches")
        )

    def _confirm(self, pairs: DataFrame, cell_sites: DataFrame) -> DataFrame:
        """Return the pairs where at least one site in ``a`` is linked to a site in ``b``."""
        target_cells = pairs.select(F.col("a").alias("node"), "b")
        queries = lookup_join(
            cell_sites.drop(*_CELL_COLUMNS), target_cells, ["node"], "inner"
        )
        time = F.col("_t")
        time_window = time, time - self.ticks, time + self.ticks
        target_match = Match(
            ((_POSITION, _POSITION),), F.col("b"), F.col("node"), time_window
        )
        nearest_df = with_nearest(
            queries, cell_sites, target_match, ["site"], k=1, radius=self.miles
        )
        return nearest_df.filter(F.size("nearest") > 0).select("node", "b").distinct()
