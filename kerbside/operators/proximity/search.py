"""The distributed execution plan shared by all proximity joins.

A group whose events fit in a task is searched after a single shuffle. An oversized group, such as
a very busy day, is always split across tasks:

1. Events that match every point identically are pruned or pre-aggregated, and the result is
   partitioned into compact tiles at the medians of a bounded sample.
2. Each point is searched in its nearest (home) tile. The result is final if no other tile is within
   the remaining search radius: the point's radius, or the distance to the ``k``-th event found.
3. Unresolved points are searched in the other tiles in range, and the partial results are merged.
   Sums only search tiles on the radius boundary; fully contained tiles use precomputed totals.

Routing uses each tile's exact bounding box, so the sample affects performance but never the result.
Each tile is treated as a new group and is split recursively if it is still oversized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from kerbside import settings
from kerbside.functions.geo import Position, unit_vector
from kerbside.functions.values import deterministic_uniform
from kerbside.operators.joins import sized_lookup_join, union_all
from kerbside.operators.proximity import tasks
from kerbside.operators.proximity.colocation import (
    GroupSizes,
    colocate,
    colocate_lookup,
    split_groups_by_size,
)
from kerbside.operators.proximity.match import GROUP, SINCE, UNTIL
from kerbside.operators.proximity.measures import Measure
from kerbside.operators.proximity.tasks import (
    HIGH,
    HOME,
    LOT,
    LOW,
    REACH,
    TILE,
    TaskLayout,
)
from kerbside.operators.proximity.trees import LEAF_SIZE
from kerbside.workspace import checkpoint

_TILE_FIELD = StructField(TILE, LongType())
_TILE_LIST_FIELD = StructField(TILE, ArrayType(LongType()))

# Target tile size as a fraction of the limit, leaving headroom for sampling error.
_TILE_FILL_FACTOR = 1 / 3


@dataclass(frozen=True)
class ProximitySearch:
    """Adds a column for each of ``measures`` to points prepared by a ``Match``.

    ``condense`` prunes or pre-aggregates the events without changing any result.
    """

    layout: TaskLayout
    measures: tuple[Measure, ...]
    condense: Callable[[DataFrame], DataFrame]

    def run(self, points: DataFrame, events: DataFrame, depth: int = 0) -> DataFrame:
        limit = max(settings.MAX_EVENTS_PER_TILE.get(points.sparkSession), LEAF_SIZE)
        small, oversized = split_groups_by_size(points, events, limit)
        results = []
        if small.groups or not oversized.groups:
            results.append(self._in_one_pass(points, events, small))
        if oversized.groups:
            tiled = self._cut_into_tiles(events, oversized, limit, depth)
            results.append(
                self._tile_by_tile(points, tiled, oversized.only("left"), depth)
            )
        return union_all(results)

    def _in_one_pass(
        self, points: DataFrame, events: DataFrame, sizes: GroupSizes
    ) -> DataFrame:
        task = partial(
            tasks.measure_points,
            layout=self.layout,
            order_by=[name for measure in self.measures for name in measure.order_by],
            measures=[
                (measure.name, measure.radius, measure.in_task())
                for measure in self.measures
            ],
        )
        result_fields = [measure.field(events.schema) for measure in self.measures]
        return colocate(points, events, sizes, task, result_fields)

    def _cut_into_tiles(
        self, events: DataFrame, sizes: GroupSizes, limit: int, depth: int
    ) -> DataFrame:
        """Assign the events of the groups in ``sizes`` to tiles with globally unique ids."""
        max_tiles = max(settings.MAX_TILES_PER_GROUP.get(events.sparkSession), 2)
        num_tiles = F.least(
            F.col("right") / (limit * _TILE_FILL_FACTOR), F.lit(max_tiles)
        )
        sample_rates = sizes.frame.select(
            GROUP, (num_tiles * LEAF_SIZE / F.col("right")).alias("_rate")
        )
        filtered = sized_lookup_join(
            events, sample_rates, sizes.groups, [GROUP], "left_semi"
        )
        filtered = checkpoint(
            self.condense(filtered).withColumn("_row", F.monotonically_increasing_id())
        ).withColumn(LOT, deterministic_uniform("scatter", depth, "_row"))

        sample = sized_lookup_join(
            filtered, sample_rates, sizes.groups, [GROUP], "inner"
        ).filter(deterministic_uniform("guide", depth, "_row") < F.col("_rate"))
        tiling_sample = checkpoint(
            # Add a placeholder row at (0, 0) per group so that no group has an empty sample.
            sample.unionByName(sample_rates, allowMissingColumns=True)
            .na.fill(0)
            .withColumn(TILE, F.monotonically_increasing_id())
        )
        task = partial(tasks.assign_tiles, layout=self.layout)
        tiled = colocate_lookup(
            filtered, tiling_sample, sizes.only("right"), task, [_TILE_FIELD]
        )
        return checkpoint(tiled.drop("_row", LOT))

    def _tile_by_tile(
        self, points: DataFrame, tiled: DataFrame, sizes: GroupSizes, depth: int
    ) -> DataFrame:
        """Search each point's home tile, then every other tile that could affect its result.

        A point's clearance is its minimum distance to any other tile, or null if there is none.
        """
        parent, clearance, point_id = (
            f"_{name}_{depth}" for name in ("parent", "clearance", "point")
        )
        measure_names = [measure.name for measure in self.measures]
        boxes = self._tile_boxes(tiled)
        events = tiled.drop(GROUP).withColumnRenamed(TILE, GROUP)

        def route_to_tiles(
            frame: DataFrame, task: Callable, *result_fields: StructField
        ) -> DataFrame:
            """Replace the group key with the tiles ``task`` selects, saving it as the parent."""
            max_radius = _greatest_or_zero(
                [F.col(measure.radius) for measure in self.measures]
            )
            task = partial(task, layout=self.layout)
            routed = colocate_lookup(
                frame.withColumn(REACH, max_radius), boxes, sizes, task, result_fields
            )
            return routed.withColumnsRenamed({GROUP: parent, TILE: GROUP}).drop(REACH)

        home_fields = _TILE_FIELD, StructField(clearance, DoubleType())
        home_queries = route_to_tiles(points, tasks.find_home_tiles, *home_fields)
        home_results = self.run(checkpoint(home_queries), events, depth + 1)
        home_results = checkpoint(
            home_results.withColumn(point_id, F.monotonically_increasing_id())
        )
        remaining_radii = {
            measure.radius: measure.remaining_reach() for measure in self.measures
        }
        is_resolved = F.col(clearance).isNull() | (
            F.col(clearance) > _greatest_or_zero(remaining_radii.values())
        )
        unresolved = home_results.filter(~is_resolved)

        pending_queries = unresolved.select(
            point_id,
            F.col(GROUP).alias(HOME),
            F.col(parent).alias(GROUP),
            *self.layout.point_columns,
            *(radius.alias(name) for name, radius in remaining_radii.items()),
        )
        sum_measures = [measure for measure in self.measures if measure.values]
        radii = {measure.radius: measure.values for measure in self.measures}
        interior_fields = (measure.field(events.schema) for measure in sum_measures)
        list_boundary_tiles = partial(tasks.list_rim_tiles, radii=radii)
        routed = checkpoint(
            route_to_tiles(
                pending_queries, list_boundary_tiles, _TILE_LIST_FIELD, *interior_fields
            )
        )
        interior_totals = routed.select(
            point_id, *(measure.name for measure in sum_measures)
        )
        search_columns = *self.layout.point_columns, *radii
        boundary_queries = routed.select(
            point_id, F.explode(GROUP).alias(GROUP), *search_columns
        )
        boundary_results = self.run(boundary_queries, events, depth + 1)

        partial_results = unresolved.select(point_id, *measure_names).union(
            boundary_results.select(point_id, *measure_names)
        )
        if sum_measures:
            partial_results = partial_results.unionByName(
                interior_totals, allowMissingColumns=True
            )
        combined = partial_results.groupBy(point_id).agg(
            *(measure.combined().alias(measure.name) for measure in self.measures)
        )
        return (
            home_results.filter(is_resolved)
            .unionByName(unresolved.drop(*measure_names).join(combined, point_id))
            .withColumn(GROUP, F.col(parent))
            .select(*points.columns, *measure_names)
        )

    def _tile_boxes(self, tiled: DataFrame) -> DataFrame:
        """Compute each tile's bounding box, totals and time bounds for any or all active events."""
        axes = [
            axis
            for names in self.layout.positions
            for axis in unit_vector(Position(*names))
        ]
        corners = [
            F.struct(
                *(agg_fn(axis).alias(f"axis_{n}") for n, axis in enumerate(axes))
            ).alias(name)
            for name, agg_fn in ((LOW, F.min), (HIGH, F.max))
        ]
        aggregates = {
            name: F.sum(name) for measure in self.measures for name in measure.values
        }
        if self.layout.time_weight:
            aggregates |= {SINCE: F.min(SINCE), UNTIL: F.max(UNTIL)}
            aggregates |= {tasks.ALL_SINCE: F.max(SINCE), tasks.ALL_UNTIL: F.min(UNTIL)}
        agg_columns = (expr.alias(name) for name, expr in aggregates.items())
        return checkpoint(tiled.groupBy(GROUP, TILE).agg(*corners, *agg_columns))


def _greatest_or_zero(miles: Iterable[Column]) -> Column:
    return F.greatest(*miles, F.lit(0.0))
