"""Executor-side proximity functions that operate on Arrow tables of points and events."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa

from kerbside.operators.proximity.ellipses import is_detour_query, detour_totals
from kerbside.operators.proximity.match import AT, GROUP, NO_GROUP, SINCE, UNTIL
from kerbside.operators.proximity.sphere import distance_bounds, places, to_unit_vectors
from kerbside.operators.proximity.trees import (
    BoxIndex,
    KDForest,
    IndexItems,
    SearchQueries,
)

TILE = "_tile"
LOW = "_low"
HIGH = "_high"
LOT = "_lot"
REACH = "_reach"
HOME = "_home"
ALL_SINCE = "_all_since"
ALL_UNTIL = "_all_until"

# Search batch size: large enough to amortise NumPy overhead, small enough to fit in the CPU cache.
_POINTS_PER_BATCH = 32_768

# Maximum number of (point, tile) pairs evaluated per routing batch.
_MAX_ROUTED_PAIRS = 2_000_000

# About half a millimetre, scaled to the unit sphere. Events are jittered by up to this much during
# tile assignment, so that many events at identical coordinates can still be split across tiles.
JITTER = 1e-10


@dataclass(frozen=True)
class TaskLayout:
    """A task's coordinate columns and the weight given to time when partitioning events."""

    positions: tuple[tuple[str, str], ...]
    time_weight: float | None

    @property
    def point_columns(self) -> list[str]:
        names = [name for position in self.positions for name in position]
        return [*names, AT] if self.time_weight else names

    def places(self, table: pa.Table) -> np.ndarray:
        return places(
            np.array(
                [
                    [_column_to_numpy(table, name) for name in leg]
                    for leg in self.positions
                ]
            )
        )

    def times(self, table: pa.Table, *names: str) -> list[np.ndarray | None]:
        return [
            _column_to_numpy(table, name) if self.time_weight else None
            for name in names
        ]

    def axes(self, table: pa.Table, vectors: np.ndarray) -> np.ndarray:
        times = self.times(table, SINCE, UNTIL) if self.time_weight else []
        return np.vstack([*vectors, *(time * self.time_weight for time in times)])

    def index(self, table: pa.Table) -> BoxIndex:
        """Build a spatial index over event positions or tile bounding boxes."""
        if LOW in table.column_names:
            coords = None
            low, high = _deduplicate_legs(
                _box_corners(table, LOW), _box_corners(table, HIGH)
            )
        else:
            (coords,) = _deduplicate_legs(self.places(table))
            low = high = to_unit_vectors(coords)
        items = IndexItems(low, high, *self.times(table, SINCE, UNTIL), coords)
        return BoxIndex(
            _column_to_numpy(table, GROUP), self.axes(table, (low + high) / 2), items
        )

    def batches(
        self, points: pa.Table, items: pa.Table, size: int = _POINTS_PER_BATCH
    ) -> Iterator[PointBatch]:
        """Index ``items`` once and yield batches of points ordered by group."""
        if not items.num_rows:
            # The index needs at least one row. An all-null row has no group, so it never matches.
            items = pa.table(
                {field.name: pa.nulls(1, field.type) for field in items.schema}
            )
        index = self.index(items)
        order = np.argsort(_column_to_numpy(points, GROUP), kind="stable")
        for start in range(0, points.num_rows, size):
            rows = points.take(order[start : start + size])
            roots = index.roots(_column_to_numpy(rows, GROUP))
            coords = self.places(rows)
            queries = SearchQueries(
                roots, None, coords, to_unit_vectors(coords), *self.times(rows, AT)
            )
            yield PointBatch(rows, items, index, queries)


@dataclass(frozen=True)
class PointBatch:
    """A batch of query points and the spatial index to search."""

    points: pa.Table
    items: pa.Table
    index: BoxIndex
    probes: SearchQueries

    def reaching(self, radius: str) -> SearchQueries:
        """Return the queries with their search radii taken from the ``radius`` column."""
        return self.probes._replace(radius=_column_to_numpy(self.points, radius))

    def distinct(self, names: Sequence[str]) -> tuple[PointBatch, np.ndarray]:
        """Deduplicate points on the given columns; return the new batch and the inverse indices."""
        keys = np.rec.fromarrays(
            [_column_to_numpy(self.points, name) for name in names]
        )
        buffers = [None, pa.py_buffer(keys.tobytes())]
        packed_keys = pa.Array.from_buffers(
            pa.binary(keys.itemsize), keys.size, buffers
        )
        inverse_idx = packed_keys.dictionary_encode().indices.to_numpy()
        unique_idx = np.empty(inverse_idx.max() + 1, np.int64)
        unique_idx[inverse_idx] = np.arange(inverse_idx.size)
        queries = SearchQueries(
            *(
                field if field is None else field.take(unique_idx, -1)
                for field in self.probes
            )
        )
        return (
            PointBatch(self.points.take(unique_idx), self.items, self.index, queries),
            inverse_idx,
        )

    def lists(self, point_idx: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per point. They must be sorted by ``point_idx``."""
        offsets = np.searchsorted(point_idx, np.arange(self.points.num_rows + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _box_corners(table: pa.Table, name: str) -> np.ndarray:
    corners = np.array([field.to_numpy() for field in table[name].flatten()])
    return corners.reshape(-1, 3, table.num_rows)


def _deduplicate_legs(*arrays: np.ndarray) -> list[np.ndarray]:
    """Keep a single leg if all legs end at the same positions, as they do for a detour."""
    all_legs_equal = all((array == array[:1]).all() for array in arrays)
    return [array[:1] if all_legs_equal else array for array in arrays]


def nearest_lists(
    batch: PointBatch,
    radius: str,
    k: int,
    carry: Sequence[str],
    keep_ties: bool,
    tolerance: tuple[float, float],
) -> pa.Array:
    """Return each point's nearest events as a list of structs of miles and ``carry`` columns."""
    miles, rows = batch.index.nearest(batch.reaching(radius), k, *tolerance)
    if keep_ties:
        point_idx, rows, miles = batch.index.within(
            batch.probes._replace(radius=miles[:, -1])
        )
    else:
        is_match = rows >= 0
        point_idx, rows, miles = (
            np.nonzero(is_match)[0],
            rows[is_match],
            miles[is_match],
        )
    fields = [batch.items[name].take(rows).combine_chunks() for name in carry]
    events = pa.StructArray.from_arrays([pa.array(miles), *fields], ["miles", *carry])
    return batch.lists(point_idx, events)


def total_structs(batch: PointBatch, radius: str, values: Sequence[str]) -> pa.Array:
    """Sum the ``values`` columns over the events within each point's radius."""
    columns = np.array([_column_to_numpy(batch.items, name) for name in values])
    queries = batch.reaching(radius)
    if is_detour_query(queries, batch.index):
        sums = detour_totals(queries, batch.index, columns)
    else:
        sums = batch.index.totals(queries, columns)
    return pa.StructArray.from_arrays(list(sums), list(values))


def measure_points(
    points: pa.Table,
    events: pa.Table,
    layout: TaskLayout,
    order_by: Sequence[str],
    measures: Sequence[tuple[str, str, Callable[[PointBatch, str], pa.Array]]],
) -> Iterator[pa.Table]:
    """Append one column for each (name, radius column, function) in ``measures``.

    Identical queries, such as a day's pickups at a taxi stand, are deduplicated before the search.
    """
    if order_by:
        events = events.sort_by([(name, "ascending") for name in order_by])
    query_columns = [
        GROUP,
        *layout.point_columns,
        *(radius for _, radius, _ in measures),
    ]
    for batch in layout.batches(points, events.combine_chunks()):
        result = batch.points
        unique_batch, inverse_idx = batch.distinct(query_columns)
        for name, radius, compute in measures:
            result = result.append_column(
                name, compute(unique_batch, radius).take(inverse_idx)
            )
        yield result


def assign_tiles(
    events: pa.Table, guide: pa.Table, layout: TaskLayout
) -> Iterator[pa.Table]:
    """Append each event's tile: its leaf in a k-d tree over ``guide``, a sample of its group."""

    def compute_jittered_axes(table: pa.Table) -> np.ndarray:
        vectors = to_unit_vectors(layout.places(table))
        return layout.axes(table, vectors) + JITTER * _column_to_numpy(table, LOT)

    guide = guide.sort_by(TILE)
    forest = KDForest(_column_to_numpy(guide, GROUP), compute_jittered_axes(guide))
    leaf = forest.leaves(
        forest.roots(_column_to_numpy(events, GROUP)), compute_jittered_axes(events)
    )
    tiles = _column_to_numpy(guide, TILE)[forest.order[forest.start[leaf]]]
    yield events.append_column(TILE, pa.array(tiles))


def find_home_tiles(
    points: pa.Table, tiles: pa.Table, layout: TaskLayout
) -> Iterator[pa.Table]:
    """Append each point's home (nearest) tile and its distance in miles to the second nearest."""
    for batch in layout.batches(points, tiles):
        miles, rows = batch.index.nearest(batch.reaching(REACH), k=2)
        home_tiles = batch.items[TILE].take(pa.array(rows[:, 0], mask=rows[:, 0] < 0))
        clearance = pa.array(
            np.where(rows[:, 1] < 0, np.nan, miles[:, 1]), from_pandas=True
        )
        result = batch.points.append_column(TILE, home_tiles.fill_null(NO_GROUP))
        yield result.append_column("clearance", clearance)


def list_rim_tiles(
    points: pa.Table,
    tiles: pa.Table,
    layout: TaskLayout,
    radii: Mapping[str, Sequence[str]],
) -> Iterator[pa.Table]:
    """Append each point's boundary tiles to scan and interior tile sums, excluding its home tile.

    ``radii`` maps each radius column to the columns summed within it, or to an empty sequence if
    individual events are needed. A tile needs no scan if every radius fully covers or excludes it.
    """
    for batch in layout.batches(
        points, tiles, 1 + _MAX_ROUTED_PAIRS // (tiles.num_rows + 1)
    ):
        point_idx, rows, _ = batch.index.within(batch.reaching(REACH))
        is_other_tile = (
            _column_to_numpy(batch.items, TILE)[rows]
            != _column_to_numpy(batch.points, HOME)[point_idx]
        )
        point_idx, rows = point_idx[is_other_tile], rows[is_other_tile]
        box = _deduplicate_legs(
            _box_corners(batch.items, LOW), _box_corners(batch.items, HIGH)
        )
        min_miles, max_miles = distance_bounds(
            batch.probes.vectors.take(point_idx, -1), *(c.take(rows, -1) for c in box)
        )
        if layout.time_weight:
            valid_from, valid_to = layout.times(batch.items, ALL_SINCE, ALL_UNTIL)
            query_time = batch.probes.at[point_idx]
            max_miles[
                (query_time < valid_from[rows]) | (valid_to[rows] < query_time)
            ] = np.inf

        radius_limits = {
            radius: _column_to_numpy(batch.points, radius)[point_idx]
            for radius in radii
        }
        is_boundary = np.zeros(point_idx.size, bool)
        for radius, limit in radius_limits.items():
            is_boundary |= (min_miles <= limit) & (
                (max_miles > limit) | (not radii[radius])
            )
        boundary_tiles = batch.items[TILE].take(rows[is_boundary]).combine_chunks()
        result = batch.points.append_column(
            TILE, batch.lists(point_idx[is_boundary], boundary_tiles)
        )
        for radius, values in filter(itemgetter(1), radii.items()):
            is_interior = ~is_boundary & (max_miles <= radius_limits[radius])
            tile_sums = (
                _column_to_numpy(batch.items, name)[rows[is_interior]]
                for name in values
            )
            sums = [
                np.bincount(point_idx[is_interior], weights, result.num_rows)
                for weights in tile_sums
            ]
            result = result.append_column(
                "inner", pa.StructArray.from_arrays(sums, list(values))
            )
        yield result


def as_group_function(
    task: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    keys: Sequence[str],
    schema: pa.Schema,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Wrap ``task`` for a cogrouped ``applyInArrow``, dropping ``keys`` from both inputs."""

    def process_cogroup(left, right):
        # Workers are reused, and Arrow's pool would otherwise retain memory freed by earlier calls.
        pa.default_memory_pool().release_unused()
        if not left.num_rows:
            return schema.empty_table()
        left, right = (side.drop_columns(list(keys)) for side in (left, right))
        # Points with missing coordinates pass through as NaN. They have no tree and match nothing.
        with np.errstate(invalid="ignore", over="ignore"):
            chunks = [
                chunk.rename_columns(schema.names).cast(schema)
                for chunk in task(left, right)
            ]
        return pa.concat_tables(chunks)

    return process_cogroup
