"""Sum event values within each route's detour limit, inside a single Spark task.

The positions whose distances to two endpoints sum to at most a given length form a spherical
ellipse. Its orthographic projection about its centre is exactly a planar ellipse: a unit vector
``x`` in the near hemisphere is inside if ``(x . along) ** 2 + (x . across) ** 2 <= 1``, where each
axis is divided by its semi-axis length. One matrix product can therefore test many routes against
a block of events without trigonometry. Events near the boundary fall back to the haversine formula.
"""

from __future__ import annotations

import numpy as np

from kerbside.functions.geo import EARTH_RADIUS_MILES
from kerbside.operators.proximity.sphere import haversine_miles, to_unit_vectors
from kerbside.operators.proximity.trees import BoxIndex, SearchQueries

# The ellipse test above is inconclusive when its left-hand side is within this tolerance of 1.
_BOUNDARY_TOLERANCE = 1e-6

# Rounding error stays well below ``_BOUNDARY_TOLERANCE`` unless an ellipse is extremely narrow or
# covers nearly a hemisphere.
_MIN_DETOUR_MILES = 1e-3
_MAX_MILES = 2.5 * EARTH_RADIUS_MILES

# Nodes with at most this many events are scanned directly, which is cheaper than descending.
_BLOCK_EVENTS = 192

# Route batch sizes for tree traversal and for block scans. Both limit memory use.
_ROUTES_PER_TRAVERSAL = 12_000
_ROUTES_PER_STEP = 192


def is_detour_query(queries: SearchQueries, index: BoxIndex) -> bool:
    """Return whether the queries have no time filter and two legs sharing one event position."""
    return queries.at is None and (len(queries.places), len(index.items.places)) == (
        2,
        1,
    )


def detour_totals(
    routes: SearchQueries, index: BoxIndex, values: np.ndarray
) -> np.ndarray:
    """Compute the same sums as ``index.totals``, falling back to it for unusable ellipses."""
    direct_miles = haversine_miles(routes.places[:1], routes.places[1:])
    is_usable = (direct_miles + _MIN_DETOUR_MILES <= routes.radius) & (
        routes.radius <= _MAX_MILES
    )
    sums = index.totals(
        routes._replace(root=np.where(is_usable, -1, routes.root)), values
    )

    # Batch routes at similar latitudes together, since they visit the same nodes.
    order = np.lexsort((routes.places[:, 0].sum(axis=0), routes.root))
    order = order[(is_usable & (routes.root >= 0))[order]]
    for start in range(0, order.size, _ROUTES_PER_TRAVERSAL):
        route_ids = order[start : start + _ROUTES_PER_TRAVERSAL]
        batch = SearchQueries(
            *(field if field is None else field.take(route_ids, -1) for field in routes)
        )
        axes = _ellipse_axes(batch.vectors, direct_miles[route_ids], batch.radius)
        sums[:, route_ids] = _traverse_index(batch, axes, index, values)
    return sums


def _traverse_index(
    routes: SearchQueries, axes: np.ndarray, index: BoxIndex, values: np.ndarray
) -> np.ndarray:
    """Sum the nodes fully inside each ellipse and descend into those on its boundary.

    Routes must be sorted by root.
    """
    positions = np.empty((1, 3, index.order.size))
    positions[..., index.rows] = index.items.places
    node_totals = index.fold(np.add, values)
    sums = np.zeros((len(values), routes.root.size))
    roots, root_offsets = np.unique(routes.root, return_index=True)
    stack = list(zip(roots, np.split(np.arange(routes.root.size), root_offsets[1:])))
    (low,), (high,) = index.box
    while stack:
        node, route_ids = stack.pop()
        contains, may_overlap = _test_box(
            axes.take(route_ids, -1), low[:, node], high[:, node]
        )
        if contains.any():
            sums[:, route_ids[contains]] += node_totals[:, node, None]
        if not (route_ids := route_ids[may_overlap]).size:
            continue
        if index.size[node] > _BLOCK_EVENTS:
            stack += [(index.left[node], route_ids), (index.left[node] + 1, route_ids)]
        else:
            rows = index.order[index.start[node] :][: index.size[node]]
            sums[:, route_ids] += _block_totals(
                routes, axes, route_ids, positions[..., rows], values[:, rows]
            )
    return sums


def _block_totals(
    routes: SearchQueries,
    axes: np.ndarray,
    route_ids: np.ndarray,
    positions: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Compute the sums for ``route_ids`` by testing every event in a small block."""
    (vectors,), sums = to_unit_vectors(positions), []
    for start in range(0, route_ids.size, _ROUTES_PER_STEP):
        batch_ids = route_ids[start : start + _ROUTES_PER_STEP]
        inside, near_boundary = _test_vectors(axes.take(batch_ids, -1), vectors)
        if near_boundary.any():
            event, route = np.nonzero(near_boundary)
            miles = haversine_miles(
                routes.places[..., batch_ids[route]], positions[..., event]
            )
            inside[event, route] = miles <= routes.radius[batch_ids[route]]
        sums.append(values @ inside.astype(float))
    return np.hstack(sums)


def _ellipse_axes(
    endpoints: np.ndarray, direct_miles: np.ndarray, max_miles: np.ndarray
) -> np.ndarray:
    """Return the scaled major axes, scaled minor axes and centres as (3 vectors, 3, ellipses)."""
    start, end = endpoints
    centre = _normalize_vectors(start + end)
    # Coincident endpoints give a circle, so any axis direction works.
    fallback_axis = np.eye(3)[:, np.abs(centre).argmin(axis=0)]
    across = _normalize_vectors(
        np.cross(
            centre, np.where(direct_miles > 1e-8, end - start, fallback_axis), axis=0
        )
    )
    along = np.cross(across, centre, axis=0)
    major, focal = (
        np.sin(miles / (2 * EARTH_RADIUS_MILES)) for miles in (max_miles, direct_miles)
    )
    minor = np.sqrt((major**2 - focal**2) / (1 - focal**2))
    return np.array([along / major, across / minor, centre])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=0)


def _test_box(axes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Return masks for the ellipses that contain a box and for the others that may overlap it."""
    centre = (low + high) / 2 @ axes
    half_extent = (high - low) / 2 @ np.abs(axes)
    offset = np.abs(centre[:2])
    lower_bound = np.square(np.maximum(offset - half_extent[:2], 0)).sum(axis=0)
    upper_bound = np.square(offset + half_extent[:2]).sum(axis=0)
    contains = (upper_bound < 1 - _BOUNDARY_TOLERANCE) & (centre[2] > half_extent[2])
    return contains, ~contains & (lower_bound <= 1 + _BOUNDARY_TOLERANCE) & (
        centre[2] > -half_extent[2]
    )


def _test_vectors(axes: np.ndarray, vectors: np.ndarray) -> tuple:
    """Return (vectors, ellipses) masks for pairs definitely inside and pairs near the boundary."""
    along, across, height = vectors.T @ axes
    squared_norm = np.square(along, out=along)
    squared_norm += np.square(across, out=across)
    is_candidate = (squared_norm <= 1 + _BOUNDARY_TOLERANCE) & (height > 0)
    inside = is_candidate & (squared_norm < 1 - _BOUNDARY_TOLERANCE)
    return inside, is_candidate ^ inside
