"""Vectorised great-circle distances and distance bounds for NumPy arrays within a task.

The first two axes of a position array have shape (legs, 3). Each position is either a unit vector
or (latitude, longitude, cos(latitude)), as built by ``places``. Distances are summed over the legs.
"""

from __future__ import annotations

import numpy as np

from kerbside.functions.geo import EARTH_RADIUS_MILES

# Padding for chord-length bounds on the unit sphere, well above any floating-point error.
_CHORD_TOLERANCE = 1e-11


def places(degrees: np.ndarray) -> np.ndarray:
    return np.concatenate([degrees, np.cos(np.radians(degrees[:, :1]))], axis=1)


def to_unit_vectors(coords: np.ndarray) -> np.ndarray:
    lat = np.radians(coords[:, 0])
    lon = np.radians(coords[:, 1])
    cos_lat = coords[:, 2]
    return np.stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)], axis=1)


def haversine_miles(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the haversine distance in miles. Mirrored coordinates give exactly equal results."""
    sin_sq = np.sin((end[:, :2] - start[:, :2]) * (np.pi / 360)) ** 2
    return _arc_miles(np.abs(sin_sq[:, 0] + start[:, 2] * end[:, 2] * sin_sq[:, 1]))


def distance_lower_bound(
    start: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from unit vectors to any point in a bounding box."""
    offsets = np.maximum(start, low)
    np.minimum(offsets, high, out=offsets)
    offsets -= start
    return _chord_to_miles(np.maximum(_vector_norms(offsets) - _CHORD_TOLERANCE, 0.0))


def distance_bounds(
    start: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper distance bounds from unit vectors to any point in a bounding box."""
    if len(start) > len(low):
        return _detour_bounds(start, low, high)
    max_chords = _vector_norms(np.maximum(start - low, high - start)) + _CHORD_TOLERANCE
    return distance_lower_bound(start, low, high), _chord_to_miles(max_chords)


def _detour_bounds(start: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Compute ``distance_bounds`` for multiple legs that share an endpoint in one bounding box.

    Between the start points, lengthening one leg shortens another, which per-leg bounds would miss.
    The total distance is convex, so it is bounded below by its tangent plane at the box centre, and
    above by that plane plus the maximum curvature term of the legs within the box.
    """
    half_extent = (high - low) / 2 + _CHORD_TOLERANCE
    offsets = (low + high) / 2 - start
    chords = np.maximum(_vector_norms(offsets), 1e-100)
    radius = _vector_norms(half_extent)
    slopes = EARTH_RADIUS_MILES / np.sqrt(np.maximum(1 - chords * chords / 4, 1e-16))
    gradient = (offsets * (slopes / chords)[:, None]).sum(axis=0)
    linear_term = (np.abs(gradient) * half_extent[0]).sum(
        axis=0
    ) + _CHORD_TOLERANCE * slopes.sum(axis=0)
    curvature_term = np.minimum(radius * radius / (2 * chords), 2 * radius)
    upper_base = _chord_to_miles(chords + radius) + (
        slopes * (curvature_term - radius)
    ).sum(axis=0)
    # The upper bound does not hold for a box that may reach the antipode.
    upper_base[(chords + radius > 2).any(axis=0)] = np.inf
    return _chord_to_miles(chords) - linear_term, upper_base + linear_term


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _chord_to_miles(chords: np.ndarray) -> np.ndarray:
    return _arc_miles(chords * chords / 4)


def _arc_miles(haversines: np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_MILES
        * np.arcsin(np.fmin(np.sqrt(haversines), 1.0)).sum(axis=0)
    )
