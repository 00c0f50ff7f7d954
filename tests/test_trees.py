"""Tests for the per-task spatial index against brute-force haversine. Does not require Spark."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.operators.proximity import sphere
from kerbside.operators.proximity.trees import BoxIndex, IndexItems, SearchQueries

DEGREES = st.floats(-500, 500)
DEGREE_OFFSETS = st.floats(-1, 1) | DEGREES

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=100
)


def reference_haversine_miles(
    lat1: float, lon1: float, lat2: float, lon2: float
) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(angle) / 2) ** 2 for angle in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * lon_term
    )
    return 2 * 3959 * math.asin(math.sqrt(min(abs(haversine), 1)))


def make_single_point(latitude: float, longitude: float) -> np.ndarray:
    return sphere.places(np.array([[[latitude], [longitude]]]))


@given(DEGREES, DEGREES, DEGREE_OFFSETS, DEGREE_OFFSETS)
@deterministic_settings
def test_haversine_matches_reference_and_is_symmetric(lat, lon, dlat, dlon):
    start = make_single_point(lat, lon)
    end = make_single_point(lat + dlat, lon + dlon)
    (miles,) = sphere.haversine_miles(start, end)
    assert miles == pytest.approx(
        reference_haversine_miles(lat, lon, lat + dlat, lon + dlon), rel=1e-14
    )
    assert sphere.haversine_miles(end, start) == miles


class SpatialScenario:
    """Random items and queries (clustered, coincident and scattered) with pairwise distances."""

    def __init__(
        self,
        seed: int,
        leg_counts: tuple[int, int],
        has_time_bounds: bool,
        radius: float,
    ):
        self.random = rng = np.random.default_rng(seed)
        num_items, num_queries = rng.integers(1, 600), 80
        centre = rng.choice([[40.7, -74.0], [0.0, 180.0], [90.0, 0.0]])[:, None]
        item_coords, query_coords = (
            self._places(centre, *shape)
            for shape in zip(leg_counts, (num_items, num_queries))
        )
        item_groups = rng.integers(0, 2, num_items)
        query_groups = rng.integers(0, 3, num_queries)
        valid_from = rng.integers(0, 9, num_items) / 10
        query_times = rng.integers(0, 12, num_queries) / 10
        valid_to = valid_from + rng.integers(0, 4, num_items) / 10

        vectors = sphere.to_unit_vectors(item_coords)
        time_bounds = (valid_from, valid_to) if has_time_bounds else (None, None)
        self.index = BoxIndex(
            item_groups,
            np.vstack(vectors),
            IndexItems(vectors, vectors, *time_bounds, item_coords),
        )
        self.probes = SearchQueries(
            self.index.roots(query_groups),
            np.full(num_queries, radius),
            query_coords,
            sphere.to_unit_vectors(query_coords),
            query_times if has_time_bounds else None,
        )
        miles = sphere.haversine_miles(
            query_coords[..., None], item_coords[..., None, :]
        )
        is_match = (query_groups[:, None] == item_groups) & (miles <= radius)
        if has_time_bounds:
            is_match &= (valid_from <= query_times[:, None]) & (
                query_times[:, None] <= valid_to
            )
        self.miles = np.where(is_match, miles, np.inf)

    def _places(self, centre: np.ndarray, num_legs: int, count: int) -> np.ndarray:
        stddev = self.random.choice([0, 0.01, 0.01, 0.1, 100], count)
        return sphere.places(
            centre + self.random.normal(0, stddev, (num_legs, 2, count)).round(3)
        )


def given_scenarios(*radii: float):
    leg_counts = st.sampled_from([(1, 1), (2, 2), (1, 2)])
    return given(
        st.builds(
            SpatialScenario,
            st.integers(0),
            leg_counts,
            st.booleans(),
            st.sampled_from(radii),
        )
    )


@pytest.mark.parametrize("k", [1, 5, 40])
@given_scenarios(0.0, 0.5, math.inf)
@deterministic_settings
def test_nearest_matches_brute_force(k, scenario):
    _, item_indices = scenario.index.nearest(scenario.probes, k)
    for actual, miles in zip(item_indices, scenario.miles):
        expected = [
            i for i in np.argsort(miles, kind="stable")[:k] if miles[i] < np.inf
        ]
        assert actual[actual >= 0].tolist() == expected


@given_scenarios(math.inf)
@deterministic_settings
def test_approximate_nearest_is_within_tolerance(scenario):
    approx_miles, item_indices = scenario.index.nearest(
        scenario.probes, 5, share=0.5, slack_miles=0.1
    )
    for actual, is_match, miles in zip(approx_miles, item_indices >= 0, scenario.miles):
        exact_miles = np.sort(miles[miles < np.inf])[:5]
        assert is_match.sum() == exact_miles.size
        assert (actual[is_match] <= 1.5 * exact_miles + 0.1).all()


@given_scenarios(0.0, 0.5, 9_000.0, math.inf)
@deterministic_settings
def test_within_matches_brute_force(scenario):
    query_indices, item_indices, _ = scenario.index.within(scenario.probes)
    assert sorted(zip(query_indices, item_indices)) == list(
        zip(*np.nonzero(scenario.miles < np.inf))
    )


@given_scenarios(0.0, 0.5, 2.0, 10.0, 9_000.0, 22_000.0)
@deterministic_settings
def test_totals_match_brute_force(scenario):
    values = scenario.random.integers(0, 9, (2, scenario.miles.shape[1])).astype(float)
    expected = values @ (scenario.miles < np.inf).T
    assert scenario.index.totals(scenario.probes, values).tolist() == expected.tolist()
