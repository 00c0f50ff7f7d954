"""Test sums over events within a route detour against brute-force haversine on synthetic points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from kerbside.operators.proximity import sphere
from kerbside.operators.proximity.match import GROUP
from kerbside.operators.proximity.tasks import TaskLayout, total_structs
from kerbside.plans import exposure
from tests.made_up import (
    EDGE_CASE_COORDINATES,
    TAXI_STAND_LOCATION,
    accident,
    trip,
    write_tables,
)

LAYOUT = TaskLayout((("lat_0", "lon_0"), ("lat_1", "lon_1")), None)


def sample_points(rng, centre: tuple, count: int, spreads: list[float]) -> np.ndarray:
    offsets = rng.normal(0, rng.choice(spreads, count), (2, count))
    return np.array(centre)[:, None] + offsets


def table(starts: np.ndarray, ends: np.ndarray, groups: int = 1) -> pa.Table:
    group_ids = np.sort(np.arange(starts.shape[1]) % groups)
    return pa.table([group_ids, *starts, *ends], [GROUP, *LAYOUT.point_columns])


def straight_miles(routes: pa.Table) -> np.ndarray:
    endpoints = LAYOUT.places(routes)
    return sphere.haversine_miles(endpoints[:1], endpoints[1:])


def brute_force_distances(routes: pa.Table, events: pa.Table) -> np.ndarray:
    starts = LAYOUT.places(routes)[..., None]
    ends = LAYOUT.places(events)[..., None, :]
    same_group = routes[GROUP].to_numpy()[:, None] == events[GROUP].to_numpy()
    return np.where(same_group, sphere.haversine_miles(starts, ends), np.inf)


def sum_matched_row_numbers(
    routes: pa.Table, events: pa.Table, max_miles: np.ndarray
) -> list[float]:
    numbered = events.append_column("number", [np.arange(1.0, events.num_rows + 1)])
    (batch,) = LAYOUT.batches(routes.append_column("reach", [max_miles]), numbered)
    return total_structs(batch, "reach", ["number"]).field("number").to_pylist()


def assert_matches_brute_force(
    routes: pa.Table, events: pa.Table, max_miles: np.ndarray
) -> None:
    expected = (
        brute_force_distances(routes, events) <= max_miles[:, None]
    ) @ np.arange(1, events.num_rows + 1)
    assert sum_matched_row_numbers(routes, events, max_miles) == expected.tolist()


@pytest.mark.parametrize("centre", [TAXI_STAND_LOCATION, (0.0, 180.0), (90.0, 0.0)])
@pytest.mark.parametrize("detour", [np.nan, -1, 0, 0.001, 0.1, 5, 9_000, 22_000])
def test_matches_brute_force_across_detours_and_locations(centre, detour):
    rng = np.random.default_rng(1)
    spreads = [0, 1e-12, 1e-9, 0.001, 0.02, 0.02, 100]
    antipode = (-centre[0], centre[1] - 180)
    sites = np.hstack(
        [sample_points(rng, point, 1_000, spreads) for point in (centre, antipode)]
    )
    sites = rng.permutation(sites, axis=1)
    routes = table(
        *(sample_points(rng, centre, 900, spreads) for _ in range(2)), groups=3
    )
    assert_matches_brute_force(
        routes, table(sites, sites, groups=2), straight_miles(routes) + detour
    )


@pytest.mark.parametrize("spread", [0.0001, 0.02, 30])
def test_distance_threshold_is_inclusive_and_exact(spread):
    rng = np.random.default_rng(2)
    starts, ends, sites = (
        sample_points(rng, TAXI_STAND_LOCATION, 600, [spread]) for _ in range(3)
    )
    routes = table(starts, ends)
    events = table(sites, sites)
    boundary_miles = brute_force_distances(routes, events).diagonal().copy()
    assert_matches_brute_force(routes, events, boundary_miles)
    assert_matches_brute_force(routes, events, np.nextafter(boundary_miles, 0))


@pytest.mark.parametrize("events", [500, 50_000])
def test_great_circle_computations_do_not_scale_with_event_count(monkeypatch, events):
    rng = np.random.default_rng(3)
    batch_sizes = []
    arc_miles = sphere._arc_miles
    starts, ends, sites = (
        sample_points(rng, TAXI_STAND_LOCATION, n, [0.02]) for n in (200, 200, events)
    )
    routes = table(starts, ends)
    max_miles = straight_miles(routes) + 0.1

    def arc_miles_spy(haversines):
        batch_sizes.append(haversines.size)
        return arc_miles(haversines)

    monkeypatch.setattr(sphere, "_arc_miles", arc_miles_spy)
    assert sum(sum_matched_row_numbers(routes, table(sites, sites), max_miles)) > 0
    assert sum(batch_sizes) < 2 * routes.num_rows


def test_handles_nulls_duplicate_ids_and_zero_length_routes(spark, tmp_path):
    invalid_trips = [
        trip(4, at=None),
        trip(5, start=(None, None)),
        trip(6, end=(0.0, 0.0)),
    ]
    data_dir = write_tables(
        tmp_path,
        trips=[
            trip(1),
            trip(1),
            trip(2, end=TAXI_STAND_LOCATION),
            trip(3, start=(9, 9), end=(9, 8)),
            *invalid_trips,
        ],
        accidents=[
            *[accident(1, killed=1, injured=2)] * 2,
            accident(2, place=(40.755, -73.975), killed=None, injured=None),
            accident(3, accident_date=None),
            *(accident(4, place=point) for point in EDGE_CASE_COORDINATES),
        ],
    )
    actual = exposure.accidents_along_route(spark, data_dir).drop("straight_miles")
    assert sorted(actual.collect()) == [
        (1, 3, 2, 4),
        (1, 3, 2, 4),
        (2, 2, 2, 4),
        (3, 0, 0, 0),
    ]
