"""Tests for traffic at pickup: hour and task boundaries, edge-case rows and shuffle volume."""

from __future__ import annotations

from datetime import timedelta
from itertools import product

import pytest

from kerbside import settings
from kerbside.operators import running
from kerbside.plans.traffic import traffic_at_pickup
from kerbside.plans.traffic_sql import TRAFFIC_AT_PICKUP
from tests.comparison import assert_matches_sql
from tests.made_up import NOON, trip, write_tables


@pytest.fixture
def ranged_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame that is range-partitioned."""
    row_counts = []
    original_in_ranges = running._in_ranges

    def spy_in_ranges(df, *args):
        row_counts.append(df.count())
        return original_in_ranges(df, *args)

    monkeypatch.setattr(running, "_in_ranges", spy_in_ranges)
    return row_counts


def test_trips_at_hour_boundaries_are_counted_across_tasks(
    spark, tmp_path, configure, ranged_rows
):
    configure(settings.MAX_ROWS_PER_TASK, 200)
    boundary_cases = product(range(6), (-1, 0, 1), (0, 1, 3_599, 3_600, 10_800))
    trips = [
        trip(n, NOON + timedelta(hours=hour, microseconds=offset), seconds=seconds)
        for n, (hour, offset, seconds) in enumerate(boundary_cases)
    ]
    data_dir = write_tables(tmp_path, trips=trips)
    result_df = traffic_at_pickup(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result_df, TRAFFIC_AT_PICKUP, data_dir)
    assert plan.count("- Exchange ") == 2
    assert sum(ranged_rows) < 20


def test_only_events_in_skewed_hours_are_range_partitioned(
    spark, tmp_path, configure, ranged_rows
):
    configure(settings.MAX_ROWS_PER_TASK, 300)
    evenly_spaced_trips = [
        trip(-n, NOON + timedelta(minutes=7 * (n - 150))) for n in range(1, 300)
    ]
    data_dir = write_tables(
        tmp_path, trips=[*evenly_spaced_trips, *map(trip, range(100))]
    )
    assert_matches_sql(traffic_at_pickup(spark, data_dir), TRAFFIC_AT_PICKUP, data_dir)
    assert 600 < sum(ranged_rows) < 800


def test_handles_nulls_and_duplicate_ids(spark, tmp_path):
    after_5_min = NOON + timedelta(minutes=5)
    after_12_min = NOON + timedelta(minutes=12)
    trips = [
        trip(1),
        *[trip(2, after_12_min)] * 2,
        *[trip(3, at=None)] * 2,
        trip(4, after_5_min, start=(None, None)),
        trip(5, after_5_min, dropoff_datetime=None),
        trip(None, after_5_min, trip_distance=None),
    ]
    result_df = traffic_at_pickup(spark, write_tables(tmp_path, trips=trips))
    assert result_df.orderBy("trip_id").collect() == [
        (None, 1, 0, None),
        (1, 0, 0, None),
        # Metrics are summed across rows that have the same ID and a non-null pickup time.
        (2, 2, 2, pytest.approx(9.0)),
        *[(3, None, None, None)] * 2,
        (4, 1, None, None),
        (5, 1, 0, None),
    ]
