"""Tests for nearest-event and radius joins: handwritten cases, and tiled search vs. brute force."""

from __future__ import annotations

import random
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import settings
from kerbside.functions.geo import Position
from kerbside.operators.proximity import Match, colocation, nearest_events
from kerbside.operators.proximity.colocation import colocate, split_groups_by_size
from kerbside.operators.proximity.match import GROUP
from kerbside.operators.proximity.search import ProximitySearch
from kerbside.plans import (
    baselines,
    baselines_sql,
    enrichment,
    enrichment_sql,
    exposure,
    exposure_sql,
)
from kerbside.plans.records_sql import candidate_pairs_sql
from kerbside.sources.tables import read_trips
from kerbside.streaming import trips, trips_sql
from tests.comparison import assert_matches_sql, run_sql_to_pandas
from tests.made_up import NOON, accident, trip, write_tables

MILES_PER_DEGREE = 69.097585
ORIGIN = (0.0, 0.0)


@pytest.fixture(scope="module")
def ties(tmp_path_factory) -> str:
    """Write a dataset with one trip and accidents 1, 1, 2, 3, 3, 3 and 9 degrees away."""
    locations = [(0, 1), (0, -1), (2, 0), (3, 0), (0, 3), (0, 3), (0, 9)]
    accident_ids = [20, 10, 30, 60, 50, 40, 70]
    rows = [
        accident(n, place=location, injured=n)
        for n, location in zip(accident_ids, locations)
    ]
    data_dir = tmp_path_factory.mktemp("ties")
    return write_tables(data_dir, trips=[trip(1, start=ORIGIN)], accidents=rows)


def test_ties_are_broken_by_lowest_id(spark, ties):
    rows = enrichment.nearest_accidents(spark, ties).orderBy("distance_rank").collect()
    assert [row.accident_id for row in rows] == [10, 20, 30, 40, 50]
    assert rows[0].pickup_to_accident == pytest.approx(MILES_PER_DEGREE)


def test_rank_with_ties_keeps_all_tied_accidents(spark, ties):
    rows = (
        enrichment.nearest_accidents_with_ties(spark, ties)
        .orderBy("accident_id")
        .collect()
    )
    assert [row.distance_rank for row in rows] == [1, 1, 3, 4, 4, 4]


def test_rank_with_ties_can_return_more_than_k_rows(spark, ties):
    rows = enrichment.nearest_accidents_with_ties(spark, ties, k=1).collect()
    assert {row.accident_id for row in rows} == {10, 20}


def test_rank_with_ties_leaves_skipped_slots_null(spark, ties):
    (row,) = enrichment.enrich_with_shared_ranks(spark, ties).collect()
    injured = [row[f"number_of_persons_injured_{slot}"] for slot in range(1, 6)]
    assert injured == [10, None, 30, 40, None]
    assert not row.is_complete


def test_slots_are_in_numeric_order_and_padded_with_nulls(spark, ties):
    enriched_df = enrichment.enrich_trips_with_accidents(spark, ties, k=11)
    assert enriched_df.columns[8:19] == [
        f"pickup_to_accident_{slot}" for slot in range(1, 12)
    ]
    assert list(enriched_df.first()[-11:]) == [
        10,
        20,
        30,
        40,
        50,
        60,
        70,
        None,
        None,
        None,
        None,
    ]


def test_matches_only_same_day_accidents_regardless_of_distance(spark, tmp_path):
    just_after_midnight = NOON.replace(hour=0, minute=1)
    nearby_previous_day = accident(
        1, just_after_midnight - timedelta(minutes=2), ORIGIN
    )
    distant_same_day = accident(2, NOON.replace(hour=23, minute=59), (40.758, -73.9855))
    data_dir = write_tables(
        tmp_path,
        trips=[trip(1, just_after_midnight, ORIGIN)],
        accidents=[nearby_previous_day, distant_same_day],
    )
    (row,) = enrichment.nearest_accidents(spark, data_dir).collect()
    assert (row.accident_id, row.pickup_to_accident) == (2, pytest.approx(5385.318187))


def test_enrichment_keeps_all_trips_when_there_are_no_accidents(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[trip(1), trip(2, at=None), trip(3, start=(None, 1.0))]
    )
    rows = enrichment.enrich_trips_with_accidents(spark, data_dir).collect()
    assert [row[8:] for row in rows] == [(None,) * 15] * 3


def test_nearest_events_accepts_custom_column_names_and_preserves_extra_columns(spark):
    deliveries_df = spark.sql(
        "SELECT TIMESTAMP '2016-01-05 23:30:00' AS ordered_at, 0F AS lat, 0 AS lon,"
        " map('items', array(1.5)) AS basket"
    )
    closures_df = spark.sql(
        "SELECT 'A1' AS closure_id, DATE '2016-01-05' AS closed_on, 0 y, 1.0 x"
    )
    match = Match.same_day(
        "ordered_at", "closed_on", (Position("lat", "lon"), Position("y", "x"))
    )
    (row,) = nearest_events(
        deliveries_df, closures_df, match, order_by=["closure_id"], k=3
    ).collect()
    assert row == (*deliveries_df.first(), 1, pytest.approx(MILES_PER_DEGREE), "A1")


@pytest.mark.parametrize("options", [{"k": 0}, {"ties": "dense"}])
def test_invalid_options_raise_value_error(spark, ties, options):
    points_df = read_trips(spark, ties)
    events_df = enrichment.read_dated_accidents(spark, ties)
    with pytest.raises(ValueError):
        enrichment.enrich_trips(points_df, events_df, **options)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (enrichment.enrich_trips_with_accidents, enrichment_sql.ENRICHED_TRIPS),
        (
            enrichment.nearest_accidents_with_ties,
            enrichment_sql.NEAREST_ACCIDENTS_WITH_TIES,
        ),
        (
            exposure.nearest_accident_known_at_pickup,
            exposure_sql.NEAREST_KNOWN_AT_PICKUP,
        ),
        (exposure.accidents_along_route, exposure_sql.ACCIDENTS_ALONG_ROUTE),
        (baselines.similar_trip_durations, baselines_sql.SIMILAR_TRIP_DURATIONS),
        (trips.stream_accident_alerts, trips_sql.ACCIDENT_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_tiling_oversized_groups_preserves_results(
    spark, odd_town, configure, job, sql
):
    configure(settings.MAX_EVENTS_PER_TILE, 24)
    assert_matches_sql(job(spark, odd_town), sql, odd_town)


def test_oversized_tiles_are_split_recursively(spark, tmp_path, configure):
    configure(settings.MAX_EVENTS_PER_TILE, 100)
    configure(settings.MAX_TILES_PER_GROUP, 6)
    rng = random.Random(1)
    locations = [(rng.gauss(40.7, 0.03), rng.gauss(-74, 0.03)) for _ in range(1_300)]
    data_dir = write_tables(
        tmp_path,
        trips=[trip(n, start=location) for n, location in enumerate(locations[:200])],
        accidents=[
            accident(n, place=location) for n, location in enumerate(locations[200:])
        ],
    )
    result_df = enrichment.nearest_accidents(spark, data_dir)
    assert_matches_sql(result_df, enrichment_sql.NEAREST_ACCIDENTS, data_dir)


@pytest.mark.parametrize(("broadcast_rows", "shuffled_steps"), [(10_000, 2), (10, 5)])
def test_tile_assignment_avoids_shuffle_below_broadcast_threshold(
    spark, tmp_path, configure, monkeypatch, broadcast_rows, shuffled_steps
):
    configure(settings.MAX_EVENTS_PER_TILE, 100)
    configure(settings.MAX_BROADCAST_ROWS, broadcast_rows)
    rng = random.Random(3)
    shuffle_spy = mock.Mock(wraps=colocation._task_count)

    def sample_location() -> tuple[float, float]:
        return rng.gauss(40.7, 0.03), rng.gauss(-74, 0.03)

    monkeypatch.setattr(colocation, "_task_count", shuffle_spy)
    pickup_times = [NOON] * 500 + [NOON.replace(month=5)] * 100
    data_dir = write_tables(
        tmp_path,
        trips=[
            trip(n, ts, sample_location(), sample_location())
            for n, ts in enumerate(pickup_times)
        ],
    )
    result_df = baselines.similar_trip_durations(spark, data_dir)
    assert_matches_sql(result_df, baselines_sql.SIMILAR_TRIP_DURATIONS, data_dir)
    assert shuffle_spy.call_count == shuffled_steps


def test_radius_sums_search_only_boundary_tiles(
    spark, tmp_path, configure, monkeypatch
):
    configure(settings.MAX_EVENTS_PER_TILE, 60)
    rng = random.Random(2)
    search_calls = []
    original_run = ProximitySearch.run

    def spy_run(search, points, events, depth=0):
        search_calls.append((depth, points.count()))
        return original_run(search, points, events, depth)

    def sample_location(stddev: float) -> tuple[float, float]:
        return rng.gauss(40.7, stddev), rng.gauss(-74, stddev)

    monkeypatch.setattr(ProximitySearch, "run", spy_run)
    data_dir = write_tables(
        tmp_path,
        trips=[trip(n, start=sample_location(0.0001)) for n in range(100)],
        accidents=[
            accident(
                n, place=sample_location(0.0001 if n % 50 else 0.01), injured=n % 3
            )
            for n in range(2_000)
        ],
    )
    result_df = exposure.accidents_within_radius(spark, data_dir)
    assert_matches_sql(result_df, exposure_sql.ACCIDENTS_WITHIN_RADIUS, data_dir)
    # Each trip has about 100 tiles within its search radius.
    assert (
        sum(point_count for depth, point_count in search_calls if depth == 1) < 100 * 35
    )


def test_pairs_from_duplicate_locations_are_distributed_across_tasks(
    spark, tmp_path, configure
):
    configure(settings.MAX_ROWS_PER_TASK, 400)
    data_dir = write_tables(
        tmp_path, trips=[*map(trip, range(300))], accidents=[*map(accident, range(200))]
    )
    pairs_df = enrichment.nearest_accidents_with_ties(spark, data_dir)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pairs_df.distinct().count() == 60_000
        and max(partition_sizes) < 15_000
    )
    assert "InArrow" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_skewed_days_and_pickup_locations_are_balanced_across_tasks(
    spark, tmp_path, configure
):
    configure(settings.MAX_ROWS_PER_TASK, 500)
    days = [NOON + timedelta(days=offset) for offset in (0, 0, 1, 2)]
    data_dir = write_tables(
        tmp_path,
        trips=[trip(n, days[n % 4]) for n in range(8_000)],
        accidents=[accident(n, day) for n, day in enumerate(days)],
    )
    enriched_df = enrichment.enrich_trips_with_accidents(spark, data_dir)
    partition_sizes = [
        count
        for _, count in enriched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 600


@pytest.mark.parametrize("groups", [1, 7, 400])
def test_colocate_passes_partitions_to_python_in_slices(spark, configure, groups):
    configure(settings.SLICE_ROWS, 100)
    left_df = spark.range(4_000).withColumn(GROUP, F.col("id") % groups)
    right_df = spark.range(3 * groups).withColumn(GROUP, F.col("id") % groups)

    def count_rows(points, events):
        match_counts = [
            events[GROUP].to_pylist().count(group)
            for group in points[GROUP].to_pylist()
        ]
        slice_sizes = [points.num_rows + events.num_rows] * points.num_rows
        yield points.append_column("met", [match_counts]).append_column(
            "held", [slice_sizes]
        )

    group_sizes, _ = split_groups_by_size(left_df, right_df, limit=3)
    added_fields = StructType.fromDDL("met long, held long").fields
    result_pdf = colocate(
        left_df, right_df, group_sizes, count_rows, added_fields
    ).toPandas()
    assert sorted(result_pdf.id) == list(range(4_000)) and set(result_pdf.met) == {3}
    assert result_pdf.held.max() < 250


def test_groups_with_few_points_are_not_replicated_across_tasks(spark, configure):
    configure(settings.MAX_ROWS_PER_TASK, 500)
    left_df = spark.range(24 * 100).withColumn(GROUP, F.col("id") % 24)
    right_df = spark.range(24 * 350).withColumn(GROUP, F.col("id") % 24)

    def count_events(points, events):
        yield points.slice(0, 1).append_column("events", [[events.num_rows]])

    group_sizes, _ = split_groups_by_size(left_df, right_df, limit=500)
    calls_df = colocate(
        left_df,
        right_df,
        group_sizes,
        count_events,
        StructType.fromDDL("events long").fields,
    )
    events_per_task = [
        count
        for _, count in calls_df.groupBy(F.spark_partition_id()).sum("events").collect()
    ]
    assert sum(events_per_task) == right_df.count() and max(events_per_task) <= 2 * 350


@pytest.mark.parametrize("tile_events", [12, 1_000])
def test_similar_trips_with_nulls_and_duplicate_ids(
    spark, tmp_path, configure, tile_events
):
    configure(settings.MAX_EVENTS_PER_TILE, tile_events)
    may_noon = NOON.replace(month=5)
    history = [
        trip(n, end=(40.76 + n / 1_000, -73.97), seconds=100 * n) for n in range(1, 40)
    ]
    query_trips = [
        trip(50, may_noon),
        trip(50, may_noon),
        trip(51, may_noon.replace(hour=3)),
    ]
    invalid_trips = [
        trip(60, at=None),
        trip(61, start=(None, None)),
        trip(62, may_noon, dropoff_datetime=None),
    ]
    data_dir = write_tables(
        tmp_path, trips=[*history, history[0], *query_trips, *invalid_trips]
    )
    result_df = baselines.similar_trip_durations(spark, data_dir).drop(
        "label", "mean_gap"
    )
    assert sorted(result_df.collect()) == [
        (50, 5, 1, 220.0),
        (50, 5, 1, 220.0),
        (51, 0, None, None),
    ]


def test_tasks_share_partitions_when_task_count_is_high(spark, odd_town, configure):
    configure(settings.MAX_ROWS_PER_TASK, 5)
    result_df = exposure.nearest_prior_accidents(spark, odd_town)
    assert_matches_sql(result_df, exposure_sql.NEAREST_PRIOR_ACCIDENTS, odd_town)


def test_plan_shuffles_each_side_once_with_pushdown_and_column_pruning(
    spark, small_city, capsys
):
    enrichment.nearest_accidents(spark, small_city).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 2
    assert "IsNotNull(latitude)" in plan
    for unwanted in (
        "Cartesian",
        "NestedLoop",
        "BatchEvalPython",
        "dropoff",
        "accident_time",
    ):
        assert unwanted not in plan


def test_approximate_neighbours_are_within_error_bound(spark, odd_town):
    comparison_pdf = run_sql_to_pandas(
        f"""SELECT found.*, own.miles AS own_miles, best.miles AS best_miles
        FROM found LEFT JOIN {candidate_pairs_sql()} own USING (trip_id, accident_id)
        FULL JOIN (FROM {candidate_pairs_sql()} WHERE place <= 5) best
          ON best.trip_id = found.trip_id AND best.place = distance_rank
        ORDER BY found.trip_id, distance_rank""",
        odd_town,
        found=enrichment.approx_nearest_accidents(spark, odd_town).toArrow(),
    )
    miles = comparison_pdf.pickup_to_accident
    assert not comparison_pdf.isna().any(axis=None)
    assert not comparison_pdf.duplicated(["trip_id", "accident_id"]).any()
    assert miles.tolist() == pytest.approx(comparison_pdf.own_miles.tolist())
    assert (miles <= 1.1 * comparison_pdf.best_miles + 0.05).all()
    assert miles.groupby(comparison_pdf.trip_id).is_monotonic_increasing.all()
