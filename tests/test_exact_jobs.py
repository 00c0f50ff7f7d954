"""Test every job with an exact result against its brute-force reference SQL."""

from __future__ import annotations

import pytest

from kerbside import settings
from kerbside.plans import (
    accidents,
    accidents_sql,
    baselines,
    baselines_sql,
    corrections,
    corrections_sql,
    enrichment,
    enrichment_sql,
    exposure,
    exposure_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    sampling,
    sampling_sql,
    steps,
    steps_sql,
    traffic,
    traffic_sql,
    travel_times,
    travel_times_sql,
    volumes,
    volumes_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    ingest.audit_source_files: ingest_sql.FILE_AUDIT,
    ingest.quarantine_trip_lines: ingest_sql.TRIP_LINE_ERRORS,
    enrichment.enrich_trips_with_accidents: enrichment_sql.ENRICHED_TRIPS,
    enrichment.nearest_accidents: enrichment_sql.NEAREST_ACCIDENTS,
    enrichment.nearest_accidents_with_ties: enrichment_sql.NEAREST_ACCIDENTS_WITH_TIES,
    enrichment.enrich_with_shared_ranks: enrichment_sql.SHARED_RANK_SLOTS,
    enrichment.same_day_accident_totals: enrichment_sql.SAME_DAY_TOTALS,
    enrichment.accident_reach: enrichment_sql.ACCIDENT_REACH,
    enrichment.enrichment_coverage: enrichment_sql.DAILY_COVERAGE,
    exposure.nearest_prior_accidents: exposure_sql.NEAREST_PRIOR_ACCIDENTS,
    exposure.nearest_accidents_either_end: exposure_sql.NEAREST_TO_EITHER_END,
    exposure.nearest_accident_known_at_pickup: exposure_sql.NEAREST_KNOWN_AT_PICKUP,
    exposure.accidents_within_radius: exposure_sql.ACCIDENTS_WITHIN_RADIUS,
    exposure.accidents_along_route: exposure_sql.ACCIDENTS_ALONG_ROUTE,
    exposure.time_since_last_accident: exposure_sql.TIME_SINCE_LAST_ACCIDENT,
    accidents.monthly_accident_hotspots: accidents_sql.MONTHLY_HOTSPOTS,
    accidents.accident_black_spots: accidents_sql.BLACK_SPOTS,
    accidents.link_duplicate_accident_reports: accidents_sql.INCIDENTS,
    accidents.accident_slowdown: accidents_sql.SLOWDOWNS,
    accidents.duration_by_accident_distance: accidents_sql.DURATION_BY_ACCIDENT_DISTANCE,
    quality.profile_columns: quality_sql.COLUMN_PROFILES,
    quality.screen_trip_quality: quality_sql.TRIP_VERDICTS,
    quality.deduplicate_trips: quality_sql.DISTINCT_JOURNEYS,
    quality.trim_duration_outliers: quality_sql.TRIMMED_DURATIONS,
    volumes.daily_volumes: volumes_sql.DAILY_VOLUMES,
    volumes.daily_volume_anomalies: volumes_sql.VOLUME_ANOMALIES,
    volumes.arrival_lateness: volumes_sql.ARRIVAL_LATENESS,
    sampling.number_trips_in_time_order: sampling_sql.TRIP_NUMBERS,
    travel_times.duration_calendar_rollup: travel_times_sql.CALENDAR_ROLLUP,
    travel_times.origin_destination_times: travel_times_sql.ORIGIN_DESTINATION_TIMES,
    traffic.traffic_at_pickup: traffic_sql.TRAFFIC_AT_PICKUP,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.index_categorical_features: features_sql.CATEGORY_INDEXES,
    features.feature_statistics: features_sql.FEATURE_STATISTICS,
    features.monthly_feature_drift: features_sql.MONTHLY_DRIFT,
    baselines.baseline_duration_errors: baselines_sql.RULE_ERRORS,
    baselines.similar_trip_durations: baselines_sql.SIMILAR_TRIP_DURATIONS,
    corrections.upsert_accident_updates: corrections_sql.CURRENT_ACCIDENTS,
    corrections.refresh_nearest_accidents: corrections_sql.REFRESHED_NEIGHBOURS,
    incremental.incremental_enrichment: incremental_sql.SLOTS_BY_DAY,
    steps.written_pace_predictions: steps_sql.PACE_PREDICTIONS,
    steps.typed_accidents: steps_sql.TYPED_ACCIDENTS,
    steps.numbered_accidents: steps_sql.NUMBERED_ACCIDENTS,
    steps.located_accidents: steps_sql.LOCATED_ACCIDENTS,
    steps.fully_enriched_trips: steps_sql.FULLY_ENRICHED_TRIPS,
    steps.filled_enriched_trips: steps_sql.FILLED_ENRICHED_TRIPS,
    steps.accident_day_traffic: steps_sql.ACCIDENT_DAY_TRAFFIC,
    steps.trips_with_pivoted_neighbours: steps_sql.TRIPS_WITH_PIVOTED_NEIGHBOURS,
    steps.dropoff_neighbours: steps_sql.DROPOFF_NEIGHBOURS,
    steps.dropoff_slots: steps_sql.DROPOFF_SLOTS,
    steps.trip_table_summary: steps_sql.TRIP_TABLE_SUMMARY,
    steps.daily_dropoffs: steps_sql.DAILY_DROPOFFS,
    steps.pivoted_neighbours: enrichment_sql.NEIGHBOUR_SLOTS,
    steps.neighbours_by_severity: steps_sql.NEIGHBOURS_BY_SEVERITY,
    steps.worst_accidents_per_day: steps_sql.WORST_ACCIDENTS_PER_DAY,
    steps.latest_trips: steps_sql.LATEST_TRIPS,
    steps.accident_timestamps: steps_sql.ACCIDENT_TIMESTAMPS,
    steps.trip_days: steps_sql.TRIP_DAYS,
    steps.trip_calendar: steps_sql.TRIP_CALENDAR,
    steps.trip_durations: steps_sql.TRIP_DURATIONS,
    steps.straight_distances: steps_sql.STRAIGHT_DISTANCES,
    steps.neighbour_slot_names: steps_sql.NEIGHBOUR_SLOT_NAMES,
    steps.feature_vectors: steps_sql.FEATURE_VECTORS,
    steps.categorical_features: steps_sql.CATEGORICAL_FEATURES,
    steps.pace_rmse: steps_sql.PACE_RMSE,
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(*REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_edge_cases(spark, odd_town, job):
    assert_matches_sql(job(spark, odd_town), REFERENCE_SQL_BY_JOB[job], odd_town)


@parametrize_jobs(
    enrichment.enrich_trips_with_accidents,
    features.build_feature_table,
    ingest.audit_source_files,
    ingest.quarantine_trip_lines,
    traffic.traffic_at_pickup,
)
def test_matches_sql_on_city_dataset(spark, city, job):
    assert_matches_sql(job(spark, city), REFERENCE_SQL_BY_JOB[job], city)


@parametrize_jobs(
    baselines.baseline_duration_errors,
    corrections.upsert_accident_updates,
    features.feature_statistics,
    features.index_categorical_features,
    quality.profile_columns,
    quality.trim_duration_outliers,
    sampling.number_trips_in_time_order,
    traffic.traffic_at_pickup,
)
def test_matches_sql_on_empty_input(spark, ghost_town, job):
    assert_matches_sql(job(spark, ghost_town), REFERENCE_SQL_BY_JOB[job], ghost_town)


@parametrize_jobs(
    enrichment.same_day_accident_totals,
    enrichment.nearest_accidents_with_ties,
    exposure.nearest_accident_known_at_pickup,
    exposure.time_since_last_accident,
    sampling.number_trips_in_time_order,
    traffic.traffic_at_pickup,
    volumes.arrival_lateness,
)
def test_matches_sql_with_small_partitions_and_no_broadcast(
    spark, odd_town, configure, job
):
    configure(settings.MAX_BROADCAST_ROWS, 0)
    configure(settings.MAX_ROWS_PER_TASK, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(job(spark, odd_town), REFERENCE_SQL_BY_JOB[job], odd_town)
