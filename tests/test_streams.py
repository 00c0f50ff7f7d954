"""Tests for streaming jobs that receive two out-of-order batches, are interrupted, and restart.

The second batch is a backfill whose files are dated a month before the first.
"""

from __future__ import annotations

import pytest

from kerbside.streaming import totals, totals_sql, trips, trips_sql
from tests.comparison import assert_matches_sql
from tests.made_up import (
    accident,
    append_rows,
    make_edge_case_tables,
    trip,
    write_tables,
)

TABLES = make_edge_case_tables()


@pytest.mark.parametrize(
    ("job", "sql", "streamed", "stop_after"),
    [
        (
            totals.stream_daily_volume,
            totals_sql.DAILY_TRIPS_AND_JOURNEYS,
            {"trips"},
            "trips",
        ),
        (totals.stream_cell_speeds, totals_sql.CELL_SPEEDS, {"trips"}, "speeds"),
        (
            totals.stream_daily_casualties,
            totals_sql.DAILY_CASUALTIES,
            {"accident_updates"},
            "accidents",
        ),
        (
            trips.stream_enrich_trips,
            trips_sql.NEIGHBOUR_SUMMARIES,
            {"trips"},
            "results",
        ),
        (
            trips.stream_accident_alerts,
            trips_sql.ACCIDENT_ALERTS,
            {"trips", "accidents"},
            "trips",
        ),
    ],
    ids=["daily volume", "cell speeds", "daily casualties", "enrichment", "alerts"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tmp_path, stop_once, job, sql, streamed, stop_after
):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    for name, rows in TABLES.items():
        append_rows(data_dir, name, rows[::2] if name in streamed else rows)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)

    for name in streamed:
        append_rows(data_dir, name, TABLES[name][1::2], days_old=30)
    with stop_once(stop_after, after_commit=True):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


def test_late_trips_are_written_to_separate_table(spark, small_city, tmp_path):
    speeds_df = totals.stream_cell_speeds(spark, small_city, str(tmp_path))
    assert_matches_sql(speeds_df, totals_sql.CELL_SPEEDS, small_city)
    late_trips_df = (
        totals.late_trips_table(spark, str(tmp_path)).read().drop("received_day")
    )
    expected_sql = "FROM trips WHERE received_at > dropoff_datetime + INTERVAL 24 HOUR"
    assert_matches_sql(late_trips_df, expected_sql, small_city)


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "trips.parquet").mkdir()
    assert totals.stream_daily_volume(spark, str(tmp_path)).collect() == []


def test_redelivered_file_is_deduplicated(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=TABLES["trips"])
    for _ in range(2):
        volumes_df = totals.stream_daily_volume(spark, data_dir, f"{data_dir}/output")
        assert_matches_sql(volumes_df, totals_sql.DAILY_TRIPS_AND_JOURNEYS, data_dir)
        append_rows(data_dir, "trips", TABLES["trips"])


def test_restart_ingests_only_new_accidents(spark, tmp_path):
    def run_and_list_files() -> set:
        trips.stream_enrich_trips(spark, data_dir, f"{data_dir}/output")
        return set(tmp_path.glob("output/accidents/**/*.parquet"))

    data_dir = write_tables(tmp_path, trips=[trip(1)], accidents=[accident(1)])
    initial_files = run_and_list_files()
    assert run_and_list_files() == initial_files
    append_rows(data_dir, "accidents", [accident(2)])
    (new_file,) = run_and_list_files() - initial_files
    assert [row.accident_id for row in spark.read.parquet(str(new_file)).collect()] == [
        2
    ]
