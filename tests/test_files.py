"""Test batch and streaming ingestion of CSV files written from the synthetic edge-case dataset."""

from __future__ import annotations

import logging
import os
import shutil
from datetime import datetime

from kerbside.plans import ingest
from kerbside.plans.ingest_sql import TYPED_ACCIDENT_LINES, TYPED_TRIP_LINES
from kerbside.sources.csv_files import scan_csv
from kerbside.sources.schemas import TRIP_FILE_SCHEMA
from kerbside.streaming.landing import (
    ACCIDENT_FEED,
    TRIP_FEED,
    ingest_new_files,
    summarize_ingested_files,
    start_ingestion,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    ACCIDENT_HEADER,
    YELLOW_HEADER,
    make_edge_case_tables,
    write_csv_files,
)

TABLES = make_edge_case_tables()
TRIP_ROWS_SQL = f"SELECT * EXCLUDE (line_id) FROM ({TYPED_TRIP_LINES})"
ACCIDENT_ROWS_SQL = f"SELECT * EXCLUDE (line_id) FROM ({TYPED_ACCIDENT_LINES})"


def write_feed_files(root, files=TABLES["source_files"]) -> list[str]:
    """Write the CSV files and return the trip and accident feed directories."""
    return [
        write_csv_files(
            root / feed, [row for row in files if row["feed"] == feed], TABLES[table]
        )
        for feed, table in (("trips", "trip_lines"), ("accidents", "accident_lines"))
    ]


def test_load_trips(spark, odd_town, tmp_path, caplog):
    caplog.set_level(logging.INFO, "kerbside")
    trips = ingest.load_trips(spark, write_feed_files(tmp_path)[0])
    assert_matches_sql(trips.drop("trip_id"), TRIP_ROWS_SQL, odd_town)
    assert (
        f"Trips: {trips.select('trip_id').dropna().distinct().count()} rows"
        in caplog.text
    )
    assert (
        "zones.csv: missing columns [pickup_latitude,pickup_longitude]" in caplog.text
    )
    assert (
        "doubled.csv: missing columns [], doubled columns [pickup_datetime]"
        in caplog.text
    )
    assert "Rejected empty.csv" in caplog.text


def test_load_accidents(spark, odd_town, tmp_path):
    accidents = ingest.load_accidents(spark, write_feed_files(tmp_path)[1])
    assert_matches_sql(accidents.drop("accident_id"), ACCIDENT_ROWS_SQL, odd_town)


def test_rows_and_ids_are_independent_of_file_partitioning(
    spark, odd_town, tmp_path, configure
):
    unsplit_df = scan_csv(
        spark, write_feed_files(tmp_path)[0], TRIP_FILE_SCHEMA, "line"
    )
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    split_df = scan_csv(spark, str(tmp_path / "trips"), TRIP_FILE_SCHEMA, "line")
    assert_matches_sql(split_df.drop("line"), TRIP_ROWS_SQL, odd_town)
    assert_same_rows(split_df, unsplit_df)


def test_quotes_and_whitespace_do_not_shift_columns(spark, tmp_path):
    expected = {
        ',,, "2,5" ,-73.9,40.7': (None, -73.9, 40.7),
        '"a,""b"",c",,,  "2.5"  , -73.9 ," 40.7 "': (2.5, -73.9, 40.7),
        '5" gap,,,2.5,-73.9,"40.7': (2.5, -73.9, 40.7),
        ',,, "open,-73.9,40.7': (None, None, None),
        ",,,2.5": (2.5, None, None),
    }
    (tmp_path / "lines.csv").write_text("\n".join([YELLOW_HEADER, *expected]))
    df = scan_csv(spark, str(tmp_path), TRIP_FILE_SCHEMA, "line").orderBy("line")
    actual = df.select("trip_distance", "pickup_longitude", "pickup_latitude").collect()
    assert actual == list(expected.values())


def test_ingestion_deduplicates_by_file_name_and_logs_rejected_files(
    spark, tmp_path, caplog
):
    trip_lines = [
        "0,2016-01-05 10:00:00,,1,-73.9,40.7",
        "0,2016-01-07 09:30:00,,1,-73.9",
        "",
        "0,soon,,1,0,0",
    ]
    files = dict.fromkeys(
        ["y.csv", "archive/y.csv", "_z.csv"], [YELLOW_HEADER, *trip_lines]
    )
    files |= {
        "nothing.csv": [],
        "../accidents/a.csv": [ACCIDENT_HEADER, "1/5/2016,9:00,,40.7"],
    }
    for name, lines in files.items():
        (tmp_path / "feed/trips" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "feed/trips" / name).write_text("\n".join(lines))
    assert scan_csv(spark, str(tmp_path / "feed/trips"), TRIP_FILE_SCHEMA).count() == 3

    store = str(tmp_path / "store")
    mirror = shutil.copytree(tmp_path / "feed", tmp_path / "mirror")
    caplog.clear()
    ingest_new_files(
        spark, str(tmp_path / "feed/trips"), str(tmp_path / "feed/accidents"), store
    )
    assert "Rejected _z.csv" in caplog.text and "Rejected nothing.csv" in caplog.text
    start_ingestion(spark, TRIP_FEED, str(mirror / "trips"), store).awaitTermination()
    assert sorted(summarize_ingested_files(spark, store).collect()) == [
        ("a.csv", "accidents", 1, 0, datetime(2016, 1, 5), datetime(2016, 1, 5)),
        ("y.csv", "trips", 3, 2, datetime(2016, 1, 5, 10), datetime(2016, 1, 7, 9, 30)),
    ]


def test_running_stream_ingests_new_files(spark, odd_town, tmp_path):
    store = str(tmp_path / "store")
    files = TABLES["source_files"]
    query = start_ingestion(
        spark, TRIP_FEED, write_feed_files(tmp_path, files[:1])[0], store, "1 second"
    )
    try:
        for staged_file in os.scandir(
            write_feed_files(tmp_path / "drafts", files[1:])[0]
        ):
            os.link(staged_file, tmp_path / "trips" / staged_file.name)
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        TRIP_FEED.table(spark, store).read().drop("day"), TRIP_ROWS_SQL, odd_town
    )


def test_empty_directory_loads_as_empty_dataframe(spark, tmp_path):
    assert ingest.load_trips(spark, str(tmp_path)).isEmpty()


def test_loaded_accident_ties_are_broken_by_fewest_casualties(spark, tmp_path):
    trip_line = "0,2016-01-05 10:00:00,2016-01-05 10:10:00,1,-73.9,40.7,-73.8,40.8"
    reports = [
        f"1/5/2016,9:00,,40.71,-73.9,{casualties}"
        for casualties in (",0", "1,0", "0,", "0,2.0", "0,1")
    ]
    feeds = {
        "trips": [YELLOW_HEADER, trip_line, trip_line],
        "accidents": [ACCIDENT_HEADER, *reports],
    }
    for feed, lines in feeds.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "export.csv").write_text(
            "\r\n".join(lines), encoding="utf-8-sig"
        )
    enriched = ingest.enrich_trip_files(
        spark, *(str(tmp_path / feed) for feed in feeds)
    )
    assert [row[-10:] for row in enriched.collect()] == [
        (0, 0, 0, 1, None, 1, 2, None, 0, 0)
    ] * 2


def test_files_are_ingested_exactly_once(spark, odd_town, tmp_path, stop_once):
    store = str(tmp_path / "store")
    files = TABLES["source_files"]
    ingest_new_files(spark, *write_feed_files(tmp_path, files[:1]), store)
    assert [
        row.file_name for row in summarize_ingested_files(spark, store).collect()
    ] == ["yellow.csv"]

    feed_dirs = write_feed_files(tmp_path, files[1:])
    os.utime(tmp_path / "trips" / files[3]["file_name"], (86_400, 86_400))
    with stop_once("trips/rows", after_commit=True):
        ingest_new_files(spark, *feed_dirs, store)
    for _ in range(2):
        ingest_new_files(spark, *feed_dirs, store)
    for feed, expected_sql in (
        (TRIP_FEED, TRIP_ROWS_SQL),
        (ACCIDENT_FEED, ACCIDENT_ROWS_SQL),
    ):
        assert_matches_sql(
            feed.table(spark, store).read().drop("day"), expected_sql, odd_town
        )
