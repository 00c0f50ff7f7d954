"""Tests for persisted tables under batch replays, interruptions and late-arriving data."""

from __future__ import annotations

import json
import shutil
from datetime import date, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from kerbside import settings
from kerbside.plans import corrections, corrections_sql, incremental, incremental_sql
from kerbside.plans.ingest import quarantine_trip_lines
from kerbside.plans.ingest_sql import TYPED_TRIP_LINES
from kerbside.plans.volumes import daily_volumes
from kerbside.sources import day_table
from kerbside.sources.day_table import DayTable
from kerbside.sources.filesystem import FileSystemClient
from kerbside.workspace import create_local_dataframe
from tests.comparison import assert_matches_sql, run_sql_to_pandas
from tests.made_up import (
    NOON,
    accident,
    append_rows,
    make_arrow_table,
    make_edge_case_tables,
    trip,
    update,
    write_tables,
)

NOON_EPOCH_DAY = (NOON.date() - date(1970, 1, 1)).days


def parse_partition_days(paths: set[str]) -> set[int]:
    return {int(path.split("/")[-2].removeprefix("partition=")) for path in paths}


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    return DayTable(spark, str(tmp_path / "notes"), "day")


def commit(table: DayTable, batch_id: str, replace=(), **days: int | None) -> None:
    rows = [
        (day and date(1970, 1, 1) + timedelta(day), note) for note, day in days.items()
    ]
    table.commit(
        batch_id,
        create_local_dataframe(table.spark, rows, "day date, note string"),
        replace,
    )


def notes(table: DayTable, days=None) -> str:
    reopened = DayTable(table.spark, table.folder, table.day)
    return "".join(sorted(row.note for row in reopened.read(days).collect()))


def test_commit_appends_and_overwrites_day_partitions(table):
    commit(table, "first", a=1, b=2, c=None)
    commit(table, "second", d=2)
    assert (notes(table), notes(table, {2, None}), notes(table, ())) == (
        "abcd",
        "bcd",
        "",
    )
    commit(table, "third", {2, None}, e=2)
    commit(table, "second", d=2)
    assert notes(table) == "ae"
    assert table.changed_by("third") == {2, None}
    assert len(table.unused_folders()) == 1


def test_reads_date_in_gregorian_cutover_gap(table):
    commit(table, "first", a=-141_432, b=-141_431)
    assert notes(table, {-141_432}) == "a"


def test_uncommitted_batch_is_not_visible(table, stop_once):
    commit(table, "first", a=1)
    with stop_once("notes"):
        commit(table, "second", {1}, b=1)
    assert notes(table) == "a"
    commit(table, "second", {1}, b=1)
    assert notes(table) == "b"


def test_partition_is_compacted_after_repeated_appends(table, monkeypatch):
    monkeypatch.setattr(day_table, "MOST_FOLDERS_PER_PARTITION", 2)
    for note in "abc":
        commit(table, note, **{note: 1})
    assert (notes(table), len(table.unused_folders())) == ("abc", 2)
    assert [row.note for row in table.added_by("c").collect()] == ["c"]


def test_read_prunes_partitions_by_day(table):
    commit(table, "first", a=1, b=2, c=3)
    commit(table, "second", {3}, d=2, e=3)
    assert [path.split("/")[-2] for path in table.read({2}).inputFiles()] == [
        "partition=2"
    ] * 2


def test_batch_replay_is_idempotent_after_many_commits(table):
    commit(table, "first", a=1)
    empty_df = table.read().limit(0)
    for number in range(105):
        table.commit(str(number), empty_df, clustered=True, covers=[f"file {number}"])
    commit(DayTable(table.spark, table.folder, table.day), "first", a=1)
    assert (notes(table), table.changed_by("first")) == ("a", {1})
    assert table.lacks(["file 0", "file 104", "file 105"]) == {"file 105"}


def test_new_files_are_detected_without_per_file_requests(table, stop_once):
    commit(table, "first", a=1)
    files = [f"file {number}" for number in range(100)]
    empty_df = table.read().limit(0)
    table.commit("second", empty_df, covers=files)
    with stop_once("notes"):
        table.commit("stopped", empty_df, covers=["not taken"])
    commit(table, "third", b=1)
    with mock.patch.object(
        FileSystemClient, "exists", autospec=True, side_effect=FileSystemClient.exists
    ) as exists_spy:
        assert table.lacks([*files, "not taken", "new"]) == {"not taken", "new"}
    assert exists_spy.call_count < 10


def test_files_in_legacy_commits_remain_marked_as_ingested(table):
    for number in (1, 2):
        legacy_commit = {
            "number": number,
            "names": [str(number), f"file {number}"],
            "parts": {},
        }
        FileSystemClient(table.spark).publish(
            f"{table.folder}/_commits/{number}", json.dumps(legacy_commit)
        )
    assert table.lacks(["file 1", "file 2", "file 3"]) == {"file 3"}
    commit(table, "next", a=1)
    assert table.lacks(["file 1", "file 2", "file 3"]) == {"file 3"}


def test_refresh_succeeds_after_superseded_directories_are_deleted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trips=[trip(1)],
        accidents=[accident(1)],
        accident_updates=[update(1, accident(1), withdrawn=True)],
    )
    corrections.refresh_nearest_accidents(spark, data_dir, data_dir)
    for unused_dir in corrections.NeighbourStore(
        spark, f"{data_dir}/neighbours"
    ).table.unused_folders():
        shutil.rmtree(unused_dir)
    append_rows(data_dir, "accident_updates", [update(2, accident(2))])
    refreshed_df = corrections.refresh_nearest_accidents(spark, data_dir, data_dir)
    assert refreshed_df.select("accident_id", "previous_accident_id").collect() == [
        (2, 1)
    ]


def test_stale_update_does_not_restore_withdrawn_accident(spark, tmp_path):
    store = corrections.AccidentStore(spark, str(tmp_path))
    store.load(spark.createDataFrame(make_arrow_table("accidents", [accident(1)])))

    def merge_update(update_id: int, hours: int, withdrawn: bool = False) -> list[int]:
        updated_accident = accident(1, NOON + timedelta(days=update_id))
        change = update(
            update_id, updated_accident, NOON + timedelta(hours=hours), withdrawn
        )
        batch_df = spark.createDataFrame(make_arrow_table("accident_updates", [change]))
        store.merge(str(update_id), batch_df)
        return [row.last_update_id for row in store.current().collect()]

    assert merge_update(10, hours=2, withdrawn=True) == []
    assert merge_update(11, hours=1) == []
    assert merge_update(12, hours=3) == [12]


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path, stop_once):
    days = [NOON + timedelta(days=n) for n in range(3)]
    data_dir = write_tables(
        tmp_path,
        trips=[trip(n, day) for n, day in enumerate(days)],
        accidents=[accident(n, day) for n, day in enumerate(days)],
        accident_updates=[update(1, accident(0, days[1]))],
    )
    with stop_once("neighbours", after_commit=True):
        corrections.refresh_nearest_accidents(spark, data_dir, data_dir)
    for _ in range(2):
        refreshed_df = corrections.refresh_nearest_accidents(spark, data_dir, data_dir)
        assert_matches_sql(refreshed_df, corrections_sql.REFRESHED_NEIGHBOURS, data_dir)

    def apply_and_get_rewritten_days(change: dict) -> set[int]:
        files_before = set(
            corrections.refresh_nearest_accidents(
                spark, data_dir, data_dir
            ).inputFiles()
        )
        append_rows(data_dir, "accident_updates", [change])
        refreshed_df = corrections.refresh_nearest_accidents(spark, data_dir, data_dir)
        assert_matches_sql(refreshed_df, corrections_sql.REFRESHED_NEIGHBOURS, data_dir)
        return {
            day - NOON_EPOCH_DAY
            for day in parse_partition_days(
                files_before ^ set(refreshed_df.inputFiles())
            )
        }

    neighbours_table = corrections.NeighbourStore(spark, f"{data_dir}/neighbours").table
    assert neighbours_table.changed_by(neighbours_table.last_batch()) == {
        NOON_EPOCH_DAY,
        NOON_EPOCH_DAY + 1,
    }
    assert apply_and_get_rewritten_days(update(1, accident(0, days[1]))) == set()
    assert apply_and_get_rewritten_days(update(2, accident(0, days[1], injured=4))) == {
        1
    }


def test_upsert_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    accident_rows = [accident(n, NOON + timedelta(days=n)) for n in range(5)]
    data_dir = write_tables(
        tmp_path,
        accidents=accident_rows,
        accident_updates=[update(1, accident_rows[0])],
    )
    corrections.upsert_accident_updates(spark, data_dir, data_dir)

    days_read, original_read = set(), DayTable.read

    def spy_read(table: DayTable, days=None):
        days_read.update(days or ())
        return original_read(table, days)

    monkeypatch.setattr(DayTable, "read", spy_read)
    append_rows(
        data_dir, "accident_updates", [update(2, accident(2, NOON + timedelta(days=4)))]
    )
    merged_df = corrections.upsert_accident_updates(spark, data_dir, data_dir)
    assert_matches_sql(merged_df, corrections_sql.CURRENT_ACCIDENTS, data_dir)
    assert days_read == {NOON_EPOCH_DAY + 2, NOON_EPOCH_DAY + 4}


def test_no_rows_are_lost_at_batch_boundary_or_from_lagging_source(spark, tmp_path):
    def run_and_list_files() -> set[str]:
        result_df = incremental.incremental_enrichment(
            spark, data_dir, f"{data_dir}/store", batches=1
        )
        assert_matches_sql(result_df, incremental_sql.SLOTS_BY_DAY, data_dir)
        return set(result_df.inputFiles())

    data_dir = write_tables(tmp_path, trips=[trip(1)], accidents=[accident(1)])
    initial_files = run_and_list_files()
    append_rows(data_dir, "trips", [trip(2), trip(3, at=None)])
    assert initial_files < run_and_list_files()

    append_rows(
        data_dir,
        "accidents",
        [accident(2, received_at=NOON - timedelta(days=9))],
        days_old=30,
    )
    pq.write_table(
        make_arrow_table("trips", [trip(1), trip(4)]),
        tmp_path / "trips.parquet/0.parquet",
    )
    assert run_and_list_files() == run_and_list_files()


@pytest.mark.parametrize("stop_before", ["accidents", "results"])
def test_incremental_enrichment_resumes_and_catches_up(
    spark, tmp_path, stop_once, stop_before
):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "store")
    tables = make_edge_case_tables()

    def append_batch(is_late: bool) -> None:
        for name in ("trips", "accidents"):
            append_rows(
                data_dir,
                name,
                [
                    row
                    for row in tables[name]
                    if (row["received_at"] >= NOON) == is_late
                ],
            )

    append_batch(is_late=False)
    with stop_once(stop_before):
        incremental.incremental_enrichment(spark, data_dir, output_dir, batches=1)
    append_batch(is_late=True)
    for _ in range(2):
        result_df = incremental.incremental_enrichment(
            spark, data_dir, output_dir, batches=1
        )
        assert_matches_sql(result_df, incremental_sql.SLOTS_BY_DAY, data_dir)


def test_persisted_daily_volumes_are_not_recomputed(
    spark, odd_town, ghost_town, tmp_path
):
    persisted_count = daily_volumes(spark, odd_town, str(tmp_path)).count()
    assert (
        daily_volumes(spark, ghost_town, str(tmp_path)).count() == persisted_count > 0
    )


def test_each_line_is_either_clean_or_quarantined(spark, odd_town, tmp_path):
    quarantine_trip_lines(spark, odd_town, str(tmp_path))
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert_matches_sql(
        clean_df, f"FROM ({TYPED_TRIP_LINES}) WHERE COLUMNS(*) IS NOT NULL", odd_town
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_id", "line_text"
    )
    unchanged_pdf = run_sql_to_pandas(
        "FROM faulty NATURAL JOIN trip_lines", odd_town, faulty=quarantined_df.toArrow()
    )
    assert len(unchanged_pdf) + clean_df.count() == len(
        run_sql_to_pandas(TYPED_TRIP_LINES, odd_town)
    )


def test_incremental_enrichment_handles_batches_too_large_to_broadcast(
    spark, tmp_path, configure
):
    configure(settings.MAX_BROADCAST_ROWS, 2)
    arrivals = [{"received_at": NOON + timedelta(hours=n)} for n in range(12)]
    trips = [trip(n) | arrival for n, arrival in enumerate(arrivals)]
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "store")
    append_rows(data_dir, "trips", trips)
    append_rows(
        data_dir,
        "accidents",
        [accident(n, injured=n) | arrival for n, arrival in enumerate(arrivals)],
    )
    result_df = incremental.incremental_enrichment(spark, data_dir, output_dir)
    assert_matches_sql(result_df, incremental_sql.SLOTS_BY_DAY, data_dir)


def test_large_batch_is_deduplicated_against_stored_keys_including_nulls(
    spark, table, configure
):
    configure(settings.MAX_BROADCAST_ROWS, 0)
    commit(table, "first", a=1, b=None)
    rows = [(day, note) for day in (date(1970, 1, 2), None) for note in "aab"]
    unseen_df = table.unseen(
        create_local_dataframe(spark, rows, "day date, note string"), ["day", "note"]
    )
    assert unseen_df.orderBy("note").collect() == [(None, "a"), (date(1970, 1, 2), "b")]
