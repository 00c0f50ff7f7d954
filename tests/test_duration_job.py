"""End-to-end tests for the duration job on CSV input, and for the CLI."""

from __future__ import annotations

import logging
import re
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbside import cli
from kerbside.models.boosting import Boosting
from kerbside.plans.duration_job import JobPaths, JobSettings, run_duration_job
from kerbside.plans.quality_sql import TRIP_VERDICTS
from kerbside.workspace import get_shared_dir
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import write_csv_files


def write_feed_files(data_dir: str, root: Path, mode: str) -> str:
    paths = JobPaths.under(str(root), mode)
    files = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    for feed, table in (("trips", "trip_lines"), ("accidents", "accident_lines")):
        feed_files = [file for file in files if file["feed"] == feed]
        lines = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        write_csv_files(Path(getattr(paths, feed)), feed_files, lines)
    return str(root)


def test_role_assignment_is_independent_of_file_partitioning(
    spark, small_city, tmp_path, configure
):
    root = write_feed_files(small_city, tmp_path, "dev")
    settings = JobSettings(
        sample_fraction=0.5, boosting=Boosting(rounds=1, max_depth=2)
    )
    expected = run_duration_job(spark, root, "dev", settings).trips.toArrow()
    configure("spark.sql.files.maxPartitionBytes", 3_000)
    assert_same_rows(run_duration_job(spark, root, "dev", settings).trips, expected)


def test_writes_no_output_without_training_trips(spark, small_city, tmp_path):
    root = write_feed_files(small_city, tmp_path, "dev")
    result = run_duration_job(spark, root, "dev", JobSettings(sample_fraction=0))
    outcomes = result.trips.select("role", "prediction", "rmse").distinct().collect()
    assert outcomes == [("unsampled", None, None)]
    assert result.model is None and not (tmp_path / "output").exists()


def test_cli_lists_and_runs_jobs(spark, small_city, tmp_path, capsys):
    cli.main(["jobs"])
    assert re.search(
        "^screen_trip_quality +Judge", capsys.readouterr().out, re.MULTILINE
    )
    result_path = str(tmp_path / "result")
    output_args = ["--result", result_path, "--output-dir", str(tmp_path)]
    cli.main(["job", "screen_trip_quality", small_city, *output_args])
    assert_matches_sql(spark.read.parquet(result_path), TRIP_VERDICTS, small_city)
    assert set(
        pq.read_table(tmp_path / "trips/table=clean")["verdict"].to_pylist()
    ) == {"ok"}


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
