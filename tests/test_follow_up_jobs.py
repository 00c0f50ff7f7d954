"""Tests and helpers for the clean-and-train job and for retraining on new files."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
from kerbside.plans.accidents_sql import INCIDENTS
from kerbside.plans.cleaning_job import DISPLAY_SLOT_COLUMNS, clean_and_train_job
from kerbside.plans.corrections_sql import CURRENT_ACCIDENTS
from kerbside.plans.quality_sql import DISTINCT_JOURNEYS, TRIP_VERDICTS
from kerbside.plans.records_sql import IS_HISTORY, candidate_pairs_sql, slots
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import ACCIDENT_HEADER, YELLOW_HEADER, accident, trip, write_tables

MERGED_REPORTS_SQL = """
SELECT first.* EXCLUDE (number_of_persons_killed, number_of_persons_injured),
       max(report.number_of_persons_killed) AS number_of_persons_killed,
       max(report.number_of_persons_injured) AS number_of_persons_injured
FROM links JOIN accidents report USING (accident_id)
JOIN accidents first ON first.accident_id = incident_id GROUP BY ALL
"""

CLEANED_TRIPS_SQL = f"""
WITH roles AS (
    SELECT trip_id, label,
           CASE WHEN trip_id NOT IN (SELECT trip_id FROM ({DISTINCT_JOURNEYS})) THEN 'duplicate'
                WHEN verdict <> 'ok' THEN verdict WHEN {IS_HISTORY} THEN 'train' ELSE 'test'
           END AS role
    FROM trips JOIN ({TRIP_VERDICTS}) USING (trip_id)
),
nearest AS (
    SELECT trip_id, arg_min(accident_id, place) AS incident_id, {slots()}
    FROM {candidate_pairs_sql()} GROUP BY trip_id
),
sound AS (
    SELECT trip_id, label, incident_id,
           {", ".join(f"coalesce({name}, 99999) AS {name}" for name in DISPLAY_SLOT_COLUMNS)}
    FROM roles LEFT JOIN nearest USING (trip_id) WHERE role IN ('train', 'test')
)
SELECT trip_id, role, sound.* EXCLUDE (trip_id) FROM roles LEFT JOIN sound USING (trip_id)
"""


def test_cleaning_accounts_for_every_trip(spark, busy_town, tmp_path, caplog):
    caplog.set_level(logging.INFO, "kerbside")
    result = clean_and_train_job(spark, busy_town, str(tmp_path))

    reports = run_sql(CURRENT_ACCIDENTS, busy_town)
    links = run_sql(INCIDENTS, busy_town, accidents=reports)
    incidents = run_sql(MERGED_REPORTS_SQL, busy_town, accidents=reports, links=links)
    expected = run_sql(CLEANED_TRIPS_SQL, busy_town, accidents=incidents)
    assert_same_rows(result.drop("prediction", "rmse"), expected)

    pdf = result.toPandas()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    for split in (train, test):
        assert np.allclose(
            split.rmse, np.sqrt(((split.prediction - split.label) ** 2).mean())
        )
    assert test.rmse.max() < 0.7 * np.sqrt(
        ((test.label - train.label.mean()) ** 2).mean()
    )
    assert pdf.prediction.count() == pdf.rmse.count() == len(train) + len(test)

    (run_dir,) = tmp_path.iterdir()
    row_counts = [
        len(pq.read_table(run_dir / name))
        for name in ("quarantine", "features", "incidents")
    ]
    assert row_counts == [pdf.rmse.isna().sum(), pdf.rmse.count(), len(incidents)]
    assert len(incidents) < len(reports) and len(list(run_dir.glob("model-*"))) == 1
    assert f"Trips in role train: {len(train)}" in caplog.text


def test_cleaning_without_training_trips_saves_no_model(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", trips=[trip(1, datetime(2016, 5, 1))])
    (row,) = clean_and_train_job(spark, data_dir, str(tmp_path / "output")).collect()
    assert row == (1, "test", 600, None, 99999, 99999, 99999, None, None)
    assert not list(tmp_path.glob("output/*/model-*"))


def write_repeated_trips(
    root, name: str, pickup: datetime, seconds: int, copies: int
) -> list[str]:
    """Write a CSV of identical synthetic trips and an accident CSV; return the feed directories."""
    feed_dirs = root / "trips", root / "accidents"
    for feed_dir in feed_dirs:
        feed_dir.mkdir(exist_ok=True)
    line = f"0,{pickup},{pickup + timedelta(seconds=seconds)},9,-73.9,40.7,-73.8,40.8"
    (feed_dirs[0] / name).write_text("\n".join([YELLOW_HEADER, *[line] * copies]))
    (feed_dirs[1] / "all.csv").write_text(
        f"{ACCIDENT_HEADER}\n11/5/2016,9:00,,40.71,-73.9,0,1"
    )
    return [str(feed_dir) for feed_dir in feed_dirs]
