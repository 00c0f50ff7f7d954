"""Test sampling, train/test splits and approximate aggregates against exact results."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pytest

from kerbside.operators.summary import approx_row_count
from kerbside.plans import features, sampling, steps, travel_times, volumes
from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    IS_COMPLETE,
    JOURNEY_COLUMNS_SQL,
    located,
)
from kerbside.sources.tables import read_trips
from tests.comparison import assert_same_rows, run_sql, run_sql_to_pandas
from tests.made_up import append_rows, make_training_tables


def is_within_binomial_tolerance(successes, trials, p: float) -> bool:
    """Check that counts are within five binomial standard deviations (plus one) of the mean."""
    return np.all(abs(successes - trials * p) <= 5 * np.sqrt(trials * p * (1 - p)) + 1)


def test_samples_ten_percent_per_month_and_fleet_with_rows_unchanged(spark, busy_town):
    sample = sampling.sample_trips(spark, busy_town).toArrow()
    source_sql = f"SELECT trip_id, {JOURNEY_COLUMNS_SQL} FROM trips SEMI JOIN kept USING (trip_id)"
    assert_same_rows(sample, run_sql(source_sql, busy_town, kept=sample))
    groups = run_sql_to_pandas(
        """SELECT count(kept.trip_id) AS hits, count(*) AS trials
        FROM trips t LEFT JOIN kept USING (trip_id)
        GROUP BY CUBE (month(t.pickup_datetime), fleet)""",
        busy_town,
        kept=sample,
    )
    assert is_within_binomial_tolerance(groups.hits, groups.trials, 0.1)


@pytest.mark.parametrize("job", [sampling.split_train_test, steps.split_labels])
def test_split_ratio_holds_per_month_and_within_sample(spark, busy_town, job):
    splits = job(spark, busy_town).toArrow()
    groups = run_sql_to_pandas(
        f"""SELECT count(*) FILTER (split = 'train') AS hits, count(split) AS placed,
        count(*) AS trials
        FROM trips LEFT JOIN parts USING (trip_id) WHERE {IS_COMPLETE}
        GROUP BY CUBE (month(pickup_datetime), trip_id IN (SELECT trip_id FROM kept))""",
        busy_town,
        parts=splits,
        kept=sampling.sample_trips(spark, busy_town).toArrow(),
    )
    assert (
        groups.placed == groups.trials
    ).all() and groups.trials.max() == splits.num_rows
    assert is_within_binomial_tolerance(groups.hits, groups.trials, 0.7)


def test_daily_sample_is_capped_and_weights_sum_to_trip_count(spark, odd_town):
    sample = sampling.sample_trips_by_day(spark, odd_town, per_day=20).toArrow()
    actual_sql = """SELECT pickup_day, day_trips, count(DISTINCT trip_id) AS kept, sum(weight) AS weight
        FROM kept JOIN trips USING (trip_id)
        WHERE pickup_day = pickup_datetime::DATE GROUP BY ALL"""
    expected_sql = """SELECT pickup_datetime::DATE AS pickup_day, count(*) AS day_trips,
        least(count(*), 20) AS kept, count(*)::DOUBLE AS weight
        FROM trips WHERE pickup_day IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        run_sql(actual_sql, odd_town, kept=sample), run_sql(expected_sql, odd_town)
    )


def test_daily_sample_is_partition_independent_and_unbiased_by_time_of_day(
    spark, busy_town, tmp_path
):
    sample = sampling.sample_trips_by_day(spark, busy_town, per_day=20).toArrow()
    trips = make_training_tables()["trips"][::-1]
    for part in range(3):
        append_rows(tmp_path, "trips", trips[part::3])
    assert_same_rows(
        sampling.sample_trips_by_day(spark, str(tmp_path), per_day=20), sample
    )

    morning_sql = """SELECT count(weight) FILTER (is_early), count(weight), avg(is_early::INT)
        FROM (SELECT trip_id, hour(pickup_datetime) < 12 AS is_early FROM trips)
        LEFT JOIN kept USING (trip_id)"""
    assert is_within_binomial_tolerance(
        *run_sql_to_pandas(morning_sql, busy_town, kept=sample).iloc[0]
    )


def test_approx_row_count_samples_transforms_and_prunes_plain_scans(
    spark, city, capsys
):
    trips, input_counts = read_trips(spark, city), []

    def transform(df):
        input_counts.append(df.count())
        return df.where("fleet = 'yellow'")

    (estimate,) = approx_row_count(trips, transform, "trip_id").first()
    assert is_within_binomial_tolerance(input_counts[0], trips.count(), 0.1)
    assert is_within_binomial_tolerance(estimate / 10, transform(trips).count(), 0.1)
    approx_row_count(trips).explain("formatted")
    assert "ReadSchema: struct<>" in capsys.readouterr().out


def test_row_count_estimates(spark, busy_town, ghost_town):
    counts_sql = f"SELECT count(*), count(*) FILTER ({IS_COMPLETE}), (FROM accidents SELECT count(*))"
    n_trips, n_complete, n_accidents = run_sql_to_pandas(
        f"{counts_sql} FROM trips", busy_town
    ).iloc[0]
    (estimate,) = features.approx_prepared_row_count(spark, busy_town).first()
    assert estimate == pytest.approx(n_complete, abs=10 * sqrt(n_complete))
    assert is_within_binomial_tolerance(
        steps.estimated_trip_count(spark, busy_town).first()[0] / 10, n_trips, 0.1
    )
    assert is_within_binomial_tolerance(
        steps.sampled_accidents(spark, busy_town).count(), n_accidents, 0.1
    )
    assert features.approx_prepared_row_count(spark, ghost_town).first() == (0,)


@pytest.mark.parametrize("tables", ["city", "odd_town"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = run_sql_to_pandas(
        f"""FROM found FULL JOIN (
            SELECT isodow(pickup_datetime) AS day_of_week, hour(pickup_datetime) AS hour_of_day,
                   list({DURATION_SECONDS}) AS durations
            FROM trips WHERE {DURATION_SECONDS} IS NOT NULL GROUP BY ALL
        ) USING (day_of_week, hour_of_day)""",
        data_dir,
        found=travel_times.approx_duration_quantiles(spark, data_dir).toArrow(),
    )
    for _, group in groups.iterrows():
        count = len(group.durations)
        tolerance = 0.001 * len(group.durations) + 1
        assert group.trip_count == count
        for name, quantile in travel_times.QUANTILES.items():
            assert group[name] in group.durations
            assert (group.durations < group[name]).sum() <= quantile * count + tolerance
            assert (
                group.durations <= group[name]
            ).sum() >= quantile * count - tolerance


@pytest.mark.parametrize("tables", ["city", "odd_town"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    periods = run_sql_to_pandas(
        f"""FROM found FULL JOIN (
            SELECT grain, date_trunc(grain, pickup_datetime)::DATE AS period_start,
                   count(*) AS trips, count(DISTINCT ({JOURNEY_COLUMNS_SQL})) AS true_journeys,
                   count(DISTINCT (pickup_latitude, pickup_longitude)) FILTER ({located("pickup_")})
                       AS true_pickup_points
            FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM trips)
            WHERE pickup_datetime IS NOT NULL GROUP BY ALL) USING (grain, period_start)""",
        data_dir,
        found=volumes.approx_distinct_journeys(spark, data_dir).toArrow(),
    )
    assert (periods.trip_count == periods.trips).all()
    for name in ("journeys", "pickup_points"):
        exact = periods[f"true_{name}"]
        assert (abs(periods[name] - exact) <= 0.05 * exact + 2).all()
