"""Test model accuracy on held-out trips and the invariants every fitted model must satisfy."""

from __future__ import annotations

import threading
import time
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from kerbside.models import boosting
from kerbside.models.explain import with_contributions
from kerbside.models.linear import fit_least_squares
from kerbside.plans import baselines, evaluation, features, steps
from kerbside.plans.enrichment_sql import ENRICHED_TRIPS
from kerbside.plans.features_sql import FEATURE_TABLE
from kerbside.plans.records import HISTORY_END
from kerbside.plans.records_sql import DURATION_SECONDS, IS_COMPLETE, IS_HISTORY
from kerbside.streaming.trips import stream_score_trips
from tests.comparison import assert_same_rows, run_sql_to_pandas
from tests.made_up import make_training_tables, trip, write_tables

SMALL_BOOSTING_CONFIG = boosting.Boosting(rounds=2, max_depth=2)


@pytest.fixture(scope="module")
def prepared(busy_town) -> pd.DataFrame:
    return run_sql_to_pandas(
        f"SELECT *, {IS_HISTORY} AS is_history FROM ({FEATURE_TABLE})", busy_town
    )


@pytest.fixture(scope="module")
def history(prepared) -> pd.DataFrame:
    return prepared[prepared.is_history]


@pytest.fixture(scope="module")
def later(prepared) -> pd.DataFrame:
    return prepared[~prepared.is_history]


@pytest.fixture(scope="module")
def stored(spark, busy_town, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("stored")
    features.build_feature_table(spark, busy_town, str(output_dir))
    return str(output_dir / "features")


def write_tables_with_modified_holdout(data_dir, dropoff_fn) -> str:
    """Write the training dataset, replacing the dropoff times of completed holdout trips."""
    tables = make_training_tables()
    for row in tables["trips"]:
        pickup = row["pickup_datetime"]
        if pickup and row["dropoff_datetime"] and pickup.date() >= HISTORY_END:
            row["dropoff_datetime"] = dropoff_fn(pickup)
    return write_tables(data_dir, **tables)


def rmse(scored: pd.DataFrame) -> float:
    return float(np.sqrt(np.mean((scored.prediction - scored.label) ** 2)))


def assert_beats_mean_baseline(test: pd.DataFrame, train: pd.DataFrame) -> None:
    """Assert that the median absolute error is below 60% of the mean baseline's."""
    baseline_error = (test.label - train.label.mean()).abs().median()
    assert (test.label - test.prediction).abs().median() < 0.6 * baseline_error


def assert_same_predictions(first: pd.DataFrame, second: pd.DataFrame) -> None:
    first, second = (
        pdf.set_index("trip_id").prediction.sort_index() for pdf in (first, second)
    )
    pd.testing.assert_series_equal(first, second, rtol=1e-9)


def test_fitted_model_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("sin(id) AS a", "1000 * sin(id) AS label")
    first, second = (
        boosting.predict(boosting.fit_model(train, ["a"], SMALL_BOOSTING_CONFIG), df)
        for train in (df, df.repartition(3))
    )
    assert_same_rows(first, second)


def test_only_informative_feature_has_nonzero_contribution(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS a", "id % 5 AS b", "100 * (id % 2) AS label"
    )
    explained = with_contributions(
        boosting.fit_model(df, ["a", "b"], SMALL_BOOSTING_CONFIG), df
    )
    contributions = explained.select("label", "baseline", "contributions.*").distinct()
    assert sorted(contributions.collect()) == [(0, 50, -50, 0), (100, 50, 50, 0)]


@pytest.mark.parametrize("count", [1, 2, 3, 19, 20])
def test_fit_model_handles_tiny_training_sets(spark, count):
    df = spark.range(count).selectExpr("id AS a", "60 + 30 * id AS label")
    model = boosting.fit_model(df, ["a"], boosting.Boosting(rounds=1))
    assert all(
        row.prediction == row.label for row in boosting.predict(model, df).collect()
    )


def test_replicating_rows_for_mllib_preserves_predictions(spark):
    df = spark.range(15).selectExpr("id % 3 AS a", "id % 7 AS b", "id * id AS label")
    assembled = boosting.assemble_features(df, ["a", "b"])
    indexed = boosting.index_categoricals(assembled).transform(assembled)
    expected = (
        boosting.train_gbt(indexed, SMALL_BOOSTING_CONFIG)
        .transform(indexed)
        .select("label", "prediction")
    )
    actual = boosting.predict(
        boosting.fit_model(df, ["a", "b"], SMALL_BOOSTING_CONFIG), df
    )
    assert_same_rows(actual.select("label", "prediction"), expected)


def test_train_and_holdout_sets_cover_all_complete_trips(spark, busy_town, prepared):
    train = steps.fitted_durations(spark, busy_town).toPandas()
    test = steps.held_out_predictions(spark, busy_town).toPandas()
    assert sorted([*train.trip_id, *test.trip_id]) == sorted(prepared.trip_id)
    assert rmse(train) < train.label.std()
    assert_beats_mean_baseline(test, train)


def test_reloaded_model_gives_identical_predictions(spark, odd_town):
    pdf = steps.reloaded_model_predictions(spark, odd_town).toPandas()
    assert np.isfinite(pdf.prediction).all() and pdf.prediction.equals(
        pdf.fitted_prediction
    )


def test_model_has_ten_trees_with_max_depth_five(spark, odd_town):
    trees = steps.fitted_trees(spark, odd_town).toPandas()
    assert trees.weight.tolist() == [1.0] + [0.1] * 9 and trees.depth.max() == 5


def test_small_fits_run_concurrently_and_large_fits_sequentially(spark):
    barrier = threading.Barrier(3, timeout=30)
    arrival_indices = boosting.fit_in_parallel(
        spark, lambda _: barrier.wait(), "abc", rows=1_000
    )
    assert sorted(arrival_indices) == [0, 1, 2]

    def get_thread_id(_) -> int:
        time.sleep(0.1)
        return threading.get_ident()

    assert (
        len(set(boosting.fit_in_parallel(spark, get_thread_id, "abc", rows=10**10)))
        == 1
    )


def test_every_ablation_variant_beats_mean_baseline(
    spark, busy_town, history, later, tmp_path
):
    variants = (
        evaluation.accident_feature_ablation(spark, busy_town)
        .toPandas()
        .groupby("variant")
    )
    assert set(variants.groups) == {"all", "no_dropoff_time", "no_accidents"}
    for _, scored in variants:
        assert sorted(scored.trip_id) == sorted(later.trip_id)
        assert np.allclose(scored.rmse, rmse(scored))
        assert_beats_mean_baseline(scored, history)

    trips_only_dir = write_tables(tmp_path, trips=make_training_tables()["trips"])
    rerun = (
        evaluation.accident_feature_ablation(spark, trips_only_dir)
        .toPandas()
        .groupby("variant")
    )
    assert_same_predictions(
        *(grouped.get_group("no_accidents") for grouped in (variants, rerun))
    )


def test_backtest_uses_expanding_window_without_leakage(
    spark, busy_town, prepared, tmp_path
):
    quarters = (
        evaluation.rolling_backtest(spark, busy_town)
        .toPandas()
        .groupby("quarter_start")
    )
    assert [str(start) for start in quarters.groups] == [
        "2015-10-01",
        "2016-01-01",
        "2016-04-01",
    ]
    for start, scored in quarters:
        train = prepared[prepared.pickup_datetime < pd.Timestamp(start)]
        assert (scored.train_rows == len(train)).all()
        assert np.allclose(scored.rmse, rmse(scored))
        assert_beats_mean_baseline(scored, train)

    modified_dir = write_tables_with_modified_holdout(
        tmp_path, lambda pickup: pickup + timedelta(hours=9)
    )
    rerun = evaluation.rolling_backtest(spark, modified_dir).toPandas()
    assert_same_predictions(quarters.obj, rerun)


def test_error_curve_starts_at_mean_baseline_and_decreases(
    spark, busy_town, history, later
):
    curve = evaluation.boosting_error_curve(spark, busy_town).toPandas()
    curve = curve.set_index("trees").sort_index()
    residuals = later.label - history.label.mean()
    baseline = (
        history.label.std(ddof=0),
        np.sqrt((residuals**2).mean()),
        residuals.abs().median(),
    )
    assert curve.index.tolist() == list(range(11))
    assert curve.loc[0].tolist() == pytest.approx([len(history), len(later), *baseline])
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.test_median_error[10] < 0.6 * curve.test_median_error[0]


def test_segment_metrics_aggregate_to_overall_metrics(spark, busy_town, history, later):
    metrics = (
        evaluation.model_error_by_segment(spark, busy_town)
        .toPandas()
        .eval("mse = rmse ** 2")
    )
    overall = metrics[metrics.dimension == "overall"].squeeze()
    assert overall.mae < (later.label - history.label.mean()).abs().mean()
    near = metrics[metrics.segment == "near"].squeeze()
    assert near.test_rows == (later.pickup_to_accident_1 <= 0.5).sum()
    for _, segments in metrics.groupby("dimension"):
        assert segments.test_rows.sum() == len(later)
        for name in ("mean_label", "mse", "mae", "bias"):
            weighted_mean = np.average(segments[name], weights=segments.test_rows)
            assert weighted_mean == pytest.approx(overall[name])


def test_linear_model_matches_numpy_least_squares(spark, odd_town):
    design = run_sql_to_pandas(
        f"""SELECT 1 AS intercept, trip_distance,
            coalesce(1 / (1 + pickup_to_accident_1), 0) AS closeness,
            coalesce(number_of_persons_injured_1, 0) AS injured,
            isodow(pickup_datetime) > 5 AS weekend,
            hour(pickup_datetime) BETWEEN 7 AND 19 AS daytime, {DURATION_SECONDS} AS label
        FROM ({ENRICHED_TRIPS}) WHERE {IS_COMPLETE}""",
        odd_town,
    ).astype(float)
    label = design.pop("label")
    terms = baselines.linear_duration_model(spark, odd_town).collect()
    expected = dict(zip(design, np.linalg.lstsq(design, label)[0]))
    assert {row.term: row.coefficient for row in terms} == pytest.approx(
        expected, rel=1e-9
    )
    assert {row.trip_count for row in terms} == {len(design)}


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "2 * id AS b", "0.1D AS c", "3 + 5 * id AS label"
    )
    intercept, slopes, _ = fit_least_squares(df, ["a", "b", "c"])
    assert (intercept, slopes["a"] + 2 * slopes["b"], slopes["c"]) == pytest.approx(
        (3, 5, 0)
    )


def load_pickups_and_zone_centres(
    spark, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return service-area pickups and zone centres in planar miles, indexed by zone ID."""
    pdf = run_sql_to_pandas(
        """FROM trips LEFT JOIN zones USING (trip_id)
        WHERE pickup_latitude BETWEEN 40.4 AND 41 AND pickup_longitude BETWEEN -74.3 AND -73.6""",
        data_dir,
        zones=features.pickup_zones(spark, data_dir).toArrow(),
    ).set_index("zone_id")
    scale = features.SERVICE_AREA.miles_per_degree
    centres = (
        pdf[["centre_latitude", "centre_longitude"]].drop_duplicates().sort_index()
    )
    return pdf[["pickup_latitude", "pickup_longitude"]] * scale, centres * scale


def pairwise_squared_distances(
    points: pd.DataFrame, centres: pd.DataFrame
) -> np.ndarray:
    return ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)


def test_twenty_zones_explain_most_pickup_variance(spark, city):
    points, centres = load_pickups_and_zone_centres(spark, city)
    assert len(centres) <= 20
    assert (
        pairwise_squared_distances(points, centres).min(axis=1).mean()
        < 0.08 * points.var().sum()
    )


def test_pickups_map_to_nearest_zone_and_kmeans_is_near_convergence(spark, busy_town):
    points, centres = load_pickups_and_zone_centres(spark, busy_town)
    initial = refined = pairwise_squared_distances(points, centres)
    assert (centres.index[initial.argmin(axis=1)] == points.index).all()
    for _ in range(10):
        refined = pairwise_squared_distances(
            points, points.groupby(refined.argmin(axis=1)).mean()
        )
    assert initial.min(axis=1).sum() < 1.05 * refined.min(axis=1).sum()
