"""Baseline trip duration predictors for benchmarking the gradient-boosted trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import iso_weekday
from kerbside.functions.geo import is_valid
from kerbside.functions.values import array_sum, zero_if_null
from kerbside.models.errors import error_summary
from kerbside.models.linear import fit_least_squares
from kerbside.operators.joins import union_all
from kerbside.operators.proximity import Match, with_nearest
from kerbside.plans.enrichment import read_dated_accidents, with_nearest_accidents
from kerbside.plans.records import (
    DROPOFF,
    INJURED,
    PICKUP,
    PICKUP_COLUMNS,
    duration_seconds,
    has_times,
    is_complete,
    is_history,
)
from kerbside.sources.outputs import Run, read_predictions, write_predictions
from kerbside.sources.tables import read_trips
from kerbside.workspace import new_work_dir, create_local_dataframe

DAYTIME_HOURS = (7, 19)
SATURDAY = 6


def fit_baselines(train: DataFrame) -> dict[str, Column]:
    """Fit two baselines on trips with a ``label``. Both predict null if ``train`` is empty.

    ``mean`` is the mean duration. ``pace`` is the trip's distance times the seconds per mile of its
    pickup hour, falling back to the mean if that hour has no trip with a positive distance.
    """
    hour = F.hour("pickup_datetime")
    distance = F.col("trip_distance")
    pace = F.sum(F.when(distance > 0, F.col("label"))) / F.sum(
        F.when(distance > 0, distance)
    )
    hourly_stats = (
        train.groupBy(hour.alias("hour"))
        .agg(
            pace.alias("pace"),
            F.sum("label").alias("seconds"),
            F.count("*").alias("trips"),
        )
        .collect()
    )
    total_seconds = sum(row.seconds for row in hourly_stats)
    trip_count = sum(row.trips for row in hourly_stats)
    mean = F.lit(total_seconds / trip_count if trip_count else None).cast("double")
    pace_by_hour = {row.hour: row.pace for row in hourly_stats}
    pace_lookup = F.lit([pace_by_hour.get(h) for h in range(24)]).cast("array<double>")
    return {"mean": mean, "pace": F.coalesce(distance * F.get(pace_lookup, hour), mean)}


def read_labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete trips and add their duration in seconds as ``label``."""
    return (
        read_trips(spark, data_dir)
        .filter(is_complete())
        .withColumn("label", duration_seconds())
    )


def baseline_duration_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the ``fit_baselines`` predictors on the test period, as a benchmark for models.

    Each baseline's predictions are written as a run under ``<output_dir>/predictions`` and read
    back for evaluation, in the same way as model predictions.
    """
    output_dir = output_dir or new_work_dir(spark, "baselines")
    trips = read_labelled_trips(spark, data_dir)

    def evaluate(predictor: str, prediction: Column) -> DataFrame:
        scored = trips.filter(~is_history()).withColumn("prediction", prediction)
        path = write_predictions(scored, f"{output_dir}/predictions", Run())
        return read_predictions(spark, path).agg(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("test_rows"),
            *error_summary(),
        )

    baselines = fit_baselines(trips.filter(is_history()))
    return union_all(
        evaluate(name, prediction) for name, prediction in baselines.items()
    )


def linear_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of trip duration in seconds and return its coefficients.

    The features are trip distance, the nearest accident's proximity and injury count, and weekend
    and daytime indicators.
    """
    trips = read_labelled_trips(spark, data_dir).select(
        *PICKUP_COLUMNS, "trip_distance", "label"
    )
    enriched = with_nearest_accidents(trips, read_dated_accidents(spark, data_dir), k=1)
    nearest = F.get("nearest", 0)
    features = {
        "trip_distance": F.col("trip_distance"),
        "closeness": zero_if_null(1 / (1 + nearest["miles"])),
        "injured": zero_if_null(nearest[INJURED]),
        "weekend": (iso_weekday("pickup_datetime") >= SATURDAY).cast("int"),
        "daytime": F.hour("pickup_datetime").between(*DAYTIME_HOURS).cast("int"),
    }
    fit = fit_least_squares(enriched.withColumns(features), list(features))
    coefficients = {"intercept": fit.intercept, **fit.coefficients}
    rows = [(term, coefficient, fit.rows) for term, coefficient in coefficients.items()]
    return create_local_dataframe(
        spark, rows, "term string, coefficient double, trip_count long"
    )


def similar_trip_durations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict each test trip's duration as the mean over its ``k`` nearest historical trips.

    Neighbours must have the same pickup hour of day. The distance metric is the distance between
    the two pickups plus the distance between the two dropoffs.
    """
    trips = (
        read_trips(spark, data_dir)
        .filter(has_times() & is_valid(PICKUP) & is_valid(DROPOFF))
        .select(*PICKUP_COLUMNS, *DROPOFF, duration_seconds().alias("label"))
    )
    hour = F.hour("pickup_datetime")
    match = Match.same_key(hour, hour, (PICKUP, PICKUP), (DROPOFF, DROPOFF))
    test = trips.filter(~is_history())
    train = trips.filter(is_history())
    neighbour_count = F.size("nearest")
    return with_nearest(test, train, match, ["trip_id"], ["label"], k).select(
        "trip_id",
        "label",
        neighbour_count.alias("neighbour_count"),
        F.get("nearest", 0)["trip_id"].alias("nearest_trip_id"),
        F.try_divide(array_sum("nearest.label", k), neighbour_count).alias(
            "prediction"
        ),
        F.try_divide(array_sum("nearest.miles", k), neighbour_count).alias("mean_gap"),
    )
