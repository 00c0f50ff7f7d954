"""Model evaluation on time-based train/test splits, and error analysis.

If ``features_path`` is set, jobs read the stored feature table instead of rerunning the join.
"""

from __future__ import annotations

import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.models.boosting import (
    Boosting,
    fit_model,
    fit_model_or_none,
    predict,
    predict_by_round,
    fit_in_parallel,
)
from kerbside.models.errors import error, error_summary, median_errors, with_group_rmse
from kerbside.operators.joins import union_all
from kerbside.plans.features import feature_columns, load_or_build_features
from kerbside.plans.records import is_history, pickup_day
from kerbside.workspace import checkpoint, create_local_dataframe

ABLATIONS = {
    "all": feature_columns(),
    "no_dropoff_time": feature_columns(dropoff_time=False),
    "no_accidents": feature_columns(k=0, dropoff_time=False),
}
MIN_BACKTEST_TRAINING_ROWS = 500
NEAR_ACCIDENT_MILES = 0.5


def accident_feature_ablation(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Score the test set with all features, without dropoff time, and also without accidents.

    The errors show the effect of label leakage from dropoff time and whether accidents help.
    """
    features_df = load_or_build_features(spark, data_dir, features_path)

    def score_variant(variant: str) -> DataFrame:
        model = fit_model(features_df.filter(is_history()), ABLATIONS[variant])
        return predict(model, features_df.filter(~is_history())).select(
            F.lit(variant).alias("variant"), "trip_id", "label", "prediction"
        )

    train_count = features_df.filter(is_history()).count()
    scored = checkpoint(
        union_all(fit_in_parallel(spark, score_variant, ABLATIONS, train_count))
    )
    return with_group_rmse(scored, "variant")


def rolling_backtest(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Score each quarter with a model trained on all earlier trips, simulating production use."""
    quarter = F.trunc(pickup_day(), "quarter")
    features_df = load_or_build_features(spark, data_dir, features_path).withColumn(
        "quarter_start", quarter
    )
    quarter_counts = sorted(features_df.groupBy("quarter_start").count().collect())
    prior_counts = accumulate((count for _, count in quarter_counts), initial=0)
    train_counts = {
        start: count
        for (start, _), count in zip(quarter_counts, prior_counts)
        if count >= MIN_BACKTEST_TRAINING_ROWS
    }

    def score_quarter(start: datetime.date) -> DataFrame:
        model = fit_model(
            features_df.filter(is_history(start)), feature_columns(dropoff_time=False)
        )
        test_df = features_df.filter(F.col("quarter_start") == start.isoformat())
        return predict(model, test_df).select(
            "trip_id",
            "quarter_start",
            F.lit(train_counts[start]),
            "label",
            "prediction",
        )

    schema = "trip_id long, quarter_start date, train_rows long, label long, prediction double"
    quarter_dfs = fit_in_parallel(
        spark, score_quarter, train_counts, max(train_counts.values(), default=0)
    )
    scored = union_all([create_local_dataframe(spark, [], schema), *quarter_dfs])
    return with_group_rmse(checkpoint(scored), "quarter_start")


def boosting_error_curve(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 10,
    features_path: str | None = None,
) -> DataFrame:
    """Compute train and test error per boosting round. Round 0 predicts the mean training label.

    If the training set is empty, no model is fitted and all errors are null.
    """
    features_df = load_or_build_features(spark, data_dir, features_path).withColumn(
        "trains", is_history()
    )
    if model := fit_model_or_none(
        features_df.filter("trains"), feature_columns(), Boosting(rounds)
    ):
        staged = predict_by_round(model, features_df)
    else:
        staged = features_df.withColumn(
            "predictions", F.lit([None] * rounds).cast("array<double>")
        )
    staged = checkpoint(staged.select("trains", "label", "predictions"))
    (mean_label,) = staged.filter("trains").agg(F.avg("label")).first()
    with_baseline = F.array_prepend("predictions", F.lit(mean_label).cast("double"))
    scored = staged.select(
        "trains", "label", F.posexplode(with_baseline).alias("trees", "prediction")
    )

    splits = {"train": F.col("trains"), "test": ~F.col("trains")}
    errors = scored.groupBy("trees").agg(
        *(
            F.count_if(in_split).alias(f"{name}_rows")
            for name, in_split in splits.items()
        ),
        *(
            F.sqrt(F.avg(F.when(in_split, error() * error()))).alias(f"{name}_rmse")
            for name, in_split in splits.items()
        ),
    )
    return (
        create_local_dataframe(spark, zip(range(rounds + 1)), "trees int")
        .join(errors, "trees", "left")
        .join(median_errors(scored.filter(splits["test"]), ["trees"]), "trees", "left")
        .withColumnRenamed("median_error", "test_median_error")
        .na.fill(0, ["train_rows", "test_rows"])
    )


def model_error_by_segment(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> DataFrame:
    """Compute test error overall and by pickup hour, weekday and accident proximity."""
    features_df = load_or_build_features(spark, data_dir, features_path)
    model = fit_model(features_df.filter(is_history()), feature_columns())
    is_near = F.col("pickup_to_accident_1") <= NEAR_ACCIDENT_MILES
    segments = {
        "overall": F.lit("all"),
        "hour": F.col("pickup_datetime_hour_of_day").cast("string"),
        "weekday": F.col("pickup_datetime_day_of_week").cast("string"),
        "accident": F.when(is_near, "near").otherwise("far"),
    }
    segment_map = F.map_from_arrays(F.lit(list(segments)), F.array(*segments.values()))
    return (
        predict(model, features_df.filter(~is_history()))
        .select(
            "label", "prediction", F.explode(segment_map).alias("dimension", "segment")
        )
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg("label").alias("mean_label"),
            *error_summary(),
        )
    )
