"""End-to-end job: load CSV files, train and evaluate a model, and save it with its predictions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.models.boosting import (
    FEATURES,
    Boosting,
    fit_model_or_none,
    get_feature_importances,
    predict,
)
from kerbside.models.errors import evaluate_rmse
from kerbside.operators.joins import attach_features
from kerbside.operators.prepare import is_sampled, preview, train_test_split
from kerbside.operators.ranking import Ties
from kerbside.operators.summary import approx_row_count
from kerbside.plans.features import add_features, feature_columns
from kerbside.plans.ingest import load_dated_accidents, load_trips
from kerbside.plans.records import NUM_NEIGHBOURS, duration_seconds, is_complete
from kerbside.plans.sampling import SAMPLE_FRACTION, SEED
from kerbside.sources.outputs import Run, save_model, write_predictions
from kerbside.workspace import checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobPaths:
    """Input and output paths for a job mode, under a common root directory."""

    trips: str
    accidents: str
    models: str
    predictions: str

    @classmethod
    def under(cls, root: str, mode: str) -> JobPaths:
        return cls(
            trips=f"{root}/data/{mode}/taxi_data",
            accidents=f"{root}/data/{mode}/accident_data",
            models=f"{root}/output/models/{mode}",
            predictions=f"{root}/output/predictions/{mode}",
        )


@dataclass(frozen=True)
class JobSettings:
    """Sampling, join and training settings. See ``features.add_features`` for ``drop_gaps``."""

    sample_fraction: float = SAMPLE_FRACTION
    seed: int = SEED
    neighbours: int = NUM_NEIGHBOURS
    ties: Ties = "id"
    drop_gaps: bool = False
    boosting: Boosting = Boosting()


@dataclass(frozen=True)
class JobResult:
    """Outputs of a job run.

    ``trips`` holds every loaded trip with its ``role``: unsampled, incomplete, train or test. If
    the training set is empty, no model is fitted, nothing is saved, and the other fields are None.
    """

    trips: DataFrame
    model: PipelineModel | None = None
    importances: DataFrame | None = None
    rmse: float | None = None
    model_path: str | None = None
    predictions_path: str | None = None


def run_duration_job(
    spark: SparkSession,
    root: str,
    mode: str = "dev",
    settings: JobSettings = JobSettings(),
) -> JobResult:
    """Load, sample, enrich, split, fit, evaluate and save, under a new run id.

    The same files and seed give the same sample, split and model on any cluster.
    """
    run, paths = Run(mode), JobPaths.under(root, mode)
    trips = load_trips(spark, paths.trips)
    accidents = load_dated_accidents(spark, paths.accidents)

    in_sample = is_sampled("trip_id", settings.sample_fraction, settings.seed)
    eligible_trips = trips.filter(in_sample & is_complete())
    enriched = add_features(
        eligible_trips,
        accidents,
        settings.neighbours,
        settings.ties,
        settings.drop_gaps,
    )
    features = materialize_as_parquet(enriched, "features")
    (row_count,) = approx_row_count(features).first()
    log.info("Prepared table: %d rows\n%s", row_count, features.schema.treeString())

    train, test = train_test_split(features, "trip_id", seed=settings.seed)
    model = fit_model_or_none(
        train, feature_columns(settings.neighbours), settings.boosting
    )
    scored = checkpoint(predict(model, test).select("trip_id", "prediction", "label"))
    (rmse,) = evaluate_rmse(scored).first()
    trip_results = _assign_roles(trips, in_sample, train, scored).withColumn(
        "rmse", F.lit(rmse).cast("double")
    )
    if model is None:
        return JobResult(trip_results)

    model_path = save_model(model, paths.models, run)
    predictions_path = write_predictions(scored, paths.predictions, run)
    log.info(
        "Saved the model to %s and its predictions to %s", model_path, predictions_path
    )
    for example in preview(
        model.transform(test), ["prediction", "label", FEATURES]
    ).collect():
        log.info("Example: prediction %.1f, label %d, features %s", *example)
    log.info("Test RMSE: %s seconds", rmse)
    return JobResult(
        trip_results,
        model,
        get_feature_importances(spark, model),
        rmse,
        model_path,
        predictions_path,
    )


def _assign_roles(
    trips: DataFrame, in_sample: Column, train: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return every trip with its role and prediction. Only sampled trips are joined."""
    roles = scored.select("trip_id", F.lit("test").alias("role"), "prediction").union(
        train.select("trip_id", F.lit("train"), F.lit(None))
    )
    sampled = attach_features(trips.filter(in_sample), roles, "trip_id")
    unsampled = trips.filter(~in_sample).withColumn("role", F.lit("unsampled"))
    return sampled.unionByName(unsampled, allowMissingColumns=True).select(
        "file_name",
        "pickup_datetime",
        duration_seconds().alias("label"),
        F.coalesce("role", F.lit("incomplete")).alias("role"),
        "prediction",
    )
