"""End-to-end job: clean trips and accidents, train on valid rows and report every trip's role."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.models.boosting import fit_model_or_none, predict
from kerbside.models.errors import with_group_rmse
from kerbside.operators.joins import attach_features
from kerbside.plans.accidents import merge_reports
from kerbside.plans.corrections import apply_updates
from kerbside.plans.features import add_features, feature_columns
from kerbside.plans.quality import deduplicate_journeys, with_verdict
from kerbside.plans.records import DISTANCE_COLUMN, INJURED, NUM_NEIGHBOURS, is_history
from kerbside.sources.outputs import Run, save_model, store
from kerbside.sources.tables import read_accidents, read_table, read_trips
from kerbside.workspace import new_work_dir, materialize_as_parquet

log = logging.getLogger(__name__)

DISPLAY_SLOT_COLUMNS = (
    f"{DISTANCE_COLUMN}_1",
    f"{DISTANCE_COLUMN}_{NUM_NEIGHBOURS}",
    f"{INJURED}_1",
)


def clean_and_train_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on cleaned data and return every trip's role, with predictions for valid trips.

    Accident updates are applied and duplicate reports are merged into incidents. Duplicate and
    invalid trips are quarantined; the rest are split by time into train and test sets. The model
    and the ``quarantine``, ``incidents`` and ``features`` tables are written to
    ``<output_dir>/<run id>``. If the training set is empty, no model is fitted and predictions and
    errors are null.
    """
    root = output_dir or new_work_dir(spark, "clean-training")
    run = Run()
    run_dir = f"{root}/{run.run_id}"
    updates = read_table(spark, data_dir, "accident_updates")
    reports = materialize_as_parquet(
        apply_updates(read_accidents(spark, data_dir), updates), "reports"
    )
    incidents = store(merge_reports(reports), f"{run_dir}/incidents")

    trips = materialize_as_parquet(with_role(read_trips(spark, data_dir)), "roles")
    for role, count in sorted(trips.groupBy("role").count().collect()):
        log.info("Trips in role %s: %d", role, count)
    is_valid_trip = F.col("role").isin("train", "test")
    quarantined = store(trips.filter(~is_valid_trip), f"{run_dir}/quarantine")
    enriched = add_features(
        trips.filter(is_valid_trip), incidents, nearest_id="incident_id"
    )
    features = store(enriched, f"{run_dir}/features")

    model = fit_model_or_none(
        features.filter(is_history()), feature_columns(dropoff_time=False)
    )
    if model:
        log.info("Saved the model to %s", save_model(model, root, run))
    scored = predict(model, features).select(
        "trip_id",
        _train_test_role().alias("role"),
        "label",
        "incident_id",
        *DISPLAY_SLOT_COLUMNS,
        "prediction",
    )
    return with_group_rmse(
        materialize_as_parquet(scored, "scored"), "role"
    ).unionByName(quarantined.select("trip_id", "role"), allowMissingColumns=True)


def with_role(trips: DataFrame) -> DataFrame:
    """Add ``role``: ``duplicate``, else the first failed check, else ``train`` or ``test``."""
    deduplicated = deduplicate_journeys(trips).select("trip_id", "copies")
    role = (
        F.when(F.isnull("copies"), "duplicate")
        .when(F.col("verdict") != "ok", F.col("verdict"))
        .otherwise(_train_test_role())
    )
    validated = with_verdict(attach_features(trips, deduplicated, "trip_id"))
    return validated.select(*trips.columns, role.alias("role"))


def _train_test_role() -> Column:
    return F.when(is_history(), "train").otherwise("test")
