"""Retraining job: append new files to the historical data, retrain, and keep the better model."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import epoch_days, month_start
from kerbside.models.boosting import fit_model_or_none, predict
from kerbside.models.errors import evaluate_rmse
from kerbside.plans.enrichment import read_dated_accidents
from kerbside.plans.features import add_features, feature_columns
from kerbside.plans.records import (
    CASUALTIES,
    ACCIDENT_SITE,
    TRIP_COLUMNS,
    is_complete,
    is_history,
)
from kerbside.sources.day_table import PartitionedTable
from kerbside.sources.outputs import (
    ModelRegistry,
    Run,
    SavedModel,
    load_model,
    save_model,
)
from kerbside.sources.schemas import ACCIDENT_FILE_SCHEMA, TRIP_FILE_SCHEMA
from kerbside.sources.tables import read_trips
from kerbside.streaming.landing import ingest_folder
from kerbside.workspace import materialize_as_parquet

log = logging.getLogger(__name__)

TEST_START = datetime.date(2016, 11, 1)

# Each batch of files is assigned ids from a block of 2^40 that no stored row uses.
_BLOCK_BITS = 40
_MAX_BLOCK_ID = 2 ** (63 - _BLOCK_BITS) - 1


def retrain(
    spark: SparkSession,
    data_dir: str,
    trip_folder: str,
    accident_folder: str,
    store_dir: str,
    test_start: datetime.date = TEST_START,
) -> DataFrame:
    """Compare the active model with a new one on the ingested trips from ``test_start`` onwards.

    ``<store_dir>/trips`` and ``/accidents`` are bootstrapped from ``data_dir`` and ingest each CSV
    file once. The ``current`` model is loaded from the registry at ``<store_dir>/models``, or is
    trained on the original trips if no model is active. The ``candidate`` is trained on all but
    the test trips, and is promoted if its test RMSE is strictly lower. A model with no training
    rows is not fitted, and its predictions and RMSE are null.
    """
    trips = _load_extended_trips(spark, data_dir, trip_folder, f"{store_dir}/trips")
    accidents = _load_extended_accidents(
        spark, data_dir, accident_folder, f"{store_dir}/accidents"
    )
    features = add_features(trips.filter(is_complete()), accidents, keep=["file_name"])
    features = materialize_as_parquet(features, "features")
    registry = ModelRegistry(spark, f"{store_dir}/models")
    is_original = F.isnull("file_name")
    is_test = ~is_original & ~is_history(test_start)

    def fit_and_save(
        train: DataFrame,
    ) -> tuple[PipelineModel | None, SavedModel | None]:
        model = fit_model_or_none(train, feature_columns(dropoff_time=False))
        return model, model and SavedModel(
            save_model(model, registry.folder, Run()), train.count()
        )

    if saved_current := registry.in_use():
        current = load_model(saved_current.path)
    else:
        current, saved_current = fit_and_save(features.filter(is_original))
        if saved_current:
            registry.put_in_use(saved_current)
    candidate, saved_candidate = fit_and_save(features.filter(~is_test))

    scored, rmse = _compare_models(
        features.filter(is_test), current=current, candidate=candidate
    )
    is_better = None not in rmse.values() and rmse["candidate"] < rmse["current"]
    promoted = is_better or (saved_candidate is not None and saved_current is None)
    if promoted:
        registry.put_in_use(saved_candidate)
    log.info("Test RMSE: %s. The model in use is %s", rmse, registry.in_use())

    saved_models = {"current": saved_current, "candidate": saved_candidate}
    return scored.select(
        "file_name",
        "pickup_datetime",
        "label",
        *(
            F.lit(m.rows if m else 0).cast("long").alias(f"{n}_rows")
            for n, m in saved_models.items()
        ),
        *(f"{name}_prediction" for name in saved_models),
        *(
            F.lit(rmse[name]).cast("double").alias(f"{name}_rmse")
            for name in saved_models
        ),
        F.lit(promoted).alias("promoted"),
    )


def _compare_models(
    test: DataFrame, **models: PipelineModel | None
) -> tuple[DataFrame, dict]:
    """Return the test trips with each model's ``<name>_prediction``, and each model's RMSE."""
    prediction_columns = {name: f"{name}_prediction" for name in models}
    for name, model in models.items():
        test = predict(model, test).withColumnRenamed(
            "prediction", prediction_columns[name]
        )
    predictions = test.select(
        "file_name", "pickup_datetime", "label", *prediction_columns.values()
    )
    scored = materialize_as_parquet(predictions, "scored")
    return scored, {
        name: evaluate_rmse(scored.withColumnRenamed(column, "prediction")).first()[0]
        for name, column in prediction_columns.items()
    }


def _load_extended_trips(
    spark: SparkSession, data_dir: str, landing_dir: str, table_path: str
) -> DataFrame:
    table = PartitionedTable(
        spark, table_path, epoch_days(month_start("pickup_datetime"))
    )
    history = read_trips(spark, data_dir).select(*TRIP_COLUMNS)
    ingest_folder(
        table, landing_dir, TRIP_FILE_SCHEMA, _bootstrap_table(table, history)
    )
    return table.read()


def _load_extended_accidents(
    spark: SparkSession, data_dir: str, landing_dir: str, table_path: str
) -> DataFrame:
    table = PartitionedTable(spark, table_path, epoch_days(month_start("accident_day")))
    required_columns = "accident_id", "accident_day", *ACCIDENT_SITE, *CASUALTIES
    conform = _bootstrap_table(
        table, read_dated_accidents(spark, data_dir).select(*required_columns)
    )

    def transform_batch(batch: DataFrame) -> DataFrame:
        return conform(batch.withColumnRenamed("date", "accident_day"))

    ingest_folder(table, landing_dir, ACCIDENT_FILE_SCHEMA, transform_batch)
    return table.read()


def _bootstrap_table(
    table: PartitionedTable, history: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Commit ``history`` once and return a function that conforms new batches to the table schema.

    The first column of ``history`` must be its id. The returned function assigns unused ids.
    """
    id_column, *value_columns = history.columns
    table.commit("history", history.withColumn("file_name", F.lit(None).cast("string")))

    def assign_ids(batch: DataFrame) -> DataFrame:
        used_blocks = (
            table.read()
            .select(F.shiftright(id_column, _BLOCK_BITS).alias("block"))
            .distinct()
        )
        free_blocks = (
            used_blocks.filter(F.col("block") < _MAX_BLOCK_ID)
            .selectExpr("block + 1")
            .subtract(used_blocks)
        )
        block_id = free_blocks.toDF("block").agg(F.max("block")).first()[0] or 0
        new_id = F.col("line") + (block_id << _BLOCK_BITS)
        return batch.select(new_id.alias(id_column), *value_columns, "file_name")

    return assign_ids
