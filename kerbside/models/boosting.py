"""Gradient-boosted regression trees on named feature columns and a ``label``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.joins import row_hash
from kerbside.workspace import checkpoint, create_local_dataframe

log = logging.getLogger(__name__)

FEATURES = "features"
INDEXED_FEATURES = "indexed_features"

# Each tree level is a Spark job over all partitions, so very small partitions only add overhead.
_MIN_PARTITION_ROWS = 25_000
_MAX_PARTITION_ROWS = 500_000
_MAX_SMALL_PARTITIONS = 8

# A single fit leaves the cluster idle between its many short jobs, so run several concurrently.
_MAX_CONCURRENT_FITS = 6

# MLlib caches a few hundred bytes per training row and reads them at every tree level. Above this
# many rows per core, concurrent fits evict each other's cached rows to disk.
_CACHED_ROWS_PER_CORE = 2_000_000

Choice = TypeVar("Choice")
Result = TypeVar("Result")


class NoTrainingRows(ValueError):
    """Raised when the training data is empty."""


@dataclass(frozen=True)
class Boosting:
    """Model hyperparameters. The loss is always squared error."""

    rounds: int = 10
    max_depth: int = 5
    step: float = 0.1
    max_categories: int = 20
    seed: int = 1


@dataclass(frozen=True)
class TrainingSet:
    """Fitted feature transformers, the ``indexed`` training data and its row count (``rows``)."""

    assembler: VectorAssembler
    indexer: VectorIndexerModel
    indexed: DataFrame
    rows: int

    def fit(self, params: Boosting) -> PipelineModel:
        """Fit the trees and combine them with the feature transformers into a savable pipeline."""
        return PipelineModel(
            [self.assembler, self.indexer, train_gbt(self.indexed, params)]
        )


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into a ``features`` vector, keeping their names in its metadata."""
    return _build_assembler(feature_cols).transform(df)


def index_categoricals(
    assembled_df: DataFrame, max_categories: int = 20
) -> VectorIndexerModel:
    """Fit an indexer that treats features with at most ``max_categories`` values as categorical.

    The model adds ``indexed_features``. Unseen values map to an extra index.
    """
    indexer = VectorIndexer(
        inputCol=FEATURES,
        outputCol=INDEXED_FEATURES,
        maxCategories=max_categories,
        handleInvalid="keep",
    )
    return indexer.fit(assembled_df)


def train_gbt(
    indexed_df: DataFrame, params: Boosting = Boosting()
) -> GBTRegressionModel:
    """Fit a GBT regressor on ``indexed_features`` and ``label``."""
    regressor = GBTRegressor(
        featuresCol=INDEXED_FEATURES,
        lossType="squared",
        maxIter=params.rounds,
        maxDepth=params.max_depth,
        stepSize=params.step,
        seed=params.seed,
    )
    return regressor.fit(indexed_df)


def fit_model(
    train_df: DataFrame, feature_cols: Sequence[str], params: Boosting = Boosting()
) -> PipelineModel:
    """Fit the feature transformers and trees on ``train_df`` only, and return a savable pipeline.

    The result does not depend on row order or partitioning. ``train_df`` is scanned twice and must
    not be empty.
    """
    return build_training_set(train_df, feature_cols, params.max_categories).fit(params)


def build_training_set(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    max_categories: int = Boosting.max_categories,
) -> TrainingSet:
    """Run the preprocessing step of ``fit_model``, reusable for the same rows and features."""
    rows = train_df.count()
    examples = train_df.select(*feature_cols, "label")
    if not rows:
        raise NoTrainingRows("a model cannot be fitted without training rows")
    if rows <= max_categories:
        # MLlib requires more rows than categories. Replicating all rows equally preserves the splits.
        copies = F.array_repeat(F.lit(0), max_categories + 1)
        examples = examples.withColumn("_copy", F.explode(copies))

    assembler = _build_assembler(feature_cols)
    assembled_df = checkpoint(
        assembler.transform(_repartition_by_content(examples, rows)).select(
            FEATURES, "label"
        )
    )
    indexer = index_categoricals(assembled_df, max_categories)
    return TrainingSet(assembler, indexer, indexer.transform(assembled_df), rows)


def fit_model_or_none(
    train_df: DataFrame, feature_cols: Sequence[str], params: Boosting = Boosting()
) -> PipelineModel | None:
    """Like ``fit_model``, but return None on empty input so that jobs can report null predictions."""
    try:
        return fit_model(train_df, feature_cols, params)
    except NoTrainingRows:
        log.warning("There are no training rows, so there is no model")
        return None


def fit_in_parallel(
    spark: SparkSession,
    fit_fn: Callable[[Choice], Result],
    configs: Iterable[Choice],
    rows: int = 0,
) -> list[Result]:
    """Call ``fit_fn`` on each of ``configs`` in a thread pool and return the results in order.

    ``rows`` is the row count of the largest training set. Larger values reduce concurrency.
    """
    cache_capacity = (
        _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // max(rows, 1)
    )
    with ThreadPoolExecutor(min(max(cache_capacity, 1), _MAX_CONCURRENT_FITS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), config)
            for config in configs
        ]
        return [future.result() for future in futures]


def feature_names(model: PipelineModel) -> list[str]:
    return model.stages[0].getInputCols()


def encode(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model's feature transformers, adding ``features`` and ``indexed_features``."""
    return PipelineModel(model.stages[:-1]).transform(df)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction``, which is null if ``model`` is None."""
    if model is None:
        return df.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(df).drop(FEATURES, INDEXED_FEATURES)


def predict_by_round(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predictions``: an array whose n-th entry is the prediction of the first n trees."""
    ensemble = model.stages[-1]
    scored_df = encode(model, df)
    weighted_predictions = []
    for tree_idx, (tree, weight) in enumerate(
        zip(ensemble.trees, ensemble.treeWeights)
    ):
        prediction_col = f"_tree_{tree_idx}"
        scored_df = (
            tree.setFeaturesCol(INDEXED_FEATURES)
            .setPredictionCol(prediction_col)
            .transform(scored_df)
        )
        weighted_predictions.append(F.col(prediction_col) * weight)
    return scored_df.select(
        *df.columns, F.array(*accumulate(weighted_predictions)).alias("predictions")
    )


def get_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return ``idx``, ``name`` and ``importance`` per feature, and log the non-zero importances."""
    names = feature_names(model)
    importances = model.stages[-1].featureImportances.toArray()
    for name, importance in zip(names, importances):
        if importance:
            log.info("Importance of %s: %.6f", name, importance)
    rows = zip(range(len(names)), names, importances)
    return create_local_dataframe(
        spark, rows, "idx int, name string, importance double"
    )


def _build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES)


def _repartition_by_content(df: DataFrame, rows: int) -> DataFrame:
    """Partition evenly and sort by row hash, because MLlib samples split points by position."""
    small_input_partitions = min(rows // _MIN_PARTITION_ROWS + 1, _MAX_SMALL_PARTITIONS)
    hashed_df = df.withColumn("_hash", row_hash(df))
    num_partitions = max(rows // _MAX_PARTITION_ROWS + 1, small_input_partitions)
    return hashed_df.repartition(num_partitions, "_hash").sortWithinPartitions("_hash")
