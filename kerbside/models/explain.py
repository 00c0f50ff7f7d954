"""Decompose each prediction of a boosted model into per-feature contributions.

A tree node predicts the mean of the training rows that reach it. Each split on a row's decision
path changes that mean, and the change is attributed to the split feature. The contributions from
all trees plus the root means sum exactly to the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.values import numeric_array_literal
from kerbside.models.boosting import encode, feature_names
from kerbside.workspace import new_work_dir

Tree = dict[int, Row]


def with_contributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``, ``baseline`` and ``contributions``, a struct with a field per feature.

    Contributions depend only on the leaf a row reaches, so they are precomputed per leaf and
    looked up by leaf index. No shuffle is required.
    """
    ensemble = model.stages[-1]
    names = feature_names(model)
    trees = _extract_trees(df.sparkSession, ensemble)
    weights = ensemble.treeWeights
    baseline = sum(weight * tree[0].prediction for weight, tree in zip(weights, trees))

    contributions = F.array_repeat(F.lit(0.0), len(names))
    for tree_idx, (weight, tree) in enumerate(zip(weights, trees)):
        leaf_contributions = weight * np.array(
            list(_iter_leaf_contributions(tree, 0, np.zeros(len(names))))
        )
        tree_contributions = numeric_array_literal(leaf_contributions)[
            F.col("_leaves")[tree_idx].cast("int")
        ]
        contributions = F.zip_with(
            contributions, tree_contributions, lambda acc, x: acc + x
        )

    contributions_struct = F.struct(
        *(F.col("_credits")[index].alias(name) for index, name in enumerate(names))
    )
    return (
        ensemble.transform(encode(model, df), {ensemble.leafCol: "_leaves"})
        .withColumn("_leaves", vector_to_array("_leaves"))
        .withColumn("_credits", contributions)
        .withColumns(
            {"baseline": F.lit(baseline), "contributions": contributions_struct}
        )
        .select(*df.columns, "prediction", "baseline", "contributions")
    )


def _extract_trees(spark: SparkSession, ensemble: GBTRegressionModel) -> list[Tree]:
    """Return each tree's nodes by id. PySpark only exposes them in a saved model's Parquet data."""
    model_dir = new_work_dir(spark, "trees")
    ensemble.save(model_dir)
    trees: list[Tree] = [{} for _ in ensemble.treeWeights]
    for node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").collect()
    ):
        trees[node.treeID][node.id] = node
    return trees


def _iter_leaf_contributions(
    tree: Tree, node_id: int, path_contributions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the feature contributions of each leaf under a node, in MLlib's left-to-right order."""
    node = tree[node_id]
    if node.leftChild < 0:
        yield path_contributions
        return
    for child_id in (node.leftChild, node.rightChild):
        contributions = path_contributions.copy()
        contributions[node.split.featureIndex] += (
            tree[child_id].prediction - node.prediction
        )
        yield from _iter_leaf_contributions(tree, child_id, contributions)
