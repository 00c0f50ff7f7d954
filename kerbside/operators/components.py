"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.operators.joins import lookup_join, sized_lookup_join
from kerbside.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges``, which has two ``long`` columns.

    A component is labelled with one of its node ids. Each iteration contracts nodes that share a
    randomly chosen representative, which roughly halves even a long path (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). Once the edge count
    is within the per-task limit, a single task labels the remaining graph.
    """
    max_edges_per_task = settings.MAX_EDGES_PER_TASK.get(edges.sparkSession)
    edges = checkpoint(edges.toDF("a", "b"))
    contractions = []
    while (edge_count := edges.count()) > max_edges_per_task:
        contraction = checkpoint(_choose_representatives(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            representatives = contraction.toDF(endpoint, "leader")
            edges = sized_lookup_join(
                edges, representatives, 2 * edge_count, [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint(canonical_edges.filter(F.col("a") != F.col("b")).distinct())
        contractions.append(contraction)

    labels = _label_in_single_partition(edges)
    for contraction in reversed(contractions):
        labelled_df = lookup_join(
            contraction, labels.toDF("leader", "component"), ["leader"]
        )
        labels = labelled_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: whichever of it and its neighbours has the lowest seeded hash."""
    min_hash_node = F.when(
        F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed)), F.col("a")
    )
    return (
        edges.select(F.explode(F.array("a", "b")), min_hash_node.otherwise(F.col("b")))
        .toDF("node", "candidate")
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64("candidate", F.lit(seed))).alias("leader")
        )
    )


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        endpoints = [np.array([batch["a"], batch["b"]]) for batch in batches]
        if not endpoints:
            return
        nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
        parent = np.arange(nodes.size)
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch([nodes, nodes[parent]], ["node", "component"])

    return edges.repartition(1).mapInArrow(
        label_components, "node long, component long"
    )
