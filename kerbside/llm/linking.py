"""Connected components of a pairwise match within groups, without materializing all pairs.

Each task compares only rows it has not yet connected and emits a spanning forest. A group too large
for one task is hash-partitioned into blocks, and its first block is compared with every block. This
connects a large cluster of near duplicates in linear time. Rows still outside the group's largest
component are then compared with all remaining blocks, one block pair (tile) at a time, so no edge
is missed. Connected exact duplicates collapse to one row for this second pass, which avoids
all-pairs comparisons between duplicate clusters in the same group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import group_sorted_batches
from kerbside.operators.components import connected_components
from kerbside.operators.joins import sized_lookup_join
from kerbside.workspace import (
    checkpoint,
    get_shuffle_partitions,
    materialize_as_parquet,
)

# Takes a tile's payloads and returns a function that matches one row against an array of others.
MatcherFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

TILE_KEYS = ("group", "low", "high")

# Approximate block size limits. A block holds fewer rows when their payloads are large.
BLOCK_ROWS = 1024
BLOCK_BYTES = 2 << 20

# Rows replicated to more tiles than this are exploded in two steps to spread the work across tasks.
MOST_COPIES = 2048


def find_linked_components(members: DataFrame, relation: MatcherFactory) -> DataFrame:
    """Return ``doc_id`` and ``component`` for members that ``relation`` matches within a group.

    ``members`` has ``group``, ``doc_id`` and a string or binary ``payload``. A document may be in a
    few groups. Each component is identified by the id of one of its documents.
    """
    members = materialize_as_parquet(members, "members")
    weight = F.greatest(F.octet_length("payload") / BLOCK_BYTES, F.lit(1 / BLOCK_ROWS))
    block_counts = members.groupBy("group").agg(F.ceil(F.sum(weight)).alias("blocks"))
    skewed_groups = checkpoint(block_counts.filter(F.col("blocks") > 1))
    n_skewed, max_blocks = skewed_groups.agg(F.count("*"), F.max("blocks")).first()
    find_links = partial(
        _link_blocks, relation=relation, is_vast=(max_blocks or 1) > MOST_COPIES
    )

    blocked = sized_lookup_join(
        members, skewed_groups, n_skewed, ["group"], "left"
    ).fillna({"blocks": 1})
    blocked = blocked.withColumns(
        {"block": _hash_to_block("blocks", 0), "weight": weight}
    )
    unlinked = blocked.withColumn("label", F.col("doc_id"))
    links = checkpoint(find_links(unlinked, F.lit(1)))
    if n_skewed:
        remaining = blocked.filter(F.col("block") > 0).drop("block", "blocks")
        reassigned = _reassign_blocks(remaining, _compute_components(links), n_skewed)
        links = links.union(find_links(reassigned, F.col("stray_blocks")))
    return _compute_components(links)


def _compute_components(links: DataFrame) -> DataFrame:
    return checkpoint(
        connected_components(links.distinct()).toDF("doc_id", "component")
    )


def _hash_to_block(blocks: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group", F.lit(seed)), F.col(blocks))


def _reassign_blocks(
    members: DataFrame, components: DataFrame, n_groups: int
) -> DataFrame:
    """Assign each group's rows to new blocks, with its largest component in the last blocks.

    Identical payloads in one component would produce the same links, so they are deduplicated.
    Groups with a single component need no further comparisons and are dropped.
    """
    labelled = checkpoint(
        members.join(components, "doc_id", "left")
        .groupBy(
            "group",
            F.coalesce("component", "doc_id").alias("label"),
            "payload",
            "weight",
        )
        .agg(F.min("doc_id").alias("doc_id"))
    )
    group_stats = (
        labelled.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.count("*").alias("labels"),
            F.max_by("label", "weight").alias("core"),
            F.ceil(F.max("weight")).alias("core_blocks"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        .filter(F.col("labels") > 1)
    )
    is_probe = F.col("label") != F.col("core")
    probe_blocks = F.col("stray_blocks")
    block = F.when(is_probe, _hash_to_block("stray_blocks", 1)).otherwise(
        probe_blocks + _hash_to_block("core_blocks", 1)
    )
    return sized_lookup_join(
        labelled, checkpoint(group_stats), n_groups, ["group"], "inner"
    ).withColumns({"block": block, "blocks": probe_blocks + F.col("core_blocks")})


def _link_blocks(
    dealt: DataFrame, probing_blocks: Column, relation: MatcherFactory, is_vast: bool
) -> DataFrame:
    """Link labels by comparing each group's first ``probing_blocks`` blocks with all its blocks."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for tile in group_sorted_batches(batches, TILE_KEYS):
            links += _spanning_forest(tile, relation)
            if len(links) >= BLOCK_ROWS:
                yield _links_to_batch(links)
                links = []
        yield _links_to_batch(links)

    n_partners = F.when(F.col("block") < probing_blocks, F.col("blocks")).otherwise(
        probing_blocks
    )
    n_partitions = get_shuffle_partitions(dealt.sparkSession)
    chunk_start = F.col("first")
    chunk_starts = F.sequence(F.lit(0), n_partners - 1, F.lit(MOST_COPIES))
    chunks = dealt.withColumn("first", F.explode(chunk_starts))
    if is_vast:
        chunks = chunks.repartition(n_partitions, "doc_id", "first")
    partner_blocks = F.sequence(
        chunk_start, F.least(chunk_start + MOST_COPIES, n_partners) - 1
    )
    tiles = chunks.withColumn("partner", F.explode(partner_blocks)).select(
        "group",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        (F.col("block") <= F.col("partner")).alias("probes"),
        "label",
        "payload",
    )
    # Set the partition count explicitly: a tile can take far more compute than its size suggests.
    partitioned = tiles.repartition(n_partitions, *TILE_KEYS)
    return partitioned.sortWithinPartitions(
        *TILE_KEYS, F.desc("probes"), "label"
    ).mapInArrow(link_partition, "a long, b long")


def _spanning_forest(
    tile: pa.RecordBatch, relation: MatcherFactory
) -> Iterator[tuple[int, int]]:
    """Yield edges by matching each probe row against later rows not yet connected to it."""
    labels = tile["label"].to_numpy().copy()
    matcher = relation(tile["payload"])
    for row in range(min(tile["probes"].true_count, len(tile) - 1)):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        if not candidates.size:
            return
        matched_labels = labels[candidates[matcher(row, candidates)]]
        if matched_labels.size:
            yield from ((labels[row], label) for label in set(matched_labels.tolist()))
            labels[np.isin(labels, matched_labels)] = labels[row]


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": endpoints.min(axis=1), "b": endpoints.max(axis=1)})
