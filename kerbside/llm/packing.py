"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the plan needs only a histogram of lengths, which has
at most ``capacity`` entries regardless of corpus size. Pieces are then assigned to the plan's slots
by their rank within each length. This packs the corpus globally rather than per partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_binary_array,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from kerbside.llm.corpus import select_texts_with_unique_ids
from kerbside.llm.encoding import broadcast_tokenizer
from kerbside.workspace import (
    get_shuffle_partitions,
    create_local_dataframe,
    materialize_as_parquet,
)

BUCKETS_PER_TASK = 8

# Each entry is one sequence's piece counts by length, and the number of sequences packed that way.
PackingPlan = list[tuple[Counter, int]]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.

    Every document ends with ``end_id``; a null or empty text produces only that token. Documents
    are split only if they exceed ``capacity``: the first piece holds the remainder and the rest are
    full. Null and duplicate ids are handled by ``deduplicate_by_id``; other columns are ignored.
    """
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode_documents(batch["text"], end_id)
            full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            doc_indices = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece_indices = concat_ranges(np.zeros_like(full_pieces), full_pieces + 1)
            lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[doc_indices],
                    "length": lengths,
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts_with_unique_ids(docs).mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both gapless from 0.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are placed by ``key``, so
    the result is deterministic. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    all other columns are preserved. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    slots = create_local_dataframe(
        spark,
        _places(plan_sequences(length_counts, capacity)),
        "size long, first_rank long, end_rank long, copies long, sequence long, position long",
    )
    join_condition = (
        (F.col("length") == F.col("size"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank"))
    )
    return (
        _rank_within_length(pieces, length_counts, key)
        .join(F.broadcast(slots), join_condition)
        .select(
            "row.*",
            F.expr("sequence + (rank - first_rank) div copies").alias("sequence_id"),
            F.expr("position + (rank - first_rank) % copies * size").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's packed ``ids`` with the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Greedily fill each sequence with the best-fitting combination of the remaining lengths.

    This search can use up short pieces early and leave long ones poorly packed, so it is also
    run with the longest piece placed first (Fleszar and Hindi, "New heuristics for one-dimensional
    bin-packing", 2002). The plan with fewer sequences is returned.
    """
    plans = [
        _build_plan(Counter(length_counts), capacity, longest_first)
        for longest_first in (True, False)
    ]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def find_best_fit_combination(
    length_counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the piece counts with the largest total within ``capacity``, favouring long pieces."""
    lengths = sorted(length for length in length_counts if length <= capacity)
    capacity_mask = (2 << capacity) - 1
    # Subset sum: bit t of reachable[i] is set if pieces of the i shortest lengths can sum to t.
    reachable = [1]
    for length in lengths:
        totals = reachable[-1]
        copies = min(length_counts[length], capacity // length)
        step = 1
        while copies and totals != capacity_mask:
            step = min(step, copies)
            totals |= (totals << step * length) & capacity_mask
            copies, step = copies - step, 2 * step
        reachable.append(totals)

    combination = Counter()
    total = reachable.pop().bit_length() - 1
    for length, shorter_totals in zip(reversed(lengths), reversed(reachable)):
        if length <= total:
            copies = min(length_counts[length], total // length)
            while not shorter_totals >> (total - copies * length) & 1:
                copies -= 1
            combination[length] = copies
            total -= copies * length
    return +combination


def _build_plan(
    length_counts: Counter, capacity: int, longest_first: bool
) -> PackingPlan:
    """Build a plan, applying each combination in bulk since it is optimal while its pieces last."""
    plan = []
    while length_counts:
        reserved = Counter([max(length_counts)] if longest_first else [])
        length_counts.subtract(reserved)
        combination = reserved + find_best_fit_combination(
            length_counts, capacity - sum(reserved)
        )
        length_counts.update(reserved)
        repeats = min(
            length_counts[length] // copies for length, copies in combination.items()
        )
        length_counts -= {
            length: copies * repeats for length, copies in combination.items()
        }
        plan.append((combination, repeats))
    return plan


def _places(plan: PackingPlan) -> Iterator[tuple]:
    """Yield the rank range and first slot for each length in each combination."""
    next_rank, sequence_id = Counter(), 0
    for combination, repeats in plan:
        position = 0
        for length, copies in sorted(combination.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            yield length, first_rank, next_rank[length], copies, sequence_id, position
            position += length * copies
        sequence_id += repeats


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int], key: Sequence[str]
) -> DataFrame:
    """Return each piece as ``row``, with its ``length`` and zero-based ``rank`` within that length.

    To avoid skew, frequent lengths are hashed into buckets that are ranked separately. The bucket
    table has at most one row per length plus ``BUCKETS_PER_TASK`` per task, so it can be broadcast.
    """
    spark = pieces.sparkSession
    rows_per_bucket = 1 + sum(length_counts.values()) // (
        BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    )
    bucket_counts = [
        (length, 1 + count // rows_per_bucket)
        for length, count in length_counts.items()
    ]
    bucketed = (
        pieces.select(F.struct("*").alias("row"), "length", F.struct(*key).alias("key"))
        .join(
            F.broadcast(
                create_local_dataframe(
                    spark, bucket_counts, "length long, buckets long"
                )
            ),
            "length",
        )
        .withColumn("bucket", F.pmod(F.xxhash64("key"), F.col("buckets")))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    )
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", (cumulative_count - F.col("count")).alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("key")
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "bucket"]).select(
        "row", "length", (F.col("before") + rank_in_bucket - 1).alias("rank")
    )
