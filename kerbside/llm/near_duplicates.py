"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text in a single scan. Banding puts similar documents into the same buckets.
2. Within each bucket, filter out dissimilar pairs using signatures of one byte per bin, and connect
   the rest into candidate clusters. No text is shuffled just for sharing a passage with thousands
   of other documents.
3. Shuffle the texts of each candidate cluster once and compare their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from kerbside.llm.corpus import select_texts_with_unique_ids, join_by_id, map_texts
from kerbside.llm.linking import MatcherFactory, find_linked_components
from kerbside.llm.sketching import (
    SimilarityConfig,
    band_keys,
    hash_shingles,
    index_shingles,
    compute_sketches,
)
from kerbside.operators.joins import lookup_join
from kerbside.workspace import materialize_as_parquet


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is the one kept. The similarity threshold is inclusive. A text with fewer words than a shingle
    counts as one shingle; a null, empty or blank text has none and matches nothing. Null and
    duplicate ids are handled by ``deduplicate_by_id``. Empty input returns no rows, and other
    columns are ignored.
    """
    texts = select_texts_with_unique_ids(docs)
    sketches = materialize_as_parquet(_sketch_texts(texts, similarity), "sketches")
    candidates = find_linked_components(
        _find_candidate_buckets(sketches), _make_sketch_matcher(similarity)
    )
    candidate_texts = join_by_id(texts, candidates, candidates.count(), "inner").select(
        F.col("component").alias("group"), "doc_id", F.col("text").alias("payload")
    )
    components = find_linked_components(
        candidate_texts, _make_jaccard_matcher(similarity)
    )

    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    labelled = lookup_join(components, min_ids, ["component"])
    component_id = F.coalesce("smallest", "doc_id")
    return sketches.join(labelled, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = hash_shingles(batch["text"], similarity)
        sketches = compute_sketches(hashes, offsets, similarity.bins)
        row_bounds = np.arange(len(batch) + 1)
        keys = band_keys(sketches, similarity.bands)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "bands": to_list_array(keys.ravel(), row_bounds * similarity.bands),
            "signature": to_binary_array(
                sketches.astype(np.uint8).ravel(), row_bounds * similarity.bins
            ),
        }

    schema = "doc_id long, n_shingles long, bands array<long>, signature binary"
    return map_texts(texts, sketch_batch, schema)


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the signatures in each multi-document bucket, deduplicating buckets by membership."""
    entries = sketches.filter(F.col("n_shingles") > 0).select(
        F.explode("bands").alias("group"), "doc_id"
    )
    candidate_buckets = (
        entries.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first"),
            F.bit_xor(F.xxhash64("doc_id")).alias("checksum"),
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "first", "checksum")
        .agg(F.min("group").alias("group"))
    )
    signatures = sketches.select("doc_id", F.col("signature").alias("payload"))
    members = lookup_join(
        entries, candidate_buckets.select("group"), ["group"], "left_semi"
    )
    return members.join(signatures, "doc_id")


def _make_sketch_matcher(similarity: SimilarityConfig) -> MatcherFactory:
    bins = similarity.bins
    min_matching_bins = similarity.least_agreement

    def build_matcher(signatures: pa.Array):
        matrix = to_ragged_bytes(signatures)[0].reshape(-1, bins)
        return (
            lambda row, candidates: (matrix[candidates] == matrix[row]).sum(axis=1)
            >= min_matching_bins
        )

    return build_matcher


def _make_jaccard_matcher(similarity: SimilarityConfig) -> MatcherFactory:
    def build_matcher(texts: pa.Array):
        shingles, offsets = index_shingles(texts, similarity.shingle_words)
        sizes = np.diff(offsets)
        probe_mask = np.zeros(shingles.size, bool)

        def are_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            probe_shingles = shingles[offsets[row] : offsets[row + 1]]
            probe_mask[probe_shingles] = True
            is_shared = probe_mask[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            probe_mask[probe_shingles] = False
            overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
            return 100 * overlap >= similarity.percent * (
                sizes[row] + sizes[candidates] - overlap
            )

        return are_similar

    return build_matcher
