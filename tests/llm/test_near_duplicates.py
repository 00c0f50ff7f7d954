"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from kerbside import settings
from kerbside.llm import linking
from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.sketching import EMPTY_BIN, SimilarityConfig, compute_sketches
from kerbside.workspace import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    assign_doc_ids,
    prose,
    make_dirty_documents,
    words,
)


def brute_force_groups(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> dict:
    def get_shingles(text: str | None) -> set[tuple]:
        tokens = words(ascii_lower(text))
        size = similarity.shingle_words
        return {
            tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(set_a) + len(set_b) - overlap
        ):
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    }


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    tokens = words(text)
    for i in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def assert_groups_are_exact(
    spark, texts: list[str | None], similarity: SimilarityConfig
) -> None:
    texts = assign_doc_ids(texts)
    result_df = find_near_duplicates(make_dirty_documents(spark, texts), similarity)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts, similarity)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=3, percent=85)]
)
def test_handles_edge_cases_transitive_matches_and_threshold_pairs(spark, similarity):
    passage = words(prose(3, 400))
    chained_texts = [
        " ".join(passage[start : start + 100]) for start in range(0, 300, 6)
    ]
    boundary_texts = [
        " ".join(words(prose(seed, 200))[: n_shingles + similarity.shingle_words - 1])
        for seed in range(10, 30)
        for n_shingles in (100, similarity.percent - seed % 2)
    ]
    assert_groups_are_exact(
        spark, [*EDGE_CASE_TEXTS, *chained_texts, *boundary_texts], similarity
    )


def test_splitting_large_group_into_blocks_preserves_connectivity(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    configure(settings.MAX_BROADCAST_ROWS, 0)
    variants = [
        apply_random_edits(prose(4, 120), seed % 5, seed) for seed in range(150)
    ]
    outlier_near_duplicates = [f"{text} more" for text in variants[4::15]]
    assert_groups_are_exact(
        spark, variants + outlier_near_duplicates, SimilarityConfig(3, 85)
    )


def test_path_spanning_many_blocks_forms_one_component(spark, monkeypatch):
    def make_adjacency_matcher(payloads):
        values = payloads.cast("int64").to_numpy()
        return lambda row, candidates: abs(values[candidates] - values[row]) == 1

    monkeypatch.setattr(linking, "BLOCK_ROWS", 8)
    monkeypatch.setattr(linking, "MOST_COPIES", 5)
    rows = [(0, doc_id, str(doc_id)) for doc_id in [*range(60), *range(70, 100), 200]]
    members_df = create_local_dataframe(
        spark, rows, "group long, doc_id long, payload string"
    )
    sizes_df = (
        linking.find_linked_components(members_df, make_adjacency_matcher)
        .groupBy("component")
        .count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [30, 60]


def test_two_duplicate_clusters_in_one_group_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    comparisons = spark.sparkContext.accumulator(0)

    def make_equality_matcher(payloads):
        values = payloads.cast("int64").to_numpy()

        def are_equal(row, candidates):
            comparisons.add(candidates.size)
            return values[candidates] == values[row]

        return are_equal

    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    rows = [(0, doc_id, str(doc_id % 2)) for doc_id in range(1_000)]
    members_df = create_local_dataframe(
        spark, rows, "group long, doc_id long, payload string"
    )
    sizes_df = (
        linking.find_linked_components(members_df, make_equality_matcher)
        .groupBy("component")
        .count()
    )
    assert [row["count"] for row in sizes_df.collect()] == [500, 500]
    assert comparisons.value < 2 * linking.BLOCK_ROWS * len(rows)


@pytest.mark.parametrize("size", [1, 10, 100, 2_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    n_bins = 128
    hashes = np.random.default_rng(size).integers(2**63, size=(100, 5 * size))
    sketches_a, sketches_b = (
        compute_sketches(
            subset.astype(np.uint64).ravel(),
            lengths_to_offsets([4 * size] * 100),
            n_bins,
        )
        for subset in (hashes[:, size:], hashes[:, :-size])
    )
    jaccard_estimates = (sketches_a == sketches_b).mean(axis=1)
    assert (sketches_a != EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(0.6, abs=0.02)
    assert jaccard_estimates.std() < 1.2 * np.sqrt(0.6 * 0.4 / n_bins)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
