"""Removal of repeated passages, against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kerbside import settings
from kerbside.llm import repeated_spans
from kerbside.llm.repeated_spans import remove_repeated_spans
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    prose,
    make_dirty_documents,
    words,
)


def assert_removal_is_exact(spark, texts: list[str | None], k: int) -> None:
    texts = assign_doc_ids(texts)
    ngrams_by_doc = {
        doc_id: [tuple(tokens[i : i + k]) for i in range(len(tokens) - k + 1)]
        for doc_id, tokens in zip(texts, map(words, texts.values()))
    }
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams
    )
    cleaned_df = remove_repeated_spans(make_dirty_documents(spark, texts), k)
    actual = collect_by_id(cleaned_df, "n_words", "n_removed", "text", "spans")
    assert actual.keys() == texts.keys()
    for doc_id, (*summary, spans) in actual.items():
        tokens = words(texts[doc_id])
        starts = [
            i
            for i, ngram in enumerate(ngrams_by_doc[doc_id])
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {start + offset for start in starts for offset in range(k)}
        expected_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        assert summary == [len(tokens), len(removed_positions), expected_text]
        assert [i for span in spans for i in range(*span)] == sorted(removed_positions)


def make_overlapping_texts(count: int) -> list[str]:
    """Generate texts that combine random words with overlapping excerpts of a shared passage."""
    rng = random.Random(3)
    passage = words(prose(3, 2_000))

    def sample_excerpt() -> str:
        start = rng.randrange(len(passage))
        return "\n".join(passage[start : start + rng.randrange(120)])

    return [
        f"{prose(seed, seed % 50)} {sample_excerpt()} {sample_excerpt()}"
        for seed in range(100, 100 + count)
    ]


def test_handles_edge_cases_overlaps_and_minimum_length_spans(spark):
    boundary_texts = [
        f"{prose(size + seed_offset, 40)} {prose(size, size)} {prose(size + 2 * seed_offset, 40)}"
        for size in (34, 35, 36)
        for seed_offset in (1_000, 5_000)
    ]
    intra_doc_repeat = " ".join([prose(7, 50), prose(8, 30), prose(7, 50)])
    periodic_texts = [
        (prose(period, period) + " ") * (3 + 40 // period) for period in (3, 9, 20, 45)
    ]
    texts = [
        *make_overlapping_texts(40),
        *boundary_texts,
        intra_doc_repeat,
        *periodic_texts,
        "a " * 35,
        "b " * 36,
    ]
    assert_removal_is_exact(spark, [*texts, *EDGE_CASE_TEXTS], 35)


@pytest.mark.parametrize("k", [1, 12])
def test_handles_highly_branching_graph(spark, k):
    assert_removal_is_exact(
        spark, [prose(seed, seed, vocabulary=2) for seed in range(90)], k
    )


def test_removes_high_frequency_span_without_broadcast(spark, configure):
    configure(settings.MAX_BROADCAST_ROWS, 0)
    configure(settings.MAX_ROWS_PER_TASK, 20)
    texts = [
        f"{prose(seed, 20)} {prose(0, 60)} {prose(seed + 500, 20)}"
        for seed in range(1, 100)
    ]
    assert_removal_is_exact(spark, texts, 35)


def test_detects_hash_collisions_from_source_positions(spark, monkeypatch):
    original_hash_ranges = repeated_spans._hash_ranges

    def hash_with_initial_collisions(hashes, starts, ends, seed):
        return original_hash_ranges(hashes, starts, ends, seed) >> (0 if seed else 58)

    monkeypatch.setattr(repeated_spans, "_hash_ranges", hash_with_initial_collisions)
    assert_removal_is_exact(spark, make_overlapping_texts(10), 35)


def test_long_duplicate_span_compacts_into_single_path(spark, monkeypatch):
    original_compact = repeated_spans._compact
    walks = []

    def compact_spy(*dfs):
        walks.extend(original_compact(*dfs).collect())
        return original_compact(*dfs)

    monkeypatch.setattr(repeated_spans, "_compact", compact_spy)
    remove_repeated_spans(
        documents(spark, [prose(1, 1_000)] * 3 + [prose(2, 1_000)]), 35
    )
    assert sorted(walk[:3] for walk in walks) == [
        (doc_id, 0, 966) for doc_id in range(3)
    ]
    assert len({walk.path for walk in walks}) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
