"""Tests for fuse filters, snapshots and exact deduplication."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.llm import exact_duplicates as module
from kerbside.llm.exact_duplicates import Snapshot, find_exact_duplicates
from kerbside.llm.fuse_filter import FuseFilter
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    assign_doc_ids,
    prose,
    make_dirty_documents,
)

TEXTS = assign_doc_ids(
    [
        *(prose(seed % 40, 6) for seed in range(90)),
        *["Hot", "hoT"] * 40,
        *EDGE_CASE_TEXTS,
    ]
)


def assert_groups_are_exact(result_df) -> None:
    expected = {}
    for doc_id, text in TEXTS.items():
        matching_ids = [
            other_id
            for other_id in TEXTS
            if ascii_lower(TEXTS[other_id]) == ascii_lower(text)
        ]
        expected[doc_id] = (
            max(matching_ids),
            len(matching_ids),
            doc_id == max(matching_ids),
        )
    assert collect_by_id(result_df, "keep_id", "group_size", "kept") == expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.5 / 256
    assert fuse_filter.slots.size < 1.2 * size + 300


@pytest.mark.parametrize("batches", [1, 3])
def test_groups_are_independent_of_batch_count(spark, batches):
    assert_groups_are_exact(
        find_exact_duplicates(make_dirty_documents(spark, TEXTS), batches=batches)
    )


def test_byte_comparison_resolves_digest_collisions_without_broadcast(spark, configure):
    configure(settings.MAX_BROADCAST_ROWS, 0)
    configure(settings.MAX_ROWS_PER_TASK, 10)
    result_df = find_exact_duplicates(
        documents(spark, TEXTS), digest=lambda text: bytes([len(text) % 3])
    )
    assert_groups_are_exact(result_df)


def test_new_batch_is_deduplicated_against_stored_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(module, "TASK_DIGESTS", 50)
    old_texts = {i: f"text {i}" for i in range(300)}
    new_texts = {1_000 + i: f"TEXT {i}" for i in range(290, 2_000)}
    Snapshot.write(documents(spark, old_texts), str(tmp_path / "old"))
    old_snapshot = Snapshot(spark, str(tmp_path / "old"))
    new_snapshot = Snapshot.write(documents(spark, new_texts), str(tmp_path / "new"))

    assert 10 <= old_snapshot.screen(new_snapshot.texts().select("digest")).count() < 35
    duplicates_df = new_snapshot.resolve([old_snapshot]).filter(
        F.col("doc_id") != F.col("keep_id")
    )
    assert collect_by_id(duplicates_df, "keep_id") == {
        1_000 + i: (i,) for i in range(290, 300)
    }
    with pytest.raises(Exception, match="already exists"):
        Snapshot.write(documents(spark, new_texts), old_snapshot.path)


def test_filter_hit_reads_only_matching_bucket(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    old_snapshot = Snapshot.write(
        documents(spark, [f"text {n}" for n in range(300)]), str(tmp_path / "old")
    )
    files = list(tmp_path.glob("old/texts/*/*.parquet"))
    assert len(files) == 8

    # Corrupt all other buckets so that reading any of them fails.
    target_bucket = old_snapshot.texts().filter("keep_id = 7").first().bucket
    for file in files:
        if file.parent.name != f"bucket={target_bucket}":
            file.write_bytes(b"damaged")
    new_snapshot = Snapshot.write(
        documents(spark, {900: "Text 7"}), str(tmp_path / "new")
    )
    assert new_snapshot.shared_with(old_snapshot).collect() == [(900, 7)]


def test_handles_empty_and_single_document_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert collect_by_id(find_exact_duplicates(documents(spark, [None])), "kept") == {
        0: (True,)
    }
