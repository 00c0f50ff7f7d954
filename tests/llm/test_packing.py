"""Tests for minimum-bin-slack packing, using brute-force subset sums and sequence round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm.encoding import resolve_tokenizer_path
from kerbside.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    find_best_fit_combination,
    pack_pieces,
    plan_sequences,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    unpack_token_ids,
    make_dirty_documents,
)

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), max_size=8
)


@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 90))
def test_best_fit_combination_is_optimal(length_counts, capacity):
    totals = {0}
    for length in Counter(length_counts).elements():
        totals |= {total + length for total in totals if total + length <= capacity}
    combination = find_best_fit_combination(length_counts, capacity)
    assert sum(combination.elements()) == max(totals) and combination <= Counter(
        length_counts
    )


@given(LENGTH_COUNTS_STRATEGY)
@settings(deadline=None)
def test_plan_assigns_each_piece_exactly_once(length_counts):
    assigned_counts = Counter()
    for combination, repeats in plan_sequences(length_counts, 40):
        assert sum(combination.elements()) <= 40
        assigned_counts.update(list(combination.elements()) * repeats)
    assert assigned_counts == Counter(length_counts)


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    assert sum(repeats for _, repeats in plan_sequences({3: 200, 2: 400}, 7)) == 200


def test_plan_for_billions_of_pieces_is_compact_with_minimal_padding():
    rng = random.Random(1)
    length_counts = {
        length: rng.randrange(10**9 // (length + 50)) + 1 for length in range(1, 257)
    }
    plan = plan_sequences(length_counts, 256)
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert (
        len(plan) < 1_000
        and 256 * sum(repeats for _, repeats in plan) < 1.01 * total_tokens
    )


def test_documents_round_trip_through_packed_sequences(spark):
    capacity = 64
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(" a" * count for count in [*range(60, 68), 127, 128, 20, 20]),
        ]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_dirty_documents(spark, texts), TOKENIZER_PATH, 2, capacity
        ),
        capacity,
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == capacity

    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == capacity
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
        sequence_lengths[row.sequence_id] += row.length
    assert sequence_lengths == {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    }
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 3, 2) AS length",
        "-1 AS offset",
        "7 AS rank",
    )
    packed_df, repartitioned_df = (
        pack_pieces(df, 7) for df in (pieces_df, pieces_df.repartition(3))
    )
    assert sorted(packed_df.collect()) == sorted(repartitioned_df.collect())
    n_positions = F.count_distinct("sequence_id", "offset")
    assert packed_df.agg(n_positions, F.max("sequence_id"), F.min("rank")).first() == (
        6_000,
        1_999,
        7,
    )


@pytest.mark.parametrize("length", ["8", "0", "cast(null AS int)"])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.range(1).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length} AS length"
    )
    with pytest.raises(ValueError, match="between 1 and 7"):
        pack_pieces(pieces_df, 7)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), TOKENIZER_PATH, 2, 8), 8
        ).count()
        == 0
    )
