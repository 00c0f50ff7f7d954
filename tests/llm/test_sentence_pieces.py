"""Tests for the shared-prefix Viterbi search against the sentencepiece library."""

from __future__ import annotations

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbside.llm.arrays import to_list_array
from kerbside.llm.encoding import WordEncodingCache, resolve_tokenizer_path
from kerbside.llm.piece_model import PieceModel
from kerbside.llm.sentence_pieces import decode_pieces, encode_pieces
from kerbside.workspace import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    make_dirty_documents,
)

BPE_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [*"abcehnrt \n\t▁é字🙂1.", "   ", " the", "ing", "aaa", "<s>"]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
)

# Synthetic unigram vocabulary in which some segmentations have tied scores.
UNIGRAM_SCORES = {
    **dict.fromkeys("▁abceht", -4.0),
    **{
        "▁a": -3.0,
        "ab": -5.0,
        "bc": -5.0,
        "abc": -9.5,
        "aa": -6.0,
        "▁the": -2.0,
        "the": -6.5,
    },
    **{"ing": -3.0, "he": -4.5},
}


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def piece(text: str, score: float, kind: int = 1) -> bytes:
    return field(
        1, field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
    )


UNIGRAM = piece("<unk>", 0, kind=2) + b"".join(
    piece(*entry) for entry in UNIGRAM_SCORES.items()
)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model_and_library(request) -> tuple[PieceModel, SentencePieceProcessor]:
    serialized = UNIGRAM if request.param == "unigram" else Path(BPE_PATH).read_bytes()
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@given(TEXT_BATCHES)
@settings(max_examples=400, deadline=None)
def test_encode_and_decode_match_sentencepiece(model_and_library, texts):
    model, processor = model_and_library
    ids, offsets = model.encode(
        pa.array(texts, pa.string()), WordEncodingCache(model.segment)
    )
    expected = [processor.encode(text) for text in texts]
    assert to_list_array(ids, offsets).to_pylist() == expected
    assert model.decode(ids, offsets).to_pylist() == [
        processor.decode(token_ids) for token_ids in expected
    ]


def test_shared_prefix_is_searched_once(monkeypatch):
    searched_prefixes = []
    original_best_piece = PieceModel._best_piece

    def best_piece_spy(model: PieceModel, word: str, end: int, states: list):
        searched_prefixes.append(word[:end])
        return original_best_piece(model, word, end, states)

    monkeypatch.setattr(PieceModel, "_best_piece", best_piece_spy)
    PieceModel(UNIGRAM).segment(pa.array([" abc", " the", " ab", " abe"]))
    assert searched_prefixes == [" ", " a", " ab", " abc", " abe", " t", " th", " the"]


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_encodes_every_row_regardless_of_lexicon_size(spark, lexicon_words):
    docs_df = make_dirty_documents(spark, assign_doc_ids([*EDGE_CASE_TEXTS, "a▁mark"]))
    processor = SentencePieceProcessor(model_file=BPE_PATH)
    expected = [
        (row.doc_id, processor.encode(row.text or ""), "▁" not in (row.text or ""))
        for row in docs_df.collect()
    ]
    actual = map(tuple, encode_pieces(docs_df, BPE_PATH, lexicon_words).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decode_handles_null_control_and_out_of_vocabulary_ids(spark):
    processor = SentencePieceProcessor(model_file=BPE_PATH)
    hello_ids = processor.encode(" hello 🙂")
    rows = enumerate([None, [], [1, *hello_ids, 2], [None, 99_999], [3 + 0xFF]])
    decoded_df = decode_pieces(
        create_local_dataframe(spark, rows, "doc_id long, ids array<int>"), BPE_PATH
    )
    expected_texts = [
        "",
        "",
        " hello 🙂",
        processor.decode([0, 0]),
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert collect_by_id(decoded_df, "text") == dict(enumerate(zip(expected_texts)))


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(documents(spark, []), BPE_PATH).count() == 0
    assert len(PieceModel(UNIGRAM).decode(np.empty(0, int), np.zeros(1, int))) == 0


def test_rejects_pieces_spanning_multiple_words():
    with pytest.raises(ValueError, match="several words"):
        PieceModel(UNIGRAM + piece("a▁b", -1))
