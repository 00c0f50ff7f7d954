"""Tests that run the corpus jobs on the sample documents."""

from __future__ import annotations

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbside.llm import jobs, jobs_sql
from kerbside.llm.encoding import resolve_tokenizer_path
from tests.comparison import assert_same_rows, run_sql
from tests.llm.made_up import collect_by_id
from tests.llm.test_quality_rules import compute_expected_metrics


@pytest.fixture(scope="module")
def documents(small_city) -> pa.Table:
    return pq.read_table(f"{small_city}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in documents.to_pylist()}


def encode_texts(
    texts: dict[int, str], tokenizer_file: str, eos_id: int
) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.repeated_passage_removal, jobs_sql.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["exact duplicates", "near duplicates", "repeated passages"],
)
def test_job_matches_reference_sql(spark, small_city, documents, job, sql):
    assert_same_rows(
        job(spark, small_city), run_sql(sql, small_city, documents=documents)
    )


def test_stored_tokens(spark, small_city, texts):
    ids = encode_texts(texts, "word_bpe_49k.json", 1)
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = {
        doc_id: (start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    }
    result_df = jobs.stored_tokens(spark, small_city)
    assert collect_by_id(result_df, "start", "n_tokens", "ids_crc32") == expected


def test_sentence_piece_ids(spark, small_city, texts):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    actual = collect_by_id(
        jobs.sentence_piece_ids(spark, small_city), "ids", "lossless"
    )
    assert actual == {
        doc_id: (processor.encode(text), True) for doc_id, text in texts.items()
    }


def test_packed_sequences_need_minimal_padding(spark, small_city, texts):
    ids = encode_texts(texts, "byte_bpe_50k.json", 2)
    pieces = jobs.packed_sequences(spark, small_city).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert (
        len({row.sequence_id for row in pieces})
        <= 1.01 * total_tokens / jobs.SEQUENCE_TOKENS + 1
    )


def test_quality_verdicts(spark, small_city, texts):
    rows = jobs.quality_verdicts(spark, small_city).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: compute_expected_metrics(texts[doc_id]) for doc_id in texts
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_class_based_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, city
):
    scores_df = jobs.language_model_scores(spark, city)
    totals_df = scores_df.groupBy("held_out").agg(
        F.sum("n_tokens"), F.max("train_tokens"), F.sum("score"), F.sum("base_score")
    )
    (_, train_split_tokens, train_tokens, *_), (*_, score, base_score) = sorted(
        totals_df.collect()
    )
    assert train_split_tokens == train_tokens and score > base_score
