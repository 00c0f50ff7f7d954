"""Round-trip tests for token files, using the tokenizers library as the reference."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from kerbside.llm import arrays, encoding
from kerbside.llm.encoding import TextEncoder, resolve_tokenizer_path
from kerbside.llm.token_files import (
    ShardLayout,
    to_arrow_uri,
    from_planes,
    read_ids,
    read_token_files,
    to_planes,
    write_token_files,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    prose,
    unpack_token_ids,
    make_dirty_documents,
)

TOKENIZER_FILE = resolve_tokenizer_path("word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0085\x1f\u0301Σé字1.,?",
    "  ",
    "ab",
    "'s",
    "<|endoftext|>",
]


def assert_encodings_match(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert arrays.to_list_array(ids, offsets).to_pylist() == expected


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_library(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return TextEncoder(tokenizer.to_str()), tokenizer


def test_encodes_whole_texts_when_splitting_would_change_tokenization(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encodings_match(
        TextEncoder(tokenizer.to_str()), tokenizer, ["one\ntwo three", "", "one"]
    )


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_token_ids_round_trip_through_planes(ids, plane_bits):
    planes = to_planes(np.array(ids, "<u4"), plane_bits)
    assert len(planes) == -(-max(ids).bit_length() // plane_bits)
    assert from_planes(planes, len(ids), plane_bits).tolist() == ids


@pytest.mark.parametrize(
    "layout", [ShardLayout(), ShardLayout(chunk_ids=100, plane_bits=1, shard_ids=300)]
)
def test_documents_round_trip_in_doc_id_order(
    spark, tmp_path, configure, monkeypatch, layout
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(arrays, "SLICE_ROWS", 2)
    texts = assign_doc_ids(EDGE_CASE_TEXTS + [prose(seed, 50) for seed in range(30)])
    store_path = str(tmp_path / "token store 100%")
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    index_df = write_token_files(
        make_dirty_documents(spark, texts), store_path, TOKENIZER_FILE, 70_000, layout
    )
    assert index_df.count() == len(list(Path(store_path, "shards").iterdir())) >= 8

    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            70_000,
        ]
        expected[doc_id] = start, len(ids), ids
        start += len(ids)
    actual = collect_by_id(
        read_token_files(spark, store_path), "start", "n_tokens", "ids"
    )
    assert {
        doc_id: (offset, n, unpack_token_ids(ids))
        for doc_id, (offset, n, ids) in actual.items()
    } == expected


def test_indexed_reads_support_random_access_and_detect_corruption(spark, tmp_path):
    store_path = str(tmp_path)
    docs_df = documents(spark, [prose(1, 500)])
    index_df = write_token_files(
        docs_df, store_path, TOKENIZER_FILE, 1, ShardLayout(chunk_ids=64)
    )
    (shard,) = index_df.toArrow().to_pylist()
    ids = unpack_token_ids(read_token_files(spark, store_path).first().ids)

    # Flip one bit to corrupt the first chunk.
    corrupted = bytearray((tmp_path / shard["file"]).read_bytes())
    corrupted[20] ^= 1
    (tmp_path / shard["file"]).write_bytes(corrupted)
    assert read_ids(store_path, shard, 100, 333).tolist() == ids[100:333]
    with pytest.raises(zstandard.ZstdError):
        read_ids(store_path, shard, 0, 10)


def test_index_row_size_is_bounded_with_many_empty_texts(spark, tmp_path):
    store_path = str(tmp_path)
    docs_df = documents(spark, [None] * 10_000)
    index_df = write_token_files(
        docs_df, store_path, TOKENIZER_FILE, 1, ShardLayout(shard_documents=1_000)
    )
    assert (
        max(len(shard.doc_ids) for shard in index_df.collect())
        < 1_000 + arrays.SLICE_ROWS
    )
    assert collect_by_id(read_token_files(spark, store_path), "start") == {
        n: (n,) for n in range(10_000)
    }


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("/data/all tokens", "file:///data/all%20tokens"),
        ("file:/data/100%", "file:/data/100%25"),
        ("hdfs://made-up:8020/tokens", "hdfs://made-up:8020/tokens"),
        ("s3a://made-up/tokens", "s3://made-up/tokens"),
    ],
)
def test_converts_paths_to_pyarrow_uris(path, uri):
    assert to_arrow_uri(path) == uri


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), TOKENIZER_FILE, 1
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
