"""Tests for the corpus pipeline stages, individually and end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm.encoding import resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    prose,
    unpack_token_ids,
    make_dirty_documents,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The email address is fake, and document 4 is deliberately low quality.
    texts = {
        1: prose(1, 200),
        2: prose(1, 200).capitalize(),
        3: prose(1, 199),
        4: "junk " * 50,
        5: None,
        6: f"{prose(2, 900)} someone@mail.example.org",
        7: prose(3, 30),
    }
    docs_df = documents(spark, texts).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
        .orderBy("piece")
        .collect()
    )

    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in list(STAGES)[:-1]]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    doc_ids_by_stage = [sorted(collect_by_id(df)) for df in stage_dfs]
    assert doc_ids_by_stage == [[1, 2, 3, 6, 7], [2, 3, 6, 7], [2, 6, 7], [2, 6, 7]]
    expected = {2: texts[2], 6: f"{prose(2, 900)} [EMAIL]", 7: texts[7]}
    assert collect_by_id(stage_dfs[-1], "text", "n_chars") == {
        k: (v, len(v)) for k, v in expected.items()
    }

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in expected.items():
        ids = unpack_token_ids(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id)
        )
        assert (tokenizer.decode(ids[:-1]), ids[-1]) == (text, 2)


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [("quality_rules", 5), ("exact_dedup", 12), ("near_dedup", 12), ("pii", 15)],
)
def test_stage_preserves_schema_and_values_of_dirty_input(spark, name, n_kept):
    docs_df = make_dirty_documents(spark, assign_doc_ids(EDGE_CASE_TEXTS)).withColumn(
        "odd.name", F.lit(None).cast("int")
    )
    docs_df = docs_df.select(
        *(F.col(f"`{column}`") for column in reversed(docs_df.columns))
    )
    result_df = STAGES[name](spark, docs_df, "")
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert len(rows) == n_kept and set(rows) <= set(docs_df.collect())


def test_packing_handles_dirty_input(spark):
    texts = assign_doc_ids(EDGE_CASE_TEXTS)
    pieces_df = STAGES["packing"](spark, make_dirty_documents(spark, texts), "")
    assert collect_by_id(pieces_df.filter("piece = 0")).keys() == texts.keys()


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    started_stages = []

    def make_filter_stage(name: str, condition: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, stage

    documents(spark, list("abcd")).write.parquet(f"{input_dir}/documents.parquet")
    stages = [
        make_filter_stage("first", "doc_id > 0"),
        make_filter_stage("second", "raise_error('stopped') IS NULL"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)

    stages[1] = make_filter_stage("second", "doc_id < 3")
    for _ in range(2):
        assert collect_by_id(
            corpus_pipeline.run(spark, input_dir, output_dir), "text"
        ) == {1: ("b",), 2: ("c",)}
    assert started_stages == ["first", "second", "second"]

    documents(spark, {9: "late"}).write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, input_dir, output_dir)
