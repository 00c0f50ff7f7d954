"""Tests for quality metrics and policies against a Python reference and labelled documents."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from kerbside.llm.corpus import read_documents
from kerbside.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULE_BITS,
    Policy,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    write_quality_metrics,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    prose,
    make_dirty_documents,
    words,
)

# Each text is constructed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 9),
    "repeated_windows": " ".join([prose(1, 10), prose(2, 40), prose(1, 10)]),
    "many_symbols": prose(1, 30).replace(" ", " | "),
    "repeated_lines": "\n".join(random.Random(1).choices(words(prose(1, 9)), k=30)),
    "odd_word_length": " ".join(prose(seed, 5).replace(" ", "") for seed in range(12)),
    "mostly_capitals": prose(1, 30).upper(),
    "few_letters": " ".join(str(number) for number in range(1_000, 1_030)),
    "mostly_bullets": "\n".join(f"- {prose(seed, 6)}" for seed in range(5)),
    "trailing_ellipses": "\n".join(f"{prose(seed, 6)}... " for seed in range(5)),
}


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "<🙂> ", "\n", " "], k=n)) for n in range(150)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *LOW_QUALITY_TEXTS.values(),
                *random_texts,
                "a " * 5,
                "a " * 6,
            ]
        )
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_by_id(
        compute_quality_metrics(documents(spark, texts)), *metric_columns
    )
    assert actual == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }


def test_each_rule_sets_its_failure_bit_and_policies_select_rules(spark, tmp_path):
    write_quality_metrics(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), prose(1, 10), None]),
        str(tmp_path / "bits"),
    )
    metrics_df = spark.read.parquet(str(tmp_path / "bits")).orderBy("doc_id")
    assert [row.failures for row in metrics_df.collect()] == [*RULE_BITS.values(), 0, 1]
    for policy, expected_ids in ((BASE_POLICY, range(2, 10)), (PROSE_POLICY, [9])):
        actual = collect_by_id(
            apply_policy(metrics_df, policy).where("kept"), "policy_version"
        )
        assert actual == dict.fromkeys(expected_ids, (policy.version,))


def test_policy_matches_labels_and_ablations_match_reruns(spark, city):
    metrics_df = write_quality_metrics(read_documents(spark, city))
    labelled_df = apply_policy(metrics_df).join(
        spark.read.parquet(f"{city}/labels.parquet"), "doc_id"
    )
    passed_base_df = labelled_df.where(BASE_POLICY.broken_rules() == 0)
    matches_label = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert passed_base_df.agg(F.avg(matches_label)).first()[0] > 0.99

    masks = [row.failures for row in metrics_df.collect()]
    ablations = ablate_rules(metrics_df).collect()
    assert {row.rule for row in ablations} == set(RULE_BITS)
    for row in ablations:
        ablated_policy = Policy(3, tuple(set(PROSE_POLICY.rules) - {row.rule}))
        assert (
            row.n_kept_without
            == apply_policy(metrics_df, ablated_policy).where("kept").count()
        )
        assert row.n_failed == sum(bool(mask & row.bit) for mask in masks)
        assert row.n_failed_alone == masks.count(row.bit)


def test_metrics_cover_every_row_without_python_udfs(spark):
    docs_df = make_dirty_documents(spark, assign_doc_ids(EDGE_CASE_TEXTS))
    assert write_quality_metrics(docs_df).count() == docs_df.count()
    plan = (
        compute_quality_metrics(docs_df.repartition(2))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))


def test_empty_input_returns_no_rows(spark):
    metrics_df = write_quality_metrics(documents(spark, []))
    assert apply_policy(metrics_df).count() == ablate_rules(metrics_df).count() == 0
