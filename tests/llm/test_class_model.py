"""Tests for the class bigram model: exact counts, normalized probabilities and held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from math import isfinite, log10

import numpy as np
import pytest

from kerbside import settings
from kerbside.llm.class_model import (
    ClassModel,
    fit_class_model,
    load_class_model,
    save_class_model,
    score_documents,
)
from kerbside.llm.word_classes import FIRST_FREE, NEIGHBOUR_DTYPE, RARE, Clustering
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    assign_doc_ids,
    make_dirty_documents,
    words,
)

# Synthetic grammar: sentences cycle through these classes, sampling one word from each.
WORD_CLASSES = [
    "the a this that".split(),
    "red old big shy wet".split(),
    "cat dog cow hen fox owl".split(),
    "runs eats naps sings".split(),
]


def sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(word_class) for word_class in WORD_CLASSES * 3)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def grammar(spark) -> ClassModel:
    return fit_class_model(documents(spark, sentences(1, 300)), n_classes=8, sweeps=8)


def test_learned_classes_do_not_mix_parts_of_speech(grammar):
    label_by_word = {
        word: label
        for label, word_class in enumerate(WORD_CLASSES)
        for word in word_class
    }
    labels = [label_by_word[word] for word in grammar.lexicon["word"].to_pylist()]
    classes = grammar.clustering.classes[FIRST_FREE:]
    assert len(set(zip(classes, labels))) == len(set(classes))


def test_held_out_sentences_outscore_unigram_baseline_and_reversed_text(spark, grammar):
    held_out = sentences(2, 20)
    reversed_texts = [" ".join(reversed(words(text))) for text in held_out]
    scored = score_documents(
        grammar, documents(spark, held_out + reversed_texts)
    ).orderBy("doc_id")
    rows = scored.collect()
    assert all(row.score > row.base_score and row.perplexity < 6 for row in rows[:20])
    assert all(row.perplexity > 100 for row in rows[20:])


@pytest.mark.parametrize("lexicon_words", [19, 99], ids=["joined", "broadcast"])
def test_rare_word_order_affects_score(spark, lexicon_words):
    train = documents(spark, [*sentences(1, 300), "the red yak runs", "a old dog hums"])
    model = fit_class_model(
        train, 8, clustered_words=19, sweeps=8, lexicon_words=lexicon_words
    )
    docs = documents(spark, ["the big yak hums", "the big hums yak"])
    scores = collect_by_id(score_documents(model, docs), "score")
    assert scores[0][0] > scores[1][0] + 3


def test_classes_and_scores_are_independent_of_lexicon_size_batching_and_salting(
    spark, configure
):
    docs = documents(spark, [*sentences(1, 30), "yak yak yak runs", "hums yak hums"])

    def fit_and_score(df, lexicon_words: int) -> tuple[list, dict]:
        model = fit_class_model(
            df, 4, clustered_words=8, sweeps=1, lexicon_words=lexicon_words
        )
        return sorted(model.vocabulary.collect()), collect_by_id(
            score_documents(model, df), "score"
        )

    vocabulary, scores = fit_and_score(docs.coalesce(1), 99)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    configure(settings.MAX_ROWS_PER_TASK, 5)
    assert fit_and_score(docs, 12) == (
        vocabulary,
        {key: pytest.approx(scores[key]) for key in scores},
    )


def test_counts_and_scores_match_python_reference_when_vocabulary_exceeds_lexicon(
    spark,
):
    train = assign_doc_ids([*sentences(1, 40), *EDGE_CASE_TEXTS])
    texts = {5: "the unseen owl NAPS", **train}
    model = fit_class_model(
        make_dirty_documents(spark, train),
        4,
        clustered_words=12,
        sweeps=1,
        lexicon_words=99,
    )

    def tokenize(text: str | None) -> list[str]:
        return [*words(ascii_lower(text)), ""]

    counts = Counter(token for text in train.values() for token in tokenize(text))
    lexicon_classes = zip(
        model.lexicon["word"].to_pylist(), model.clustering.classes[FIRST_FREE:]
    )
    class_by_word = {"": 0, **dict(model.vocabulary.select("word", "class").collect())}
    assert class_by_word.keys() == counts.keys() and RARE not in class_by_word.values()
    assert dict(lexicon_classes).items() <= class_by_word.items()
    class_counts = Counter()
    transition_counts = np.zeros((6, 6))
    for text in train.values():
        classes = [class_by_word.get(token, RARE) for token in tokenize(text)]
        class_counts.update(classes)
        np.add.at(transition_counts, ([0, *classes[:-1]], classes), 1)
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert (
        np.array_equal(model.clustering.transitions, transition_counts)
        and len(model.lexicon) <= 99
    )

    def emission_prob(token: str) -> float:
        return (
            counts[token] / class_counts[class_by_word[token]]
            if token in class_by_word
            else 1
        )

    transitions = 10 ** model.log_transitions()

    def bigram_prob(previous: str, token: str) -> float:
        return transitions[
            class_by_word.get(previous, RARE), class_by_word.get(token, RARE)
        ] * emission_prob(token)

    for previous in ("", "the", "unseen"):
        assert sum(
            bigram_prob(previous, token) for token in [*counts, "unseen"]
        ) == pytest.approx(1)

    scored = score_documents(model, make_dirty_documents(spark, texts))
    actual = collect_by_id(scored, "n_tokens", "n_known", "base_score", "score")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        tokens, smoothed_total = tokenize(text), counts.total() + len(counts) + 1
        base_score = sum(
            log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = sum(log10(bigram_prob(*pair)) for pair in pairwise(["", *tokens]))
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id] == pytest.approx(
            (len(tokens), n_known, base_score, score), rel=1e-9
        )


@pytest.mark.parametrize("seed", range(20))
def test_best_class_maximizes_likelihood(seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(12, size=300)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.array([0, 1, *rng.integers(FIRST_FREE, 6, size=10)])
    word = 5

    def reassign_word(target: int) -> Clustering:
        new_classes = np.where(np.arange(12) == word, target, classes)
        membership = np.eye(6)[new_classes]
        return Clustering(new_classes, membership.T @ bigrams @ membership)

    successors = [(other, True, bigrams[word, other]) for other in range(12)]
    predecessors = [(other, False, bigrams[other, word]) for other in range(12)]
    chosen = reassign_word(classes[word]).best_class(
        word, np.array(successors + predecessors, NEIGHBOUR_DTYPE)
    )
    max_log_likelihood = max(
        reassign_word(target).log_likelihood for target in range(FIRST_FREE, 6)
    )
    assert reassign_word(chosen).log_likelihood == pytest.approx(max_log_likelihood)


@pytest.mark.parametrize("seed", range(20))
def test_rare_word_assignment_maximizes_likelihood(seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(16, size=300)
    bigrams = np.zeros((16, 16), int)
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.array([0, *[RARE] * 7, *rng.integers(FIRST_FREE, 6, size=8)])
    rare_words = range(1, 8)

    def reassign_word(word: int, target: int) -> Clustering:
        membership = np.eye(6)[np.where(np.arange(16) == word, target, classes)]
        return Clustering(
            membership.argmax(axis=1), membership.T @ bigrams @ membership
        )

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(6, dtype=int)[classes]
    contexts = np.column_stack(
        [off_diagonal.T @ one_hot, off_diagonal @ one_hot, bigrams.diagonal()]
    )
    for word, chosen in zip(
        rare_words,
        reassign_word(1, RARE).best_classes_of_rare(contexts[rare_words]),
        strict=True,
    ):
        nonempty_classes = set(classes[classes >= FIRST_FREE])
        max_log_likelihood = max(
            reassign_word(word, target).log_likelihood for target in nonempty_classes
        )
        assert chosen in nonempty_classes
        assert reassign_word(word, chosen).log_likelihood == pytest.approx(
            max_log_likelihood, abs=1e-9
        )


@pytest.mark.parametrize("train", [[], [None]], ids=["no documents", "no words"])
def test_model_trained_on_empty_corpus_returns_finite_scores(spark, train):
    model = fit_class_model(documents(spark, train))
    rows = score_documents(model, documents(spark, ["some words", None])).collect()
    assert (
        all(isfinite(row.score) and row.n_known == len(train) for row in rows)
        and len(rows) == 2
    )
    assert score_documents(model, documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "train", [sentences(1, 50), []], ids=["sentences", "no documents"]
)
def test_save_and_load_preserves_scores(spark, tmp_path, train):
    model = fit_class_model(
        documents(spark, train), n_classes=4, sweeps=1, lexicon_words=12
    )
    save_class_model(model, str(tmp_path))
    docs = documents(spark, [*sentences(2, 5), "unseen words", None])
    original_scores, loaded_scores = (
        collect_by_id(
            score_documents(class_model, docs), "n_known", "base_score", "score"
        )
        for class_model in (model, load_class_model(spark, str(tmp_path)))
    )
    assert loaded_scores == {
        doc_id: pytest.approx(scores) for doc_id, scores in original_scores.items()
    }
