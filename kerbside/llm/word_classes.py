"""Exchange clustering of words into classes that maximise a class bigram model's likelihood.

The objective follows Brown et al., "Class-Based n-gram Models of Natural Language", 1992. The
distributed algorithm follows Uszkoreit and Brants, 2008: each word is stored with its neighbour
counts, tasks find the best class for their words given the current class counts, and a subset of
the words is reassigned per iteration. The result does not depend on partitioning.

Frequent words have integer ids. ``BOUNDARY`` marks the start and end of every text, and ``RARE``
represents all unclassified words. Each of the two has a singleton class with the same id. After
the frequent words are clustered, ``classify_rare_words`` assigns each other word to its best class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_ragged_bytes,
    offsets_to_row_indices,
    group_sorted_batches,
)
from kerbside.workspace import materialize_as_parquet

BOUNDARY, RARE, FIRST_FREE = 0, 1, 2

# Moves are scored independently, so applying too many at once can cancel out their gains. A sweep
# tries these fractions of its moves in order and applies the first that improves the likelihood.
MOVE_FRACTIONS = (3 / 4, 1 / 4, 1 / 16)

# Convergence threshold: stop when a sweep's log-likelihood gain per token falls below this.
MIN_GAIN = 1e-4

NEIGHBOUR_DTYPE = np.dtype([("word", "<i4"), ("follows", "?"), ("count", "<f8")])

# A word's context vector has one cell per preceding class, then one per following class, and a
# final cell for self-transitions (the word following itself), which the other cells exclude.
CONTEXT_DTYPE = np.dtype([("cell", "<i4"), ("count", "<i4")])


@dataclass(frozen=True)
class Clustering:
    """Word-to-class assignments and the matrix of class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """Log likelihood of the training text, up to a constant shared by all clusterings."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )

    def best_class(self, word: int, neighbours: np.ndarray) -> int:
        """Return the maximum-likelihood class for ``word``, holding all other words fixed."""
        current_class = self.classes[word]
        size = len(self.transitions)
        before, after = _count_neighbours_by_class(
            neighbours[neighbours["word"] != word], self.classes, size
        )
        self_count = neighbours["count"][neighbours["word"] == word].sum() / 2

        base_counts = self.transitions.copy()
        base_counts[current_class, :] -= after
        base_counts[:, current_class] -= before
        base_counts[current_class, current_class] -= self_count
        base_terms = _x_log_x(base_counts)
        totals = base_counts.sum(axis=1) + before
        diagonal = base_counts.diagonal()
        # Adding the word to a class increments its row and column, which share one diagonal cell.
        deltas = (
            _x_log_x(base_counts + after)
            - base_terms
            + _x_log_x(base_counts.T + before)
            - base_terms.T
        )
        gains = (
            (deltas.sum(axis=1) - deltas.diagonal())
            + (_x_log_x(diagonal + after + before + self_count) - base_terms.diagonal())
            - 2 * (_x_log_x(totals + after.sum() + self_count) - _x_log_x(totals))
        )
        return FIRST_FREE + int(gains[FIRST_FREE:].argmax())

    def best_classes_of_rare(self, contexts: np.ndarray) -> np.ndarray:
        """Vectorised ``best_class`` for ``RARE`` words, given one row of context counts per word."""
        counts = self.transitions
        size = len(self.transitions)
        before = contexts[:, :size]
        after = contexts[:, size:-1]
        self_counts = contexts[:, -1]

        # Most words share the same few small counts, so compute gains once per (count, cell) pair.
        words, cells = np.nonzero(contexts[:, :-1] > 0)
        pair_keys, pair_idx = np.unique(
            contexts[words, cells] * 2 * size + cells, return_inverse=True
        )
        increments, cells = np.divmod(pair_keys, 2 * size)
        deltas = _x_log_x_delta(
            np.vstack([counts, counts.T])[cells], increments[:, None]
        )
        gains = np.add.reduceat(
            deltas[pair_idx], np.searchsorted(words, np.arange(len(contexts)))
        )
        totals, total_idx = np.unique(
            after.sum(axis=1) + self_counts, return_inverse=True
        )
        gains -= 2 * _x_log_x_delta(counts.sum(axis=1), totals[:, None])[total_idx]

        # If a word moves to the class of one of its neighbours, the row and column updates share a
        # diagonal cell, and its counts must first be subtracted between that class and RARE.
        words, targets = np.nonzero(before + after + self_counts[:, None] > 0)
        n_in = before[words, targets]
        n_out = after[words, targets]
        diagonal = counts[targets, targets]
        correction = (
            _x_log_x_delta(diagonal, n_in + n_out + self_counts[words])
            - _x_log_x_delta(diagonal, n_in)
            - _x_log_x_delta(diagonal, n_out)
        )
        for current, removed, added in (
            (counts[targets, RARE], n_in, after[words, RARE]),
            (counts[RARE, targets], n_out, before[words, RARE]),
        ):
            correction += _x_log_x_delta(current - removed, added) - _x_log_x_delta(
                current, added
            )
        gains[words, targets] += correction
        # Exclude empty classes: any word scores well as the sole member, so all would choose one.
        gains[:, counts.sum(axis=1) == 0] = -np.inf
        return FIRST_FREE + gains[:, FIRST_FREE:].argmax(axis=1)


def cluster_words(
    bigrams: DataFrame, n_words: int, n_classes: int, max_sweeps: int
) -> Clustering:
    """Cluster ``n_words`` words, with ids from ``FIRST_FREE`` in descending order of frequency.

    ``bigrams`` has one row per ``first`` and ``second`` word, with their ``count``. Only class
    assignments and class transition counts are collected to the driver.
    """
    words_df = materialize_as_parquet(_build_neighbour_lists(bigrams), "neighbours")
    size = FIRST_FREE + n_classes
    initial_classes = np.concatenate(
        [[BOUNDARY, RARE], FIRST_FREE + np.arange(n_words) % n_classes]
    )
    best = Clustering(
        initial_classes, _count_transitions(words_df, initial_classes, size)
    )
    for sweep in range(max_sweeps if n_words > n_classes else 0):
        previous = best
        best = _run_sweep(words_df, best, np.random.default_rng(sweep))
        if (
            best.log_likelihood - previous.log_likelihood
            < MIN_GAIN * best.transitions.sum()
        ):
            break
    return best


def classify_rare_words(contexts: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each ``word`` that is ``RARE`` in ``clustering``, its ``count`` and its best ``class``.

    A word may have any number of input rows, whose packed ``contexts`` are summed. No words are
    collected to the driver.
    """
    size = len(clustering.transitions)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sums in _sum_contexts(batches, 2 * size + 1):
            best_classes = clustering.best_classes_of_rare(sums).astype(np.int32)
            counts = sums[:, size:].sum(axis=1)
            yield pa.record_batch(
                {"word": words, "count": counts, "class": best_classes}
            )

    sorted_df = contexts.repartition("word").sortWithinPartitions("word")
    return sorted_df.mapInArrow(assign_classes, "word string, count long, class int")


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the distinct words in sorted batches, each with a row of ``width`` summed counts."""
    last_word, last_sums = [], 0
    for batch in filter(len, batches):
        encoded = pa.concat_arrays([*last_word, batch["word"]]).dictionary_encode()
        words = encoded.dictionary
        word_idx = encoded.indices.to_numpy()[-len(batch) :].astype(np.int64)
        data, offsets = to_ragged_bytes(batch["contexts"])
        entries = data.view(CONTEXT_DTYPE)
        cells = (
            word_idx[offsets_to_row_indices(offsets // CONTEXT_DTYPE.itemsize)] * width
            + entries["cell"]
        )
        sums = np.zeros((len(words), width), np.int64)
        np.add.at(sums.ravel(), cells, entries["count"].astype(np.int64))
        sums[:1] += last_sums
        if len(words) > 1:
            yield words[:-1], sums[:-1]
        last_word, last_sums = [words[-1:]], sums[-1:]
    if last_word:
        yield last_word[0], last_sums


def _run_sweep(
    words_df: DataFrame, current: Clustering, rng: np.random.Generator
) -> Clustering:
    best_classes = _find_best_classes(
        words_df.filter(F.col("word") >= FIRST_FREE), current
    )
    words_to_move = rng.permutation(np.flatnonzero(best_classes != current.classes))
    for fraction in MOVE_FRACTIONS if words_to_move.size else ():
        classes = current.classes.copy()
        selected = words_to_move[: math.ceil(fraction * words_to_move.size)]
        classes[selected] = best_classes[selected]
        candidate = Clustering(
            classes, _count_transitions(words_df, classes, len(current.transitions))
        )
        if candidate.log_likelihood > current.log_likelihood:
            return candidate
    return current


def _build_neighbour_lists(bigrams: DataFrame) -> DataFrame:
    """Return each ``word`` with its packed ``neighbours``, at most two entries per neighbour."""

    def pack_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_sorted_batches(batches, ["word"]):
            columns = [
                column.to_numpy(zero_copy_only=False) for column in group.columns[1:]
            ]
            packed = np.rec.fromarrays(columns, NEIGHBOUR_DTYPE).tobytes()
            yield pa.record_batch({"word": group["word"][:1], "neighbours": [packed]})

    both_directions = F.stack(
        F.lit(2), "first", "second", F.lit(True), "second", "first", F.lit(False)
    )
    return (
        bigrams.select(both_directions.alias("word", "neighbour", "follows"), "count")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(pack_neighbours, "word int, neighbours binary")
    )


def _count_transitions(
    words_df: DataFrame, classes: np.ndarray, size: int
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((size, size))
        for word, neighbours in _unpack_neighbours(batches):
            counts[classes[word]] += _count_neighbours_by_class(
                neighbours, classes, size
            )[1]
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    counts_df = (
        words_df.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(cells, counts, size * size).reshape(size, size)


def _find_best_classes(words_df: DataFrame, current: Clustering) -> np.ndarray:
    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_classes = [
                current.best_class(*entry) for entry in _unpack_neighbours([batch])
            ]
            yield pa.record_batch(
                {"word": batch["word"], "class": pa.array(best_classes, pa.int32())}
            )

    assignments = words_df.mapInArrow(assign_classes, "word int, class int").toArrow()
    classes = current.classes.copy()
    classes[assignments["word"].to_numpy()] = assignments["class"].to_numpy()
    return classes


def _unpack_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for word, packed in zip(batch["word"].to_pylist(), batch["neighbours"]):
            yield word, np.frombuffer(packed.as_buffer(), NEIGHBOUR_DTYPE)


def _count_neighbours_by_class(
    neighbours: np.ndarray, classes: np.ndarray, size: int
) -> np.ndarray:
    """Return two rows of counts: how often each class precedes the word, and how often it follows."""
    cells = classes[neighbours["word"]] + size * neighbours["follows"]
    return np.bincount(cells, neighbours["count"], 2 * size).reshape(2, size)


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
