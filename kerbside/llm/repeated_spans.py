"""Remove repeated spans of text by compacting the corpus's de Bruijn graph.

Each window of ``k`` words is an *edge* from its first ``k - 1`` words to its last ``k - 1``, so a
document is a walk, and a repeated span is a path that is traversed more than once.

1. A scan splits each walk into *segments*: runs of edges with the same minimizer, the minimum hash
   of the short n-grams in an edge. Equal edges have equal minimizers, so a segment with a unique
   minimizer contains no repeats. This prunes most of the corpus at a cost of one row per segment.
2. Joins compact the repeated segments into nonbranching *paths*. Two segments merge when every
   walk through either goes through both, so each walk that enters a path follows it to its end.
3. Distinct segments that share a minimizer are forks in the graph and are processed edge by edge.
4. Paths and edges are reread at their source positions and compared by a cryptographic digest of
   their words. A long span therefore costs one comparison rather than one per window.

Counts are pre-aggregated and hot keys are salted to handle skew, however common a span is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)
from kerbside.llm.corpus import select_texts_with_unique_ids, join_by_id, map_texts
from kerbside.operators.joins import salted_join
from kerbside.workspace import materialize_as_parquet

DIGEST_BYTES = 12
MAX_SEED_ATTEMPTS = 8
SEGMENT_SCHEMA = (
    "doc_id long, start int, end int, minimizer long, segment long, loops boolean"
)
PATH_DIGEST_SCHEMA = "doc_id long, start int, path long, walks int, digest binary"


def remove_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word positions, end
    exclusive) and ``text``, the remaining words joined by single spaces. All occurrences are
    removed, and repeats are detected on the original input. Nothing is removed from null, empty or
    short texts. Null and duplicate ids are handled by ``deduplicate_by_id``, empty input gives no
    rows, and other columns are ignored.
    """
    texts = select_texts_with_unique_ids(docs)
    runs = _find_repeated_edges(texts, window_words)
    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("runs")
    )
    return map_texts(
        join_by_id(texts, runs_by_doc, runs.count(), "left"),
        lambda batch: _remove_runs(batch, window_words),
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string",
    )


def _find_repeated_edges(texts: DataFrame, k: int) -> DataFrame:
    """Return runs of repeated edges: ``doc_id`` and a ``start``/``end`` range of window starts."""
    for seed in range(MAX_SEED_ATTEMPTS):
        segments = map_texts(
            texts,
            lambda batch, seed=seed: _split_into_segments(batch, k, seed),
            SEGMENT_SCHEMA,
        )
        visits = materialize_as_parquet(
            _filter_candidate_segments(materialize_as_parquet(segments, "segments")),
            "visits",
        )
        graph = materialize_as_parquet(_build_segment_graph(visits), "segment-graph")
        paths = materialize_as_parquet(_compact(visits, graph), "paths")
        forks = graph.filter("forks")
        digests = materialize_as_parquet(
            _compute_source_digests(texts, paths, forks, k), "readings"
        )
        # If two distinct segments had a hash collision, rebuild the graph with the next seed.
        if _path_digests_match(digests):
            return materialize_as_parquet(
                _confirm_repeated_runs(paths, forks, digests), "repeats"
            )
    raise RuntimeError(
        "paths keep differing at their sources: do the documents change meanwhile?"
    )


def _filter_candidate_segments(segments: DataFrame) -> DataFrame:
    """Keep segments that may contain a repeat, linking each to its predecessor if also kept."""
    has_distinct_segments = F.min("segment") != F.max("segment")
    shared_minimizers = (
        segments.groupBy("minimizer")
        .agg(
            F.count("*").alias("count"),
            (has_distinct_segments | F.bool_or("loops")).alias("forks"),
        )
        .filter(F.col("forks") | (F.col("count") > 1))
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    previous = F.when(
        F.lag("end").over(doc_window) == F.col("start"),
        F.lag("segment").over(doc_window),
    )
    return salted_join(
        segments.drop("loops"), shared_minimizers.drop("count"), ["minimizer"], "inner"
    ).select("doc_id", "start", "end", "segment", "forks", previous.alias("previous"))


def _build_segment_graph(visits: DataFrame) -> DataFrame:
    """Return each segment's ``walks`` count, one source position and sole predecessor, if any."""
    has_single_predecessor = (F.count("previous") == F.count("*")) & (
        F.min("previous") == F.max("previous")
    )
    source_hash = F.xxhash64("doc_id", "start")
    return visits.groupBy("segment").agg(
        F.count("*").alias("walks"),
        F.when(has_single_predecessor, F.min("previous")).alias("only_previous"),
        F.bool_or("forks").alias("forks"),
        *(
            F.min_by(name, source_hash).alias(name)
            for name in ("doc_id", "start", "end")
        ),
    )


def _compact(visits: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each occurrence of a maximal repeated nonbranching path, keyed by first segment."""
    repeated = graph.filter(F.col("walks") > 1)
    # If a segment and its sole predecessor have equal walk counts, no walk branches between them.
    predecessors = repeated.select(
        F.col("segment").alias("only_previous"), "walks", F.lit(True).alias("continues")
    )
    path_start_flags = (
        repeated.filter(F.col("only_previous").isNotNull())
        .join(predecessors, ["only_previous", "walks"], "left")
        .unionByName(
            repeated.filter(F.col("only_previous").isNull()), allowMissingColumns=True
        )
        .select("segment", F.col("continues").isNull().alias("opens"))
    )
    path_number = F.count_if("opens").over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        salted_join(
            visits.drop("forks", "previous"), path_start_flags, ["segment"], "inner"
        )
        .withColumn("opened", path_number)
        .groupBy("doc_id", "opened")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("segment", "start").alias("path"),
        )
        .drop("opened")
    )


def _compute_source_digests(
    texts: DataFrame, paths: DataFrame, forks: DataFrame, k: int
) -> DataFrame:
    """Compute a digest of the words in each path occurrence and each edge of a forking segment."""
    fork_segments = forks.select(
        "doc_id", "start", "end", F.least("walks", F.lit(2)).alias("walks")
    )
    runs = paths.unionByName(fork_segments, allowMissingColumns=True)
    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "path", "walks")).alias("runs")
    )
    texts_with_runs = join_by_id(texts, runs_by_doc, runs.count(), "inner")
    return map_texts(
        texts_with_runs, lambda batch: _digest_runs(batch, k), PATH_DIGEST_SCHEMA
    )


def _path_digests_match(digests: DataFrame) -> bool:
    path_digests = (
        digests.filter(F.col("path").isNotNull()).select("path", "digest").distinct()
    )
    return path_digests.groupBy("path").count().filter(F.col("count") > 1).count() == 0


def _confirm_repeated_runs(
    paths: DataFrame, forks: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return the paths, plus single-occurrence forking segments with their unique edges removed.

    A unique edge has a single source, so the aggregation locates it without a join back. It ends
    one run and starts the next. Runs never overlap, so their sorted starts and ends pair up.
    """
    gaps = (
        digests.filter(F.col("path").isNull())
        .groupBy("digest")
        .agg(
            F.sum("walks").alias("walks"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("at"),
        )
        .filter(F.col("walks") == 1)
        .select("doc_id", (F.col("at") + 1).alias("start"), F.col("at").alias("end"))
    )
    singleton_segments = forks.filter(F.col("walks") == 1).select(*gaps.columns)
    bounds = (
        paths.select(*gaps.columns)
        .union(singleton_segments)
        .union(gaps)
        .groupBy("doc_id")
    )
    sorted_bounds = bounds.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    runs = sorted_bounds.select("doc_id", F.inline(F.arrays_zip("start", "end")))
    return runs.filter(F.col("start") < F.col("end"))


def _split_into_segments(batch: pa.RecordBatch, k: int, seed: int) -> dict:
    """Split walks into segments. ``loops`` flags segments in which the minimizer repeats."""
    words, offsets = split_words(batch["text"])
    hashes = hash_words(words, seed)
    n_edges = np.maximum(np.diff(offsets) - k + 1, 0)
    edges = concat_ranges(offsets[:-1], n_edges)
    walk_offsets = lengths_to_offsets(n_edges)
    minimizers, positions = _compute_minimizers(hashes, edges, k)

    is_boundary = np.ones(edges.size + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[walk_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    row_indices = np.searchsorted(walk_offsets, first, "right") - 1
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "start": (edges[first] - offsets[row_indices]).astype(np.int32),
        "end": (edges[last] + 1 - offsets[row_indices]).astype(np.int32),
        "minimizer": minimizers[first].view(np.int64),
        "segment": _hash_ranges(hashes, edges[first], edges[last] + k, seed),
        "loops": positions[first] != positions[last],
    }


def _compute_minimizers(
    hashes: np.ndarray, edges: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash in each edge and the position of its first occurrence."""
    ngram_size = 1 + k // 4
    ngram_hashes = np.zeros(hashes.size, np.uint64)
    for step in range(ngram_size):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes[: max(0, hashes.size - step)] += hashes[step:]
    ngram_hashes = mix64(ngram_hashes)

    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
    packed_min = (ngram_hashes >> 32 << 32) | np.arange(
        ngram_hashes.size, dtype=np.uint64
    )
    for step in _doubling_steps(k - ngram_size + 1):
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
    positions = (packed_min[edges] & 0xFFFFFFFF).astype(np.int64)
    return ngram_hashes[positions], positions


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from size 1 to ``width``."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    view = memoryview(hashes)
    bounds = zip(starts.tolist(), ends.tolist())
    range_hashes = [
        xxhash.xxh3_64_intdigest(view[start:end], seed) for start, end in bounds
    ]
    return np.array(range_hashes, np.uint64).view(np.int64)


def _digest_runs(batch: pa.RecordBatch, k: int) -> dict:
    words, offsets = split_words(batch["text"])
    text_bytes, byte_offsets = to_ragged_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    runs, row_indices, starts, ends = _flatten_runs(batch)
    is_path = runs.field("path").is_valid().to_numpy(zero_copy_only=False)

    n_digests = np.where(is_path, 1, ends - starts)
    run_indices = np.repeat(np.arange(len(runs)), n_digests)
    digest_starts = concat_ranges(starts, n_digests)
    start_word = offsets[row_indices[run_indices]] + digest_starts
    end_word = start_word + np.where(is_path, ends - starts, 1)[run_indices] + k - 1
    view = memoryview(text_bytes)
    bounds = zip(byte_offsets[start_word].data, byte_offsets[end_word].data)
    digests = bytearray()
    for start, end in bounds:
        digests += hashlib.sha256(view[start:end]).digest()[:DIGEST_BYTES]
    return {
        "doc_id": batch["doc_id"].take(row_indices[run_indices]),
        "start": digest_starts.astype(np.int32),
        "path": runs.field("path").take(run_indices),
        "walks": runs.field("walks").cast(pa.int32()).take(run_indices),
        "digest": to_binary_array(
            np.frombuffer(digests, f"S{DIGEST_BYTES}"), np.arange(run_indices.size + 1)
        ),
    }


def _remove_runs(batch: pa.RecordBatch, k: int) -> dict:
    words, offsets = split_words(batch["text"])
    _, row_indices, starts, ends = _flatten_runs(batch)
    start_counts = np.bincount(offsets[row_indices] + starts, minlength=len(words) + 1)
    end_counts = np.bincount(
        offsets[row_indices] + ends + k - 1, minlength=len(words) + 1
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    kept_offsets = lengths_to_offsets(~is_removed)[offsets]
    n_removed = np.diff(offsets) - np.diff(kept_offsets)

    spans = [
        _mask_to_spans(is_removed[start:end]) if removed_count else []
        for (start, end), removed_count in zip(
            pairwise(offsets.tolist()), n_removed.tolist()
        )
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(offsets),
        "n_removed": n_removed,
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "text": pc.binary_join(
            to_list_array(words.filter(~is_removed), kept_offsets), " "
        ),
    }


def _flatten_runs(
    batch: pa.RecordBatch,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's flattened ``runs`` with their row indices, starts and ends."""
    runs = batch["runs"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["runs"].value_lengths().fill_null(0).to_numpy()
    )
    return (
        runs,
        row_indices,
        runs.field("start").to_numpy(),
        runs.field("end").to_numpy(),
    )


def _mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))
