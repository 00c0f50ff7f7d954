"""Word shingling and fast similarity sketches.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017. Each pass hashes every shingle
into one bin, and a bin keeps the minimum value from the earliest pass that hit it. After as many
passes as there are bins, each further pass assigns all shingles to one bin, so no bin stays empty.
The probability that two sets match in a bin equals their Jaccard similarity, the number of matching
bins satisfies Chernoff bounds, and a large set costs about one hash per shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for a Jaccard threshold of ``percent``, ignoring ASCII case.

    The sketch is sized so that, for a pair at the threshold, band matching and the matching-bin
    cutoff each have a false negative rate of about ``miss_rate``. The rate is far lower for more
    similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_bins: int = 6
    miss_rate: float = 1e-7
    seed: int = 1

    def __post_init__(self):
        if not (
            0 < self.percent < 100 and self.shingle_words > 0 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.band_bins
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def bins(self) -> int:
        return self.bands * self.band_bins

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching bins for a similar pair, derived from the Chernoff bound."""
        threshold = self.percent / 100
        match_rates = np.arange(1, math.ceil(threshold * self.bins)) / self.bins
        kl_divergence = match_rates * np.log(match_rates / threshold)
        kl_divergence += (1 - match_rates) * np.log((1 - match_rates) / (1 - threshold))
        return int((self.bins * kl_divergence >= -math.log(self.miss_rate)).sum())


def hash_shingles(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text as a ragged array."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    offsets = _shingle_offsets(word_offsets, similarity.shingle_words)
    hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes = hash_words(words, similarity.seed)
    for column in _shingle_columns(word_hashes, word_offsets, similarity.shingle_words):
        hashes = mix64(hashes + column)
    return _distinct_per_row(hashes, offsets)


def index_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the distinct shingles of each text as collision-free integer ids."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    offsets = _shingle_offsets(word_offsets, shingle_words)
    shingle_ids = np.zeros(offsets[-1], np.int64)
    word_ids = words.dictionary_encode().indices.to_numpy() + 1
    for column in _shingle_columns(word_ids, word_offsets, shingle_words):
        prefix_keys = pa.array(shingle_ids * (len(words) + 1) + column)
        shingle_ids = (
            prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return _distinct_per_row(shingle_ids, offsets)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Compute one row of ``bins`` values per ragged set. Only empty sets produce ``EMPTY_BIN``."""
    sketches = np.full((offsets.size - 1, bins), EMPTY_BIN, np.uint64)
    row_indices = offsets_to_row_indices(offsets)
    passes_done = 0
    while row_indices.size:
        # Later passes never overwrite earlier ones, so incomplete sketches can run several at once.
        passes = np.arange(
            passes_done,
            min(2 * bins, passes_done + 1 + passes_done // 4),
            dtype=np.uint64,
        )[:, None]
        pass_hashes = mix64(hashes ^ mix64(passes + 1))
        bin_indices = np.where(
            passes < bins, ((pass_hashes >> 40) * bins) >> 24, passes % bins
        )
        flat_indices = row_indices * bins + bin_indices.astype(np.int64)
        values = (passes << 40) | (pass_hashes & ((1 << 40) - 1))
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        is_incomplete = (sketches == EMPTY_BIN).any(axis=1)[row_indices]
        hashes = hashes[is_incomplete]
        row_indices = row_indices[is_incomplete]
        passes_done = passes_done + passes.size
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch to a 64-bit key. Different bands get different keys."""
    keys = mix64(np.arange(bands, dtype=np.uint64))
    for start in range(0, sketches.shape[1], bands):
        keys = mix64(keys + sketches[:, start : start + bands])
    return keys.view(np.int64)


def _shingle_offsets(word_offsets: np.ndarray, size: int) -> np.ndarray:
    """Return shingle offsets. Texts under ``size`` words get one shingle, or none if blank."""
    n_words = np.diff(word_offsets)
    return lengths_to_offsets(np.maximum(n_words - size + 1, np.minimum(n_words, 1)))


def _shingle_columns(
    words: np.ndarray, word_offsets: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield the first word of every shingle, then the second, etc., zero-padding short texts."""
    offsets = _shingle_offsets(word_offsets, size)
    n_words = np.diff(word_offsets)
    starts = concat_ranges(word_offsets[:-1], np.diff(offsets))
    for position in range(size):
        column = words.take(starts + position, mode="clip")
        column[offsets[:-1][(0 < n_words) & (n_words <= position)]] = 0
        yield column


def _distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(values.size + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    return (
        values[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
