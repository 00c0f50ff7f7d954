"""Array helpers for the inside of tasks.

A *ragged* array is a flat array of values plus ``offsets``: row ``i`` holds the values from
``offsets[i]`` up to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on this much text at once, which bounds the memory of its temporary arrays.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive numbers from each ``starts[i]``, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array of whole numbers or flags."""
    return np.diff(lengths_to_offsets(values)[offsets])


def iter_row_ranges(offsets: np.ndarray, most_values: int) -> Iterator[tuple[int, int]]:
    """Cut the rows into runs ``(first, end)`` of bounded size. A larger row is a run by itself."""
    first = 0
    while first < offsets.size - 1:
        end = int(np.searchsorted(offsets, offsets[first] + most_values, "right")) - 1
        end = min(max(end, first + 1), first + SLICE_ROWS)
        yield first, end
        first = end


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``text``. No text is cut."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for first, end in iter_row_ranges(offsets, SLICE_BYTES):
            yield batch.slice(first, end - first)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with the same whole-number ``keys``."""
    unfinished = None
    for batch in filter(len, batches):
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        values = np.array([rows[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
            ).tolist(),
        ]
        for first, end in pairwise(starts):
            yield rows.slice(first, end - first)
        unfinished = rows.slice(starts[-1])
    if unfinished is not None:
        yield unfinished


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary array as ragged bytes, without copying them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row of a ragged array as the raw bytes of its values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, as a ragged array."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


def split_words_at(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Ragged UTF-8 texts as ragged words, which start where a text does and at ``cuts``."""
    is_edge = np.zeros(data.size + 1, bool)
    is_edge[offsets] = is_edge[cuts] = True
    edges = np.flatnonzero(is_edge)
    return to_binary_array(data, edges).view(pa.string()), np.searchsorted(
        edges, offsets
    )


def hash_words(words: pa.Array, seed: int) -> np.ndarray:
    """A 64-bit hash of every word. Each distinct word is hashed once."""
    coded = words.cast(pa.binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word, seed) for word in distinct], np.uint64
    )
    return hashes[coded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on unsigned 64-bit numbers that mixes all bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
