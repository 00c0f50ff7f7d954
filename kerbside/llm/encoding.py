"""Encode texts as token ids, tokenizing each distinct word once rather than per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.arrays import (
    to_ragged_bytes,
    split_words_at,
    to_list_array,
    lengths_to_offsets,
)
from kerbside.llm.corpus import broadcast_with_worker_cache

ID_LIST_TYPE = pa.list_(pa.int32())

# Binary ``ids`` columns hold little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

# A worker stops caching new words once its cached words and token ids reach this size.
REMEMBERED_BYTES = 32 << 20

WORDS_PER_CALL = 256

# ASCII whitespace, and the UTF-8 lead bytes of all other whitespace characters.
ASCII_SPACES = b" \t\n\v\f\r"
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
PUNCTUATION = b"!,.:;?"

PROBE_TEXT = "It's a  test, isn't it?\n\nÜber 12 345\tΣΑΣ 字 \n end.\r\n(x) -y\n z "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Cache of token ids by word. ``encode_fn`` returns one list of ids per uncached word."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.Array],
        initial_entries: pa.Table | None = None,
    ):
        self._encode_new = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)
        if initial_entries:
            self._words = initial_entries["word"].combine_chunks()
            self._ids = initial_entries["ids"].combine_chunks().cast(ID_LIST_TYPE)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ragged UTF-8 texts into words at ``split_points`` and return ragged token ids."""
        words, word_offsets = split_words_at(data, offsets, split_points)
        words = words.dictionary_encode()

        # To save memory, build the hash table on the batch's words and probe with the larger cache.
        matches = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = words.dictionary.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        id_lookup = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                id_lookup,
            )

        ids = id_lookup.take(cache_indices[words.indices.to_numpy()])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )


class TextEncoder:
    """Encoder that matches the ``tokenizers`` library's output with ``add_special_tokens=False``.

    Byte-level and word-level BPE never merge across the last whitespace before a word, or merge a
    letter with the punctuation after it, so texts are split at those boundaries. If splitting would
    change a tokenizer's output, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._table = WordEncodingCache(self._encode_each)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Lookup tables by byte pair: whether to split before the pair, or between its two bytes.
        self._cuts_ahead, self._cuts_inside = np.zeros((2, 256, 256), bool)
        self._cuts_ahead[list(ASCII_SPACES), ord(" ") + 1 :] = True
        self._cuts_ahead[
            :,
            [
                *MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in added_tokens),
            ],
        ] = False
        self._cuts_inside[np.ix_(list(ascii_letters.encode()), list(PUNCTUATION))] = (
            True
        )

        probe = pa.array([PROBE_TEXT + " a ".join([*added_tokens, ""])])
        if self.encode(probe)[0].tolist() != self._encode_each(probe)[0].as_py():
            self._cuts_ahead[:] = self._cuts_inside[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        data, offsets = to_ragged_bytes(texts)
        candidates = np.flatnonzero(data[1:-1] <= max(PUNCTUATION)) + 1
        prev_bytes = data[candidates - 1]
        curr_bytes = data[candidates]
        next_bytes = data[candidates + 1]
        split_points = candidates[
            self._cuts_ahead[curr_bytes, next_bytes]
            | self._cuts_inside[prev_bytes, curr_bytes]
        ]
        return self._table.encode(data, offsets, split_points)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged ``PACKED_ID_DTYPE`` array, appending ``end_id`` to each."""
        ids, offsets = self.encode(texts)
        terminated_ids = np.insert(ids.astype(PACKED_ID_DTYPE), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(offsets.size)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded.append(
                to_list_array(
                    np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(encoded)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a getter for each worker's cached ``TextEncoder``."""
    return broadcast_with_worker_cache(
        spark, Path(path).read_text(encoding="utf-8"), TextEncoder
    )
