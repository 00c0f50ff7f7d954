"""SentencePiece vocabulary and word segmentation using a shared-prefix Viterbi search.

Sorted words are the leaves of a trie in depth-first order. The search keeps one forward state per
character of the current branch, so states are computed only beyond the prefix that a word shares
with the previous word.

For a unigram model, the state is the best sum of log probabilities. BPE scores are merge ranks and
cannot be meaningfully summed, so the lattice is scored on its transitions instead: a piece may
follow another only if merging their characters reproduces those two pieces. Exactly one path
through a word satisfies this condition, and it is the BPE segmentation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kerbside.llm.arrays import to_ragged_bytes
from kerbside.llm.encoding import ID_LIST_TYPE, WordEncodingCache

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 18

# Field numbers and enum values from the SentencePiece model protobuf.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MODEL_TYPE = 3
MARK_AS_SUFFIX = 24
UNIGRAM = 1
BPE = 2
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4

# The forward state of a prefix: its score, and the text of the last piece on its best path.
State = tuple[float, str]


class PieceModel:
    """A unigram or BPE model with no multi-word pieces. Boundary markers are stored as spaces."""

    def __init__(self, serialized: bytes):
        fields = list(_fields(serialized))
        trainer_spec = dict(_fields(dict(fields).get(TRAINER, b"")))
        normalizer_spec = dict(_fields(dict(fields).get(NORMALIZER, b"")))
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, piece in enumerate(
            dict(_fields(v)) for field, v in fields if field == PIECES
        ):
            text = piece[PIECE_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            kind = piece.get(PIECE_KIND, NORMAL)
            if kind == NORMAL and " " not in text.lstrip(" "):
                self._ids[text] = piece_id
                (self._scores[text],) = struct.unpack(
                    "<f", piece.get(PIECE_SCORE, bytes(4))
                )
                surfaces.append(text.encode())
            elif kind == BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif kind == UNKNOWN:
                self._unknown_id = piece_id
                surfaces.append(UNKNOWN_TEXT.encode())
            elif kind == CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"piece {text!r} is user-defined, unused or spans several words"
                )

        model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or trainer_spec.get(MARK_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        self._advance = (
            self._best_piece if model_type == UNIGRAM else self._stable_piece
        )
        self._is_stable = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._endings = {
            text[start:] for text in self._ids for start in range(len(text))
        }
        self._unknown_score = min(self._scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._breaks_at_lines = not any("\n" in text for text in self._ids)
        self._adds_prefix = normalizer_spec.get(DUMMY_PREFIX, True)
        self._trims = normalizer_spec.get(SQUEEZE_SPACES, True)
        needs_normalizer = normalizer_spec.get(CHARACTER_MAP) or self._trims
        self._normalizer = (
            SentencePieceProcessor(model_proto=serialized) if needs_normalizer else None
        )

    def mark(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalised texts as ragged UTF-8, plus the byte offsets of word starts."""
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_prefix:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = to_ragged_bytes(
            pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        )
        is_marker = data == ord(" ")
        is_line_break = (data == ord("\n")) & self._breaks_at_lines
        is_word_start = (is_marker[1:] & ~is_marker[:-1]) | is_line_break[1:]
        return data, offsets, np.flatnonzero(is_word_start) + 1

    def segment(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each boundary-marked word."""
        sort_indices = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(sort_indices).to_numpy(zero_copy_only=False)
        return pa.array(
            self._walk_trie(sorted_words), ID_LIST_TYPE, size=len(words)
        ).take(sort_indices.argsort())

    def encode(
        self, texts: pa.Array, cache: WordEncodingCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as ragged token ids, collapsing consecutive unknown tokens into one."""
        ids, offsets = cache.encode(*self.mark(texts))
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        repeat_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return np.delete(ids, repeat_indices), offsets - np.searchsorted(
            repeat_indices, offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ragged token ids into texts. Out-of-vocabulary ids map to the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_starts = to_ragged_bytes(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(offsets):
            byte_start = piece_starts[start] + self._added_marks(ids[start:end])
            texts.append(
                data[byte_start : piece_starts[end]].tobytes().decode(errors="replace")
            )
        return pa.array(texts, pa.string())

    def _added_marks(self, ids: np.ndarray) -> int:
        """Count the leading boundary markers that should not be decoded as spaces."""
        count = 0
        for piece_id in ids if self._adds_prefix or self._trims else ():
            piece = self._surfaces[piece_id].as_py().decode(errors="replace")
            count += piece.startswith(" ") and self._ids.get(piece) == piece_id
            if piece and not (self._trims and piece_id == self._ids.get(" ")):
                break
        return count

    def _walk_trie(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        prev_word, states = "", [(0.0, "")]
        for word in sorted_words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(self._advance(word, end, states))
            prev_word = word
            yield self._trace_back(states)

    def _best_piece(self, word: str, end: int, states: list[State]) -> State:
        """Compute the next unigram state, breaking ties in favour of the longest piece."""
        char = word[end - 1]
        best = states[end - 1][0] + self._scores.get(char, self._unknown_score), char
        start = end - 2
        while start >= 0 and (piece := word[start:end]) in self._endings:
            if (
                piece in self._scores
                and states[start][0] + self._scores[piece] >= best[0]
            ):
                best = states[start][0] + self._scores[piece], piece
            start -= 1
        return best

    def _stable_piece(self, word: str, end: int, states: list[State]) -> State:
        """Compute the next BPE state, falling back to one character if no longer piece is valid."""
        start = end - 2
        while start >= 0 and (piece := word[start:end]) in self._endings:
            if piece in self._scores and self._is_stable(states[start][1], piece):
                return 0.0, piece
            start -= 1
        return 0.0, word[end - 1]

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether running BPE on two concatenated pieces reproduces those same pieces."""
        symbols = list(left + right)
        while merges := [
            (-self._scores[pair], index)
            for index in range(len(symbols) - 1)
            if (pair := symbols[index] + symbols[index + 1]) in self._scores
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, states: list[State]) -> list[int]:
        reversed_ids, end = [], len(states) - 1
        while end:
            piece = states[end][1]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                ]
            else:
                reversed_ids.append(self._unknown_id)
            end -= len(piece)
        return reversed_ids[::-1]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        if wire_type == 0:
            yield field_number, read_varint(next(stream))
        else:
            size = (
                read_varint(next(stream)) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
            yield field_number, bytes(next(stream) for _ in range(size))
