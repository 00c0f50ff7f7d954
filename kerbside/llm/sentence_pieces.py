"""SentencePiece encoding and decoding that segments each distinct word once.

Spark counts the corpus's boundary-marked words, then range-partitions and sorts the frequent ones
so that each task traverses a contiguous range of their trie. The resulting lexicon is broadcast.
Each task looks up words in it and falls back to a local trie for rare ones, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    slice_batches,
    split_words_at,
    to_list_array,
    lengths_to_offsets,
)
from kerbside.llm.corpus import (
    count_words,
    top_frequent_words,
    select_id_and_text,
    broadcast_with_worker_cache,
)
from kerbside.llm.encoding import WordEncodingCache
from kerbside.llm.piece_model import PieceModel
from kerbside.workspace import get_shuffle_partitions, materialize_as_parquet


def encode_pieces(
    docs: DataFrame, model_path: str, lexicon_words: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, SentencePiece token ``ids`` and a ``lossless`` round-trip flag.

    ``lexicon_words`` limits the broadcast size and does not affect results. A null or empty text
    produces no ids. ``lossless`` is false when normalization or the unknown piece loses
    information. Duplicate rows and rows with a null id are encoded normally, empty input gives no
    rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    get_model = broadcast_with_worker_cache(
        spark, Path(model_path).read_bytes(), PieceModel
    )
    lexicon = _build_lexicon(texts, get_model, lexicon_words).toArrow()
    get_word_cache = broadcast_with_worker_cache(
        spark, lexicon, lambda table: WordEncodingCache(get_model().segment, table)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            model = get_model()
            ids, offsets = model.encode(batch["text"], get_word_cache())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(ids, offsets),
                    "lossless": pc.equal(model.decode(ids, offsets), batch["text"]),
                }
            )

    return texts.mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    A null or empty array decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids become the unknown piece, and invalid UTF-8 the replacement character.
    """
    get_model = broadcast_with_worker_cache(
        encoded.sparkSession, Path(model_path).read_bytes(), PieceModel
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return get_model().decode(ids.flatten().fill_null(-1).to_numpy(), offsets)

    return encoded.withColumn("text", decode("ids"))


def _build_lexicon(
    texts: DataFrame, get_model: Callable[[], PieceModel], max_words: int
) -> DataFrame:
    """Return the most frequent boundary-marked words with their token ids."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("ids", get_model().segment(batch["word"]))

    word_counts = count_words(
        texts, lambda text_batch: split_words_at(*get_model().mark(text_batch))[0]
    )
    words = top_frequent_words(
        materialize_as_parquet(word_counts, "marked-words"), max_words
    ).select("word")
    partitioned = words.repartitionByRange(
        get_shuffle_partitions(texts.sparkSession), "word"
    )
    return partitioned.sortWithinPartitions("word").mapInArrow(
        segment, "word string, ids array<int>"
    )
