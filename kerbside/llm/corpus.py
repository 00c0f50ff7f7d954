"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.llm.arrays import slice_batches
from kerbside.workspace import checkpoint

S, T = TypeVar("S"), TypeVar("T")

WORD = r"[^\x20\x09-\x0D]+"

# Longer words are never broadcast, so limiting the word count also bounds the broadcast's bytes.
MAX_FREQUENT_WORD_LENGTH = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns cannot cause name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping rows with a null id.

    For duplicate ids, keep a row with the lexicographically greatest text. The initial check for
    duplicates shuffles only the ids.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1)
    if duplicate_ids.count() == 0:
        return docs_with_id
    max_text_row = F.max_by(F.struct("*"), text_or_empty()).alias("row")
    return docs_with_id.groupBy("doc_id").agg(max_text_row).select("row.*")


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text``, one row per id. See ``deduplicate_by_id``."""
    return deduplicate_by_id(select_id_and_text(docs))


def join_by_id(docs: DataFrame, lookup: DataFrame, values: int, how: str) -> DataFrame:
    """Join ``docs`` to ``lookup``, which has one row per ``doc_id``.

    ``values`` is the total number of small values in ``lookup``. If it is within the broadcast
    limit, ``lookup`` is broadcast to avoid shuffling the texts.
    """
    can_broadcast = values <= settings.MAX_BROADCAST_ROWS.get(docs.sparkSession)
    return docs.join(F.broadcast(lookup) if can_broadcast else lookup, "doc_id", how)


def filter_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false in ``filter_results``, preserving all columns."""
    dropped_ids = checkpoint(filter_results.filter(~F.col("kept")).select("doc_id"))
    return join_by_id(docs, dropped_ids, dropped_ids.count(), "left_anti").select(
        docs["*"]
    )


def broadcast_with_worker_cache(
    spark: SparkSession, source: S, build: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that caches ``build(source)`` on each worker."""
    source_broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        if "built" not in source_broadcast.value:
            source_broadcast.value["built"] = build(source_broadcast.value["source"])
        return source_broadcast.value["built"]

    return get_or_build


def map_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``batch_fn``, which returns a dict of columns, to text batches of a few megabytes."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(batch_fn(batch))

    return texts.mapInArrow(map_batches, schema)


def count_words(
    texts: DataFrame, split_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return the ``count`` of each ``word`` produced by ``split_fn``, pre-aggregating in tasks."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, counts = pc.value_counts(split_fn(batch["text"])).flatten()
        return {"word": words, "count": counts}

    partial_counts = map_texts(
        texts.select("text"), count_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def top_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words, keeping or dropping ties together."""
    short_words = word_counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .limit(limit + 1)
    )
    for count, n_words in histogram.collect():
        limit -= n_words
        if limit < 0:
            return short_words.filter(F.col("count") > count)
    return short_words
