"""Format multimodal conversations (text, image, audio and document parts) for training.

A conversation is rendered as ``<s>[INST]question<|image|>[/INST][ANSWER]answer</s>``, with a loss
mask over the assistant's text and attachment metadata for each placeholder. Very long conversations
are split into *segments*, which separate tasks can format. Concatenating the segments in order
gives the full conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.functions.values import zero_if_null
from kerbside.llm.arrays import slice_batches, lengths_to_offsets
from kerbside.llm.chat_parts import (
    CONVERSATION_START,
    PlaceholderExpansion,
    FlatTurn,
    TextPart,
    TurnFlattener,
    part_of,
    parse_turns,
    unescape,
)
from kerbside.llm.corpus import text_or_empty
from kerbside.llm.encoding import TextEncoder, broadcast_tokenizer
from kerbside.operators.joins import lookup_join

SEGMENT_SCHEMA = """
    conv_id long, block long, segment int, is_whole boolean, n_turns long, text string,
    n_tokens long, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<kind: string, uri: string, start: long, n_tokens: long>>
"""
AUDIT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, n_attachments long
"""
ROWS_PER_BATCH = 64
LAST_TURN = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    parts: str | None = None,
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    block_turns: int = 4096,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``SEGMENT_SCHEMA`` rows.

    ``parts`` optionally names an array column of structs appended after a row's text, each with a
    ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``.
    ``n_tokens`` includes the tokenized text, one token per marker, and expanded placeholders.
    Segments are ordered by ``block`` (a range of ``block_turns`` turn numbers) and ``segment``.
    A segment ends after the turn that brings it to ``segment_chars``, so turns are never split.

    A null text or role is treated as empty, and null turn numbers sort last. Rows with the same
    turn number are all kept, ordered by role and text. Rows with a null ``conv_id`` form a single
    conversation. Empty input produces no rows, and other columns are ignored.
    """
    get_encoder = broadcast_tokenizer(turns.sparkSession, tokenizer_path)

    def format_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in _flatten_turns(batch, get_encoder(), expansion)
        )
        for _, block in groupby(rows, itemgetter("conv_id", "block")):
            yield from _split_into_segments(block, segment_chars)

    normalised_df = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty(),
        (F.col(parts) if parts else F.lit(None).cast("array<string>")).alias("parts"),
    ).withColumn("block", F.expr(f"turn div {block_turns}"))
    sorted_df = (
        _with_block_flags(normalised_df)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "parts")
    )
    return _map_rows(sorted_df, format_blocks, SEGMENT_SCHEMA)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums to reconcile against the source.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_sha256`` covers the unescaped text under the loss mask. Single-segment conversations are
    audited before the shuffle. SHA-256 is sequential, so the segments of a longer conversation
    stream through one task, which holds only a few of them in memory at a time.
    """

    def audit_single_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            is_whole = row["is_whole"]
            conv_id = row["conv_id"]
            yield (
                {"conv_id": conv_id, "text": "", "audit": _audit_conversation([row])}
                if is_whole
                else row
            )

    def audit_remaining(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(_iter_rows(batches), itemgetter("conv_id")):
            first = next(rows)
            yield {
                **(first["audit"] or _audit_conversation(chain([first], rows))),
                "conv_id": conv_id,
            }

    partial_df = _map_rows(
        segments,
        audit_single_segments,
        f"{SEGMENT_SCHEMA}, audit struct<{AUDIT_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "segment"
    )
    return _map_rows(sorted_df, audit_remaining, AUDIT_SCHEMA)


def _with_block_flags(df: DataFrame) -> DataFrame:
    """Flag rows in their conversation's first block (``opens``) and last block (``closes``).

    Most conversations have only block 0, so those are omitted from the lookup table.
    """
    keyed_df = df.withColumn("conversation", F.struct("conv_id"))
    block = F.col("block")
    aggs = {"opens": F.min(block), "closes": F.max(block)}
    bounds_df = keyed_df.groupBy("conversation").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    joined_df = lookup_join(
        keyed_df, bounds_df.where("opens != 0 OR closes != 0"), ["conversation"]
    )
    return joined_df.select(
        *df.columns, *((block == zero_if_null(name)).alias(name) for name in aggs)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(slice_batches(batches))
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema_ddl)


def _flatten_turns(
    batch: pa.RecordBatch, encoder: TextEncoder, expansion: PlaceholderExpansion
) -> list[dict]:
    """Return the batch's rows with the flattened turn (``flat``) and its ``n_tokens`` added."""
    rows = batch.to_pylist()
    for row in rows:
        parts = [TextPart(row["text"]), *map(part_of, row["parts"] or [])]
        row["flat"] = TurnFlattener(row["role"], expansion).flatten(parts)

    texts = pa.array([text for row in rows for text in row["flat"].prose], pa.string())
    token_offsets = encoder.encode(texts)[1][
        lengths_to_offsets([len(row["flat"].prose) for row in rows])
    ]
    for row, n_text_tokens in zip(rows, np.diff(token_offsets).tolist()):
        row["n_tokens"] = row["flat"].fixed_tokens + n_text_tokens
    return rows


def _split_into_segments(block: Iterable[dict], max_chars: int) -> Iterator[dict]:
    segment_index, rows, n_chars = 0, [], 0
    for row in block:
        if n_chars >= max_chars:
            yield _concat_turns(rows, segment_index, ends_block=False)
            segment_index = segment_index + 1
            rows = []
            n_chars = 0
        rows.append(row)
        n_chars += len(row["flat"].text)
    yield _concat_turns(rows, segment_index, ends_block=True)


def _concat_turns(rows: list[dict], segment_index: int, ends_block: bool) -> dict:
    prefix = (
        [FlatTurn(CONVERSATION_START)]
        if rows[0]["opens"] and segment_index == 0
        else []
    )
    turns = prefix + [row["flat"] for row in rows]
    turn_offsets = list(
        zip(turns, lengths_to_offsets([len(turn.text) for turn in turns]).tolist())
    )
    return {
        "conv_id": rows[0]["conv_id"],
        "block": rows[0]["block"],
        "segment": segment_index,
        "is_whole": bool(prefix) and ends_block and rows[0]["closes"],
        "n_turns": len(rows),
        "text": "".join(turn.text for turn in turns),
        "n_tokens": len(prefix) + sum(row["n_tokens"] for row in rows),
        "loss_spans": [
            (offset + start, offset + end)
            for turn, offset in turn_offsets
            for start, end in turn.loss_spans
        ],
        "attachments": [
            {**attachment, "start": offset + attachment["start"]}
            for turn, offset in turn_offsets
            for attachment in turn.attachments
        ],
    }


def _audit_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(n_turns=0, loss_chars=0)
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
