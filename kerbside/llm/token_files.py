"""Store token ids in binary files of compressed bit or byte planes, indexed for random access.

A token store is a directory. ``shards/*.planes`` contain the ids of all documents in ascending
``doc_id`` order, in fixed-size *chunks*. Each chunk is transposed into planes, the first holding
the lowest byte (or bit) of every id, and each plane is one zstandard frame with a checksum. High
planes compress far better than low ones, and all-zero high planes are omitted.

``index`` is a Parquet table with one row per shard: its ``file``, its ``start`` offset in the
global token stream, its ``chunks`` (byte offset and the size of each plane), and its documents.
Each task attempt writes to new file names and only files listed in the index are read, so task
retries are safe.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.arrays import (
    to_binary_array,
    slice_batches,
    lengths_to_offsets,
    iter_row_ranges,
)
from kerbside.llm.corpus import select_texts_with_unique_ids
from kerbside.llm.encoding import PACKED_ID_DTYPE, broadcast_tokenizer
from kerbside.operators.running import with_running_aggregate
from kerbside.sources.filesystem import FileSystemClient
from kerbside.workspace import checkpoint, get_shuffle_partitions, write_table

SHARD_INDEX_SCHEMA = """
    file string, first_doc_id long, n_tokens long, chunk_ids int, plane_bits int,
    chunks array<struct<offset: long, plane_bytes: array<int>>>,
    doc_ids array<long>, doc_lengths array<long>
"""
IDS_PER_READ = 1 << 21

# Maps Hadoop URI schemes to their pyarrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class ShardLayout:
    """Chunk and shard size settings. ``plane_bits`` is 8 for byte planes and 1 for bit planes.

    A shard is closed at a document boundary soon after reaching ``shard_ids`` or
    ``shard_documents``. The latter limits the index row size when many texts are nearly empty.
    """

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    shard_ids: int = 1 << 26
    shard_documents: int = 1 << 17

    def __post_init__(self):
        sizes = self.chunk_ids, self.shard_ids, self.shard_documents
        if self.plane_bits not in (1, 8) or min(sizes) < 1:
            raise ValueError(f"planes have 1 or 8 bits, and sizes are positive: {self}")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, write a new token store and return its index.

    A null or empty text is stored as just ``end_id``, long texts span multiple chunks, and empty
    input produces an empty index. Null and duplicate ids are handled by ``deduplicate_by_id``;
    other columns are ignored. Executors must be able to access ``path`` through pyarrow.
    """
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    path = FileSystemClient(docs.sparkSession).qualified(path)
    shard_schema = to_arrow_schema(StructType.fromDDL(SHARD_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        encoded_batches = (
            (
                batch["doc_id"].to_numpy(),
                *encoder.encode_documents(batch["text"], end_id),
            )
            for batch in slice_batches(batches)
        )
        for first_batch in encoded_batches:
            shard = _write_shard(chain([first_batch], encoded_batches), path, layout)
            yield pa.RecordBatch.from_pylist([shard], shard_schema)

    sorted_texts = (
        select_texts_with_unique_ids(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = checkpoint(sorted_texts.mapInArrow(write_partition, SHARD_INDEX_SCHEMA))
    index = with_running_aggregate(
        shards, [], ["first_doc_id"], F.sum, "n_tokens", "start", inclusive=False
    )
    return write_table(index.fillna({"start": 0}), f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document as ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``."""
    path = FileSystemClient(spark).qualified(path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _read_documents(
                    path, batch.slice(row_index, 1).to_pylist()[0]
                )

    index = spark.read.schema(f"{SHARD_INDEX_SCHEMA}, start long").parquet(
        f"{path}/index"
    )
    # Set the partition count explicitly: index rows are tiny, but each one expands to a full shard.
    partitioned = index.repartitionByRange(get_shuffle_partitions(spark), "start")
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_ids(path: str, shard: dict, start: int, end: int) -> np.ndarray:
    """Read token ids in ``[start, end)`` from a shard, given its index row. For data loaders.

    Only overlapping chunks are read. Spark is not used, so a ``path`` without a scheme is local.
    """
    chunk_size = shard["chunk_ids"]
    fs, file_path = FileSystem.from_uri(to_arrow_uri(f"{path}/{shard['file']}"))
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty(0, PACKED_ID_DTYPE)]
    with fs.open_input_file(file_path) as file:
        for chunk_index in range(start // chunk_size, -(-end // chunk_size)):
            chunk_meta = shard["chunks"][chunk_index]
            frame_offsets = lengths_to_offsets(chunk_meta["plane_bytes"])
            frames = file.read_at(frame_offsets[-1], chunk_meta["offset"])
            planes = [
                decompressor.decompress(frames[a:b]) for a, b in pairwise(frame_offsets)
            ]
            count = min(chunk_size, shard["n_tokens"] - chunk_index * chunk_size)
            chunks.append(from_planes(planes, count, shard["plane_bits"]))
    return np.concatenate(chunks)[start % chunk_size :][: end - start]


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose ids into planes, least significant first, omitting all-zero high planes."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        (plane if plane_bits == 8 else np.packbits(plane & 1)).tobytes()
        for plane in planes
    ]


def from_planes(planes: Iterable[bytes], count: int, plane_bits: int) -> np.ndarray:
    ids = np.zeros(count, PACKED_ID_DTYPE)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = values if plane_bits == 8 else np.unpackbits(values, count=count)
        ids |= values.astype(PACKED_ID_DTYPE) << (plane_index * plane_bits)
    return ids


def _write_shard(
    encoded_batches: Iterator[tuple], path: str, layout: ShardLayout
) -> dict:
    """Write documents from ``encoded_batches`` until the shard is full and return its index row."""
    shard_file = f"shards/{uuid.uuid4().hex}.planes"
    fs, file_path = FileSystem.from_uri(to_arrow_uri(f"{path}/{shard_file}"))
    fs.create_dir(os.path.dirname(file_path))
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    chunks = []
    doc_ids = []
    doc_lengths = []
    n_tokens = 0

    with fs.open_output_stream(file_path) as file:

        def write_chunk(ids: np.ndarray) -> None:
            frames = [
                compressor.compress(plane)
                for plane in to_planes(ids, layout.plane_bits)
            ]
            chunks.append(
                {"offset": file.tell(), "plane_bytes": [len(frame) for frame in frames]}
            )
            file.write(b"".join(frames))

        buffer = np.empty(0, PACKED_ID_DTYPE)
        for batch_doc_ids, token_ids, offsets in encoded_batches:
            doc_ids += batch_doc_ids.tolist()
            doc_lengths += np.diff(offsets).tolist()
            n_tokens += token_ids.size
            buffer = np.concatenate([buffer, token_ids])
            while buffer.size >= layout.chunk_ids:
                write_chunk(buffer[: layout.chunk_ids])
                buffer = buffer[layout.chunk_ids :]
            if n_tokens >= layout.shard_ids or len(doc_ids) >= layout.shard_documents:
                break
        if buffer.size:
            write_chunk(buffer)

    return {
        "file": shard_file,
        "first_doc_id": doc_ids[0],
        "n_tokens": n_tokens,
        "chunk_ids": layout.chunk_ids,
        "plane_bits": layout.plane_bits,
        "chunks": chunks,
        "doc_ids": doc_ids,
        "doc_lengths": doc_lengths,
    }


def _read_documents(path: str, shard: dict) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(shard["doc_lengths"])
    for start, end in iter_row_ranges(offsets, IDS_PER_READ):
        batch_offsets = offsets[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"][start:end], pa.int64()),
                "start": shard["start"] + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary_array(
                    read_ids(path, shard, batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to the equivalent pyarrow filesystem URI."""
    uri = path if urlsplit(path).scheme else f"file://{os.path.abspath(path)}"
    scheme, _, rest = uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"
