"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is deduplicated independently and written as an immutable snapshot containing its
distinct texts in hash buckets and binary fuse filters over their digests. Later batches probe the
filters with their own digests. Only buckets with candidate matches are read and joined to compare
the texts byte by byte, so equality never depends on a filter or a digest alone.

Texts are duplicates if they are identical after ASCII lowercasing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.corpus import select_texts_with_unique_ids, map_texts
from kerbside.llm.fuse_filter import FuseFilter
from kerbside.operators.joins import (
    lookup_join,
    salted_join,
    sized_lookup_join,
    union_all,
)
from kerbside.workspace import (
    checkpoint,
    new_work_dir,
    get_shuffle_partitions,
    write_table,
)

# Approximate number of digests per task when building or probing a filter.
TASK_DIGESTS = 1_000_000

TEXT_SCHEMA = (
    "digest binary, text string, keep_id long, copies long, route int, bucket int"
)
MEMBER_SCHEMA = "doc_id long, keep_id long, digest binary"
FILTER_SCHEMA = "shard long, seed long, segment_length long, slots binary"

DigestFunction = Callable[[bytes], bytes]


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch stored at ``path``. Compared snapshots must share a digest function."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, digest: DigestFunction = sha256
    ) -> Snapshot:
        """Deduplicate a new batch, keeping the largest id per text, and write its snapshot."""
        return _write_snapshot(select_texts_with_unique_ids(docs), path, digest)

    def texts(self) -> DataFrame:
        """Read the distinct texts with their canonical id, copy count and bucket hash (``route``)."""
        return self.spark.read.schema(TEXT_SCHEMA).parquet(f"{self.path}/texts")

    def members(self) -> DataFrame:
        """Read each document's id, digest and canonical id (``keep_id``) within this batch."""
        return self.spark.read.schema(MEMBER_SCHEMA).parquet(f"{self.path}/members")

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the rows of distinct ``digests`` that the filters report as possibly present."""
        filters = self._filters()
        shards = self._count_of("shards")
        # Salt batches much larger than the snapshot, replicating each filter once per salt value.
        n_salts = 1 + digests.count() // (shards * TASK_DIGESTS)
        salt = F.pmod(F.hash("digest"), F.lit(n_salts)).alias("lane")
        incoming = digests.select("*", *_key_and_shard(shards), salt)
        replicated_filters = filters.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        cogrouped = incoming.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filters, digests.schema)

    def shared_with(self, earlier: Snapshot) -> DataFrame:
        """Map this snapshot's ``keep_id`` to ``earlier_id`` for each text also in ``earlier``."""
        candidates = checkpoint(earlier.screen(self.texts().select("digest", "route")))
        earlier_texts = earlier.fetch(candidates).withColumnRenamed(
            "keep_id", "earlier_id"
        )
        matches = self.fetch(candidates).join(earlier_texts, ["digest", "text"])
        return matches.select("keep_id", "earlier_id")

    def fetch(self, candidates: DataFrame) -> DataFrame:
        """Read the texts whose digest is in ``candidates``, pruning buckets by ``route``."""
        bucket = F.pmod("route", F.lit(self._count_of("buckets")))
        bucket_counts = dict(candidates.groupBy(bucket).count().collect())
        texts = (
            self.texts()
            .filter(F.col("bucket").isin(*bucket_counts))
            .select("digest", "text", "keep_id")
        )
        return sized_lookup_join(
            texts, candidates, sum(bucket_counts.values()), ["digest"], "left_semi"
        )

    def resolve(self, earlier_snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return ``members``, preferring ``keep_id`` from the first earlier snapshot that matches."""
        if not earlier_snapshots:
            return self.members()
        matches = union_all(
            self.shared_with(snapshot).withColumn("age", F.lit(index))
            for index, snapshot in enumerate(earlier_snapshots)
        )
        first_seen = matches.groupBy("keep_id").agg(
            F.min_by("earlier_id", "age").alias("earlier_id")
        )
        return lookup_join(self.members(), first_seen, ["keep_id"]).select(
            "doc_id", F.coalesce("earlier_id", "keep_id").alias("keep_id"), "digest"
        )

    def _filters(self) -> DataFrame:
        schema = f"{FILTER_SCHEMA}, shards int, buckets int"
        return self.spark.read.schema(schema).parquet(f"{self.path}/filters")

    def _count_of(self, parts: str) -> int:
        return self._filters().agg(F.max(parts)).first()[0] or 1


def find_exact_duplicates(
    docs: DataFrame,
    path: str | None = None,
    batches: int = 2,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    The largest id in each duplicate group is kept. The input is processed as ``batches`` id ranges
    in descending order, each writing a snapshot under ``path``. The batch count affects only how
    much data is shuffled at once.

    Null and empty texts are treated as equal, and long texts are compared in full. Null and
    duplicate ids are handled by ``deduplicate_by_id``, empty input returns no rows, and extra
    columns are ignored.
    """
    path = path or new_work_dir(docs.sparkSession, "snapshots")
    snapshots = [
        _write_snapshot(batch, f"{path}/snapshot-{index}", digest)
        for index, batch in enumerate(
            _split_by_id_desc(select_texts_with_unique_ids(docs), batches)
        )
    ]
    resolved = checkpoint(
        union_all(
            snapshot.resolve(snapshots[:index])
            for index, snapshot in enumerate(snapshots)
        )
    )
    duplicate_groups = resolved.groupBy("keep_id").count().filter(F.col("count") > 1)
    return lookup_join(resolved, duplicate_groups, ["keep_id"]).select(
        "doc_id",
        "keep_id",
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest",
    )


def _split_by_id_desc(texts: DataFrame, count: int) -> list[DataFrame]:
    """Split rows into at most ``count`` id ranges of roughly equal size, highest ids first."""
    doc_id = F.col("doc_id")
    fractions = [i / count for i in range(1, count)]
    quantiles = (
        fractions and texts.agg(F.percentile_approx(doc_id, fractions)).first()[0]
    )
    if not quantiles:
        return [texts]
    bounds = sorted(set(quantiles), reverse=True)
    inner_ranges = [(doc_id <= high) & (doc_id > low) for high, low in pairwise(bounds)]
    return [
        texts.filter(predicate)
        for predicate in (doc_id > bounds[0], *inner_ranges, doc_id <= bounds[-1])
    ]


def _write_snapshot(batch: DataFrame, path: str, digest: DigestFunction) -> Snapshot:
    def normalize_and_hash(rows: pa.RecordBatch) -> dict:
        texts = pc.ascii_lower(rows["text"])
        digests = map(digest, texts.cast(pa.binary()).to_pylist())
        return {
            "doc_id": rows["doc_id"],
            "digest": pa.array(digests, pa.binary()),
            "text": texts,
        }

    hashed_docs = map_texts(
        batch, normalize_and_hash, "doc_id long, digest binary, text string"
    )
    grouped = hashed_docs.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")
    )
    # Buckets match the groupBy's hash partitioning, so bucketing needs no extra shuffle.
    snapshot = Snapshot(batch.sparkSession, path)
    buckets = get_shuffle_partitions(batch.sparkSession)
    with_bucket_hash = grouped.withColumn("route", F.hash("digest", "text"))
    bucketed = with_bucket_hash.withColumn("bucket", F.pmod("route", F.lit(buckets)))
    bucketed.write.parquet(f"{path}/texts", partitionBy="bucket", compression="zstd")
    texts = snapshot.texts()
    n_texts, n_digests = texts.agg(F.count("*"), F.count_distinct("digest")).first()

    # If there are no digest collisions, join on the digest alone to avoid shuffling the texts.
    duplicate_texts = texts.filter(F.col("copies") > 1)
    if n_texts == n_digests:
        members = lookup_join(
            hashed_docs.drop("text"),
            duplicate_texts.select("digest", "keep_id"),
            ["digest"],
        )
    else:
        members = salted_join(hashed_docs, duplicate_texts, ["digest", "text"], "left")
    keep_id = F.coalesce("keep_id", "doc_id").alias("keep_id")
    write_table(members.select("doc_id", keep_id, "digest"), f"{path}/members")

    shards = max(buckets, 1 + n_digests // TASK_DIGESTS)
    filters = (
        texts.select(*_key_and_shard(shards))
        .groupBy("shard")
        .applyInArrow(_build_shard_filter, FILTER_SCHEMA)
    )
    layout_columns = {"shards": F.lit(shards), "buckets": F.lit(buckets)}
    write_table(filters.withColumns(layout_columns), f"{path}/filters")
    return snapshot


def _key_and_shard(shards: int) -> list[Column]:
    key = F.xxhash64("digest")
    return [key.alias("key"), F.pmod(key, F.lit(shards)).alias("shard")]


def _build_shard_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(digests["key"].to_numpy())
    return pa.table(
        {
            "shard": digests["shard"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "slots": [fuse_filter.slots.tobytes()],
        }
    )


def _probe_filters(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(incoming), bool)
    for row in filters.to_pylist():
        slots = np.frombuffer(row["slots"], np.uint8)
        fuse_filter = FuseFilter(row["seed"], row["segment_length"], slots)
        is_candidate |= fuse_filter.may_contain(incoming["key"].to_numpy())
    return incoming.drop_columns(["key", "shard", "lane"]).filter(is_candidate)
