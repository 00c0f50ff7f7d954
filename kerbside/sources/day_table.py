"""Parquet tables with atomic, idempotent partition-level updates.

Overwriting Parquet in place is not atomic, so each batch writes a new directory and then publishes
a small commit file listing the table's directories and the active partitions in each. Readers never
see a partially written batch, and a committed batch is never reapplied. No files are ever deleted.
Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import settings
from kerbside.functions.clock import epoch_days
from kerbside.functions.values import ColumnOrName
from kerbside.sources.filesystem import FileSystemClient, map_concurrently
from kerbside.workspace import checkpoint, create_local_dataframe

# An integer partition value, which in a DayTable is the days since 1970-01-01. None identifies
# the null partition.
Partition = Day = int | None

# A partition that has been appended to this many times is compacted into one directory.
MOST_FOLDERS_PER_PARTITION = 32

_PARTITION_COLUMN = "partition"

# The processed-files log is JSON, like the commits, so that Parquet files contain only table data.
_PROCESSED_FILES_SCHEMA = "file string"


def collect_distinct_days(df: DataFrame, time: ColumnOrName) -> set[Day]:
    """Collect the distinct days of ``time``. The size is bounded by date range, not row count."""
    return {day for (day,) in df.select(epoch_days(time)).distinct().collect()}


class PartitionedTable:
    """A table stored in ``folder`` and partitioned by the integer expression ``partition``."""

    def __init__(self, spark: SparkSession, folder: str, partition: Column):
        self.spark = spark
        self.folder = folder
        self._partition = partition
        self._files = FileSystemClient(spark)
        self._taken = f"{folder}/taken_files"
        self._seen = {"number": 0, "names": [], "files": [], "parts": {}}

    def last_batch(self) -> str | None:
        """Return the name of the latest committed batch, or None for a new table."""
        return next(iter(self._latest()["names"]), None)

    def has(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return name in self._latest()["names"] or self._files.exists(self._marker(name))

    def lacks(self, files: Sequence[str]) -> set[str]:
        """Return the input ``files`` that no committed batch has processed, using one anti-join."""
        candidates = set(files).difference(self._latest_files())
        if not candidates or not self._files.exists(self._taken):
            return candidates
        processed_df = self.spark.read.schema(_PROCESSED_FILES_SCHEMA).json(self._taken)
        candidates_df = create_local_dataframe(
            self.spark, zip(candidates), _PROCESSED_FILES_SCHEMA
        )
        return {
            file
            for (file,) in candidates_df.join(
                processed_df, "file", "left_anti"
            ).collect()
        }

    def changed_by(self, batch: str) -> set[Partition]:
        """Return the partitions a batch replaced or appended to, or an empty set if uncommitted."""
        return set(self._commit_of(batch)["changed"]) if self.has(batch) else set()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table as of the latest commit, pruning to ``partitions`` if given."""
        if self.last_batch() is None:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        return self._scan(self._latest()["parts"], partitions)

    def added_by(
        self, batch: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the rows added by ``batch``. It must be the latest, as older rows may be stale."""
        if batch != self.last_batch():
            raise ValueError(f"{batch!r} is not the latest batch of {self.folder}")
        return self._scan(self._latest()["added"], partitions)

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate ``rows`` by ``key`` and drop keys already in their partitions (null-safe).

        The key columns of those partitions are scanned, but are not shuffled for a small batch.
        A large batch uses one shuffle join, which needs no salting because its keys are distinct.
        """
        rows = rows.dropDuplicates(list(key))
        if self.last_batch() is None:
            return rows
        rows = checkpoint(rows)
        join_key = F.struct(*key).alias("_key")
        partition_counts = dict(rows.groupBy(self._partition).count().collect())
        existing_keys = self.read(partition_counts).select(join_key)
        if sum(partition_counts.values()) <= settings.MAX_BROADCAST_ROWS.get(
            self.spark
        ):
            existing_keys = existing_keys.join(
                F.broadcast(rows.select(join_key)), "_key", "left_semi"
            )
        return (
            rows.select("*", join_key)
            .join(existing_keys, "_key", "left_anti")
            .drop("_key")
        )

    def commit(
        self,
        batch: str,
        rows: DataFrame,
        replace: Collection[Partition] = (),
        clustered: bool = False,
        covers: Sequence[str] = (),
    ) -> None:
        """Atomically drop the existing rows of the partitions in ``replace`` and append ``rows``.

        Does nothing if the batch is already committed. The names in ``covers``, such as input
        files, are recorded as processed. Set ``clustered`` to skip the shuffle when the rows are
        already clustered by partition, for example after a same-day join.
        """
        if self.has(batch):
            return
        previous = self._latest()
        added = self._write(rows, clustered)
        dir_counts = Counter(
            partition
            for partitions in previous["parts"].values()
            for partition in partitions
        )
        fragmented = {
            p for p in dir_counts if dir_counts[p] >= MOST_FOLDERS_PER_PARTITION
        } - {*replace}
        compacted = (
            self._write(self.read(fragmented), clustered=False) if fragmented else {}
        )

        superseded = {*replace, *fragmented}
        retained = {
            name: [*set(partitions) - superseded]
            for name, partitions in previous["parts"].items()
        }
        commit = {
            "number": previous["number"] + 1,
            "names": [batch],
            "files": list(covers),
            "added": added,
            "changed": [*set(replace).union(*added.values())],
            "parts": {
                name: active
                for name, active in (retained | compacted | added).items()
                if active
            },
            "schema": rows.schema.jsonValue(),
        }
        # Only the latest commit records its batch and files, so index them before superseding it.
        if files := self._latest_files():
            processed_df = create_local_dataframe(
                self.spark, zip(files), _PROCESSED_FILES_SCHEMA
            )
            processed_df.coalesce(1).write.json(self._taken, mode="append")
        if previous["names"]:
            self._mark(previous["names"][0], previous["number"])
        self._files.publish(
            f"{self.folder}/_commits/{commit['number']}", json.dumps(commit)
        )

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories, safe to delete while no job uses the table."""
        names = set(self._files.names_in(self.folder)).difference(
            self._latest()["parts"]
        )
        return sorted(
            f"{self.folder}/{name}" for name in names if name.startswith("part-")
        )

    def _write(self, rows: DataFrame, clustered: bool) -> dict[str, list[Partition]]:
        name = f"part-{uuid.uuid4().hex}"
        with_partition = rows.withColumn(_PARTITION_COLUMN, self._partition)
        # Rebalancing keeps a small partition in one file and splits a large one across many tasks.
        output_df = (
            with_partition
            if clustered
            else with_partition.hint("rebalance", F.col(_PARTITION_COLUMN))
        )
        output_df.write.parquet(f"{self.folder}/{name}", partitionBy=_PARTITION_COLUMN)
        values = (
            entry.partition("=")[2]
            for entry in self._files.names_in(f"{self.folder}/{name}")
        )
        return {
            name: [
                int(value) if value[-1].isdigit() else None for value in values if value
            ]
        }

    def _scan(
        self, parts: dict, partition_filter: Collection[Partition] | None
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{name}/{_PARTITION_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if p is None else p}"
            for name, partitions in parts.items()
            for p in partitions
            if partition_filter is None or p in partition_filter
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._latest()["schema"])
        ).parquet(*paths)

    def _latest(self) -> dict:
        number = self._files.last_number(
            f"{self.folder}/_commits", self._seen["number"]
        )
        if number > self._seen["number"]:
            self._seen = self._load(number)
        return self._seen

    def _latest_files(self) -> list[str]:
        """Return the committed input files that may not be in the processed-files log yet."""
        latest = self._latest()
        if "files" in latest:
            return latest["files"]
        # Legacy tables have no such log: each commit lists its files after the batch name.
        commits = map_concurrently(self._load, range(1, latest["number"] + 1))
        return [file for commit in commits for file in commit["names"][1:]]

    def _commit_of(self, name: str) -> dict:
        if name in self._latest()["names"]:
            return self._seen
        return self._load(int(self._files.first_line(self._marker(name))))

    def _load(self, number: int) -> dict:
        return json.loads(self._files.first_line(f"{self.folder}/_commits/{number}"))

    def _mark(self, name: str, number: int) -> None:
        if not self._files.exists(self._marker(name)):
            self._files.publish(self._marker(name), str(number))

    def _marker(self, name: str) -> str:
        return f"{self.folder}/_names/{hashlib.sha256(name.encode()).hexdigest()}"


class DayTable(PartitionedTable):
    """A table partitioned by the date column named by ``day``."""

    def __init__(self, spark: SparkSession, folder: str, day: str):
        super().__init__(spark, folder, epoch_days(day))
        self.day = day
