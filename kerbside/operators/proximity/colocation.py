"""Shuffle two tables into balanced tasks, colocating each left row with its group's right rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kerbside import settings
from kerbside.functions.values import numeric_array_literal
from kerbside.operators.joins import row_hash, sized_lookup_join
from kerbside.operators.proximity import ellipses, sphere, tasks, trees
from kerbside.operators.proximity.match import GROUP
from kerbside.workspace import checkpoint

# Pickle the task code by value, so executors need numpy and pyarrow but not this package.
for module in (ellipses, sphere, tasks, trees):
    cloudpickle.register_pickle_by_value(module)

_SIDES = ("left", "right")

# Cogroup key: rows with the same key are passed to a single Python UDF call.
_PART = ("_task", "_bundle", "_slice")

# Number of hash buckets (lanes) for group offsets. Each is summed in its own window partition.
_NUM_LANES = 256

# Approximate cap on the right rows that salting replicates per left row.
_MAX_COPIES_PER_ROW = 2

# Starting a task costs about as much as searching this many rows.
_TASK_OVERHEAD_ROWS = 5_000

# Maximum rows in a lookup shipped in the task closure. It is re-indexed for every left batch.
_MAX_BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class GroupSizes:
    """An ordered set of groups, with total counts of groups, ``left`` rows and ``right`` rows.

    ``frame`` holds per-group row counts and cumulative offsets (``left_ahead``, ``right_ahead``).
    """

    frame: DataFrame
    groups: int
    left: int
    right: int

    def only(self, side: str) -> GroupSizes:
        """Return the sizes with ``side`` as the left input and a right input of negligible size."""
        left_columns = {"left": F.col(side), "left_ahead": F.col(f"{side}_ahead")}
        frame = self.frame.withColumns(
            {**left_columns, "right": F.lit(0), "right_ahead": F.lit(0)}
        )
        return GroupSizes(frame, self.groups, getattr(self, side), 0)


def split_groups_by_size(
    left: DataFrame, right: DataFrame, limit: int
) -> tuple[GroupSizes, GroupSizes]:
    """Split the groups in ``left`` into those with at most ``limit`` right rows and the rest."""
    is_left = F.col("is_left")
    window = Window.partitionBy("crowded", "lane").orderBy(GROUP)
    frame = checkpoint(
        left.select(GROUP, F.lit(True).alias("is_left"))
        .union(right.select(GROUP, F.lit(False)))
        .groupBy(GROUP)
        .agg(F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right"))
        .where(F.col("left") > 0)
        .withColumns(
            {
                "crowded": F.col("right") > limit,
                "lane": F.pmod(F.hash(GROUP), _NUM_LANES),
            }
        )
        .withColumns(
            {f"{side}_ahead": F.sum(side).over(window) - F.col(side) for side in _SIDES}
        )
    )
    totals = np.zeros((2, 1 + len(_SIDES), _NUM_LANES), np.int64)
    bucket_counts = frame.groupBy("crowded", "lane").agg(
        F.count("*"), *map(F.sum, _SIDES)
    )
    for oversized, bucket, *counts in bucket_counts.collect():
        totals[int(oversized), :, bucket] = counts

    def build_group_sizes(oversized: bool) -> GroupSizes:
        bucket_totals = totals[int(oversized)]
        offsets = {
            f"{side}_ahead": F.col(f"{side}_ahead")
            + F.get(numeric_array_literal(rows.cumsum() - rows), "lane")
            for side, rows in zip(_SIDES, bucket_totals[1:])
        }
        selected_groups = frame.where(F.col("crowded") == oversized).withColumns(
            offsets
        )
        return GroupSizes(selected_groups, *bucket_totals.sum(axis=1).tolist())

    return build_group_sizes(oversized=False), build_group_sizes(oversized=True)


def colocate(
    left: DataFrame,
    right: DataFrame,
    sizes: GroupSizes,
    task: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    added: Sequence[StructField],
) -> DataFrame:
    """Cogroup both inputs and apply ``task``, which returns left rows with the ``added`` columns.

    Only groups in ``sizes`` are processed, and each group's right rows must fit in a task. Groups
    are range-partitioned evenly by cumulative row offset, so small groups share a task. A large
    group's left rows are salted across the tasks it spans, and its right rows are replicated to
    each. A group with too few left rows to justify replication goes to the task at its midpoint.

    A UDF call holds its entire input and output in memory, so each task is processed in chunks:
    small groups are bundled whole, and large groups are sliced, with all right rows in each slice.
    """
    rows = sizes.left + sizes.right
    task_count = _task_count(left.sparkSession, rows)
    num_partitions = min(task_count, _max_partitions(left.sparkSession))
    rows_per_task = rows // task_count + 1
    slice_rows = settings.SLICE_ROWS.get(left.sparkSession)
    max_copies = F.ceil(_MAX_COPIES_PER_ROW * F.col("left") / (F.col("right") + 1))
    start = F.col("left_ahead") + F.col("right_ahead")
    group_rows = F.col("left") + F.col("right")
    is_unsalted = max_copies == 1
    midpoint = start + F.call_function("div", group_rows, F.lit(2))
    span = F.when(is_unsalted, 1).otherwise(
        F.least(group_rows, max_copies * rows_per_task)
    )
    left_per_task = F.col("left") * F.least(rows_per_task / span, F.lit(1.0))
    left_per_slice = F.greatest(F.col("right") / _MAX_COPIES_PER_ROW, F.lit(slice_rows))
    partition_plan = sizes.frame.select(
        GROUP,
        F.when(is_unsalted, midpoint).otherwise(start).alias("_start"),
        span.alias("_span"),
        F.call_function("div", start, F.lit(slice_rows)).alias("_bundle"),
        F.ceil(left_per_task / left_per_slice).alias("_slices"),
    )

    def get_task_id(offset: Column | int) -> Column:
        return F.call_function(
            "div", F.col("_start") + offset, F.lit(rows_per_task)
        ).cast("int")

    def partition_and_group(
        frame: DataFrame, task_id: Column, slice_id: Column
    ) -> GroupedData:
        return (
            sized_lookup_join(frame, partition_plan, sizes.groups, [GROUP], "inner")
            .select(*frame.columns, task_id, "_bundle", "_slices")
            # Re-alias the columns to avoid ambiguous references when both sides share a source.
            .toDF(*frame.columns, "_task", "_bundle", "_slices")
            .repartitionById(num_partitions, "_task")
            # Slice after the shuffle so that per-slice copies are not sent over the network.
            .select(*frame.columns, "_task", "_bundle", slice_id.alias("_slice"))
            .groupBy(*_PART)
        )

    salt = F.pmod(row_hash(left), F.col("_span"))
    num_slices = F.col("_slices")
    task_ids = F.sequence(get_task_id(0), get_task_id(F.col("_span") - 1))
    salted = partition_and_group(
        left, get_task_id(salt), F.pmod(F.xxhash64(row_hash(left)), num_slices)
    )
    replicated = partition_and_group(
        right, F.explode(task_ids), F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    schema = StructType([*left.schema, *added]).toNullable()
    group_fn = tasks.as_group_function(task, _PART, to_arrow_schema(schema))
    return salted.cogroup(replicated).applyInArrow(group_fn, schema)


def colocate_lookup(
    left: DataFrame,
    lookup: DataFrame,
    sizes: GroupSizes,
    task: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    added: Sequence[StructField],
) -> DataFrame:
    """Apply ``task`` as in ``colocate``, against a checkpointed lookup with few rows per group.

    This triggers a count of the lookup. A small lookup is broadcast to avoid shuffling ``left``.
    """
    if lookup.count() > min(
        _MAX_BROADCAST_ROWS, settings.MAX_BROADCAST_ROWS.get(left.sparkSession)
    ):
        return colocate(left, lookup, sizes, task, added)
    schema = StructType([*left.schema, *added]).toNullable()
    group_fn = tasks.as_group_function(task, (), to_arrow_schema(schema))
    # Arrow rejects a null struct unless its fields are also nullable.
    nullable_columns = (
        F.col(field.name).cast(field.dataType) for field in lookup.schema.toNullable()
    )
    lookup_table = lookup.select(*nullable_columns).toArrow()

    def run_batches(batches):
        for batch in batches:
            yield from group_fn(pa.table(batch), lookup_table).to_batches()

    filtered = sized_lookup_join(
        left, sizes.frame.select(GROUP), sizes.groups, [GROUP], "left_semi"
    )
    return filtered.select(*left.columns).mapInArrow(run_batches, schema)


def _task_count(spark: SparkSession, rows: int) -> int:
    """Choose a task count that bounds task size, with one or two per core if worth the overhead."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(rows / settings.MAX_ROWS_PER_TASK.get(spark)),
        min(2 * cores, rows // (10 * _TASK_OVERHEAD_ROWS)),
        min(cores, rows // _TASK_OVERHEAD_ROWS),
        # With a single partition, Spark would add another shuffle.
        2,
    )


def _max_partitions(spark: SparkSession) -> int:
    """Return the partition cap that avoids tiny shuffle blocks. Extra tasks share partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 8 * spark.sparkContext.defaultParallelism)
