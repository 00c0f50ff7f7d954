"""Row numbers and running aggregates over windows that are too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the
rows, process each partition independently, and join in offsets or prefix aggregates from a table
with one row per partition. The partitioned data is checkpointed because Spark resamples the range
boundaries on every recomputation.

The input is counted first, so that a larger table gets more partitions rather than larger ones.
Checkpoint the input if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.functions.values import ColumnOrName
from kerbside.workspace import checkpoint, create_local_dataframe

_PREFIX_COMBINERS = {
    F.sum: lambda local, prefix: F.coalesce(local + prefix, local, prefix),
    F.max: F.greatest,
    F.min: F.least,
}


def with_row_number(
    frame: DataFrame, order_by: Sequence[ColumnOrName], out: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` should end in a unique column."""
    partitioned_df = checkpoint(
        _in_ranges(frame, _range_partition_count(frame), order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets_df = create_local_dataframe(
        frame.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, _, min_id), start in zip(partition_stats, start_numbers)
        ],
        "_range int, _shift long",
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *frame.columns, (F.col("_serial") + F.col("_shift")).alias(out)
    )


def with_running_aggregate(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregate: Callable[[str], Column],
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running ``aggregate`` (``F.sum``, ``F.max`` or ``F.min``) of ``value``.

    Rows are grouped by ``keys`` with null-safe equality, and ``inclusive`` includes the current
    row. ``order_by`` should end in a unique column, so that ties can be split across partitions.
    """
    return with_running_aggregates(
        frame, keys, order_by, aggregate, {out: value}, inclusive
    )


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregate: Callable[[str], Column],
    values: Mapping[str, str],
    inclusive: bool = True,
    dealt_by: str | None = None,
) -> DataFrame:
    """Apply ``with_running_aggregate`` to several columns in one pass.

    ``values`` maps output names to input columns. If ``frame`` is already partitioned so that no
    group spans partitions, pass the partitioning column as ``dealt_by``. The existing partitions
    are then reused, with no shuffle or prefix aggregates.
    """
    local_window = (
        Window.partitionBy(dealt_by or "_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    if dealt_by:
        return frame.withColumns(
            {out: aggregate(value).over(local_window) for out, value in values.items()}
        )

    num_partitions = _range_partition_count(frame)
    partitioned_df = checkpoint(
        _in_ranges(frame, num_partitions, [*keys, *order_by]).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", *keys)

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one row per partition, since only its first group can start in an earlier partition.
    prefix_df = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*(aggregate(value).alias(out) for out, value in values.items()))
        .select(
            join_key.alias("_stretch"),
            F.count("*").over(prefix_window).alias("_ranges"),
            *(
                aggregate(out).over(prefix_window).alias(f"_earlier_{out}")
                for out in values
            ),
        )
        .filter(F.col("_ranges") > 0)
    )
    combine = _PREFIX_COMBINERS[aggregate]
    # Hash partitioning would put several ranges in one task, with more skew as the table grows.
    repartitioned_df = (
        partitioned_df.repartitionById(num_partitions, "_range")
        if num_partitions
        else partitioned_df
    )
    local_aggs = {
        f"_own_{out}": aggregate(value).over(local_window)
        for out, value in values.items()
    }
    running_aggs = [
        combine(F.col(f"_own_{out}"), F.col(f"_earlier_{out}")).alias(out)
        for out in values
    ]
    return (
        repartitioned_df.withColumns(local_aggs)
        .join(F.broadcast(prefix_df), join_key == F.col("_stretch"), "left")
        .select(*frame.columns, *running_aggs)
    )


def _range_partition_count(frame: DataFrame) -> int | None:
    """Return a partition count that caps rows per task and uses all cores; None if one suffices."""
    spark = frame.sparkSession
    min_partitions = math.ceil(frame.count() / settings.MAX_ROWS_PER_TASK.get(spark))
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def _in_ranges(
    frame: DataFrame, count: int | None, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by ``order``. Without a ``count``, Spark may coalesce small partitions."""
    return (
        frame.repartitionByRange(count, *order)
        if count
        else frame.repartitionByRange(*order)
    )
