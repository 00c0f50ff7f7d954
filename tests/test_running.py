"""Tests that large ordered inputs get more range partitions rather than larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.operators.running import with_row_number, with_running_aggregate


def max_rows_per_task(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max()


def test_running_sum_bounds_partition_size(spark, configure):
    configure(settings.MAX_ROWS_PER_TASK, 200)
    totals_df = with_running_aggregate(
        spark.range(6_000), [], ["id"], F.sum, "id", "total"
    )
    assert sorted(totals_df.collect()) == [(n, n * (n + 1) // 2) for n in range(6_000)]
    assert max_rows_per_task(totals_df) < 300


def test_row_number_bounds_partition_size(spark, configure):
    configure(settings.MAX_ROWS_PER_TASK, 200)
    numbered_df = with_row_number(spark.range(6_000), ["id"], "number")
    assert sorted(numbered_df.collect()) == [(n, n + 1) for n in range(6_000)]
    assert max_rows_per_task(numbered_df) < 300
