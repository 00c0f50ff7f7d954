"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from kerbside import settings
from kerbside.functions.clock import as_date
from kerbside.workspace import checkpoint, get_shuffle_partitions

# Only the most frequent keys are salted, which bounds the size of the broadcast hot-key table.
MAX_SALTED_KEYS = 100_000


def row_hash(df: DataFrame) -> Column:
    """Hash a row's atomic columns, giving a salt that is deterministic across task retries.

    If there are none, hash the nested columns, cast to strings because Spark cannot hash maps.
    """
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(
        *(atomic_cols or [F.col(name).cast("string") for name in df.columns])
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a lookup table with few rows per key.

    The lookup is checkpointed and counted. It is broadcast if it is small enough, and otherwise
    joined with ``salted_join``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_df = checkpoint(lookup_df)
    return sized_lookup_join(fact_df, lookup_df, lookup_df.count(), join_keys, how)


def sized_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    lookup_rows: int,
    join_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table known to have at most ``lookup_rows`` rows."""
    if lookup_rows <= settings.MAX_BROADCAST_ROWS.get(fact_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(fact_df, lookup_df, join_keys, how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``fact_df`` in proportion to its row count.

    Only the lookup rows for hot keys are replicated, once per salt value.
    """
    # Struct equality is null-safe, so skew on null keys is salted too.
    key_struct = F.struct(*join_keys)
    max_rows_per_task = settings.MAX_ROWS_PER_TASK.get(fact_df.sparkSession)
    hot_keys = checkpoint(
        fact_df.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / max_rows_per_task).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
        .select(key_struct.alias("_hot_key"), "_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.join(
            F.broadcast(hot_keys), key_struct == F.col("_hot_key"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salted_fact_df = add_salt(fact_df, F.pmod(row_hash(fact_df), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def grid_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that are skewed on both sides, sizing tasks by their output rows.

    Each hot key's output is partitioned into a grid. Left rows are hashed to a grid row and right
    rows to a grid column, so each pair is produced in exactly one cell. Both sides are scanned twice.
    """
    spark = left.sparkSession
    max_rows_per_task = settings.MAX_ROWS_PER_TASK.get(spark)
    key_counts = [df.groupBy(*join_keys).count() for df in (left, right)]
    joined_counts = (
        key_counts[0]
        .toDF(*join_keys, "_left")
        .join(key_counts[1].toDF(*join_keys, "_right"), list(join_keys))
    )

    def count_buckets(count_col: str, other_count_col: str) -> Column:
        rows_per_bucket = F.greatest(
            F.lit(max_rows_per_task**0.5), max_rows_per_task / F.col(other_count_col)
        )
        return F.ceil(F.col(count_col) / rows_per_bucket)

    grid_dims = {
        "_rows": count_buckets("_left", "_right"),
        "_columns": count_buckets("_right", "_left"),
    }
    grids = checkpoint(
        joined_counts.withColumns(grid_dims)
        .filter("_rows * _columns > 1")
        .select(*join_keys, *grid_dims)
    )
    if not (hot_key_count := grids.count()):
        return lookup_join(left, right, join_keys, "inner")

    def partition_by_cell(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        grid_df = sized_lookup_join(df, grids, hot_key_count, join_keys, "left").fillna(
            1, list(grid_dims)
        )
        return (
            grid_df.withColumn(
                salt_col, F.pmod(row_hash(df), F.col(salt_col))
            ).withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            # Set the partition count explicitly, or AQE would coalesce these small input partitions.
            .repartition(get_shuffle_partitions(spark), *join_keys, *grid_dims)
        )

    joined_df = partition_by_cell(left, "_rows", "_columns").join(
        partition_by_cell(right, "_columns", "_rows"), [*join_keys, *grid_dims]
    )
    return joined_df.drop(*grid_dims)


def same_day_join(
    left: DataFrame,
    right: DataFrame,
    left_time_col: str,
    right_time_col: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Join each left row to ``agg_exprs`` computed over the right rows of the same calendar day.

    The right side is aggregated first to avoid a many-to-many join. A left row with a null time,
    or with no right rows that day, is kept once with null aggregates.
    """
    daily_df = right.groupBy(as_date(right_time_col).alias("_day")).agg(*agg_exprs)
    return lookup_join(
        left.withColumn("_day", as_date(left_time_col)), daily_df, ["_day"]
    ).drop("_day")


def attach_features(
    base_df: DataFrame, features_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join ``features_df`` onto ``base_df``. Both must be unique on ``join_key``."""
    return base_df.join(features_df, join_key, "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by position, using the column names of the first."""
    return reduce(DataFrame.union, dfs)
