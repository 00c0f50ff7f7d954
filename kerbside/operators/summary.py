"""Table-level summaries and data profiling."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from kerbside.functions.clock import as_date, as_timestamp_ntz
from kerbside.functions.values import ColumnOrName
from kerbside.operators.prepare import sample_fraction

log = logging.getLogger(__name__)


def log_table_summary(title: str, df: DataFrame) -> DataFrame:
    """Log the row count and schema, and return ``df``. It should be stored or cheap to count."""
    log.info("%s: %d rows\n%s", title, df.count(), df.schema.treeString())
    return df


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row per column: ``position``, ``column_name``, ``data_type`` and ``row_count``."""
    columns = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.count("*").alias("row_count")).select(
        F.inline(F.array(*columns)), "row_count"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact row, missing (null or NaN) and distinct non-missing counts for each column."""

    def profile_field(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.when(~F.isnan(value), value)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.count_distinct(value).alias("distinct_count"),
        )

    profiles = F.array(*map(profile_field, df.schema))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def approx_row_count(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    key: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Return ``estimated_rows`` for ``df``, optionally after an expensive row-level ``transform``.

    Sampling reads more data than counting, so without a transform the count is exact. Otherwise the
    transform runs on a sample by ``key`` and the count is scaled up. If its full output has n rows,
    at most one per key, the standard error is ``sqrt(n * (1 - fraction) / fraction)``.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    if transform is None:
        return df.agg(F.count("*").alias("estimated_rows"))
    estimate = F.round(F.count("*") / fraction).cast("long")
    return transform(sample_fraction(df, key, fraction, seed)).agg(
        estimate.alias("estimated_rows")
    )


def daily_volume(
    df: DataFrame, time_col: ColumnOrName, key: str, unique: bool = False
) -> DataFrame:
    """Count distinct keys for each day with data, as ``count_distinct`` by ``window_start``.

    ``window_start`` is midnight at the start of the day. If the key is known to be ``unique``, a
    plain count gives the same result without shuffling the keys.
    """
    count_expr = F.count(key) if unique else F.count_distinct(key)
    return (
        df.groupBy(as_date(time_col).alias("day"))
        .agg(count_expr.alias("count_distinct"))
        .filter(F.col("day").isNotNull())
        .select(as_timestamp_ntz("day").alias("window_start"), "count_distinct")
    )
