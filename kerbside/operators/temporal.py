"""Date and time features, and an as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    as_date,
    iso_weekday,
    seconds_between,
    as_timestamp_ntz,
)
from kerbside.functions.parsing import parse_date
from kerbside.functions.values import all_of
from kerbside.operators.running import with_running_aggregate

_CALENDAR_PARTS = {
    "day_of_week": iso_weekday,
    "hour_of_day": F.hour,
    "month_of_year": F.month,
}


def parse_event_date(frame: DataFrame, date_col: str, out: str) -> DataFrame:
    """Parse an ``M/d/yyyy`` string into a timestamp at midnight, or null if parsing fails."""
    return frame.withColumn(out, as_timestamp_ntz(parse_date(date_col)))


def add_day_key(frame: DataFrame, time_col: str, out: str = "day") -> DataFrame:
    """Add the calendar date of ``time_col``."""
    return frame.withColumn(out, as_date(time_col))


def calendar_column_names(time_col: str) -> list[str]:
    return [f"{time_col}_{part}" for part in _CALENDAR_PARTS]


def calendar_features(frame: DataFrame, *times: str) -> DataFrame:
    """Add ``<col>_day_of_week`` (Monday=1), ``_hour_of_day`` and ``_month_of_year`` per column."""
    return frame.withColumns(
        {
            name: extract_part(time_col)
            for time_col in times
            for name, extract_part in zip(
                calendar_column_names(time_col), _CALENDAR_PARTS.values()
            )
        }
    )


def duration_label(
    frame: DataFrame, start: str, end: str, out: str = "label"
) -> DataFrame:
    """Add ``end`` minus ``start`` in whole seconds. Zeros, negatives and outliers are kept."""
    return frame.withColumn(out, seconds_between(start, end))


def with_latest_event(
    points_df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    point_time: str,
    point_id: str,
    event_time: str,
    event_id: str,
) -> DataFrame:
    """Add the id and time of the latest event at or before each point (as-of join).

    Events are matched on ``join_keys`` with no lookback limit, and ties go to the lowest integer
    id. Both inputs are unioned and range-partitioned, so hot keys do not cause skew.
    """
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    event_sort_key = F.struct(
        F.col(event_time).alias("time"), F.bitwise_not(event_id).alias("flipped_id")
    )
    valid_events_df = events_df.filter(
        all_of(map(F.isnotnull, [*join_keys, event_time]))
    )
    deduped_events_df = (
        valid_events_df.groupBy(*join_keys, event_time)
        .agg(F.min(event_id).alias(event_id))
        .select(
            *join_keys,
            F.col(event_time).alias(point_time),
            event_sort_key.alias("_event"),
        )
    )
    timeline_df = points_df.unionByName(deduped_events_df, allowMissingColumns=True)
    order_by = [point_time, F.isnull("_event"), point_id]
    return (
        with_running_aggregate(
            timeline_df, join_keys, order_by, F.max, "_event", "_latest"
        )
        .filter(F.isnull("_event"))
        .select(
            *points_df.columns,
            F.bitwise_not("_latest.flipped_id").alias(event_id),
            F.col("_latest.time").alias(event_time),
        )
    )
