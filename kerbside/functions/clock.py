"""Date and time arithmetic on local wall-clock timestamps.

Timestamps are used as recorded, with no time zone conversion. For ``timestamp_ntz`` columns these
functions are independent of the session time zone, unlike Spark's ``unix_timestamp`` and
``date_trunc``. A trip that spans a daylight saving transition therefore appears an hour longer or
shorter than it was, matching the taxi meter.
"""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.values import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def as_timestamp_ntz(time: ColumnOrName) -> Column:
    """Cast to a timestamp without time zone. Dates convert to midnight."""
    return as_column(time).cast("timestamp_ntz")


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def epoch_days(time: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(as_date(time))


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(as_date(time), "month")


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the number of seconds since 1970-01-01 00:00:00, rounded down."""
    # Casting an interval truncates towards zero, so measure from year 1 to keep it non-negative.
    elapsed = as_timestamp_ntz(time) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("long") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    elapsed = as_timestamp_ntz(time) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def from_epoch_micros(micros: int) -> Column:
    """Convert microseconds since 1970-01-01 00:00:00 to a ``timestamp_ntz`` literal."""
    return F.expr(_timestamp_sql(micros))


def is_on_days(time: str, days: Set[int]) -> Column:
    """Check whether ``time`` falls on one of ``days``, given as ``epoch_days`` values.

    Uses range predicates so that the filter can be pushed down to the scan.
    """
    starts = sorted(day for day in days if day - 1 not in days)
    ends = sorted(day + 1 for day in days if day + 1 not in days)
    bounds = (
        [_timestamp_sql(day * MICROS_PER_DAY) for day in span]
        for span in zip(starts, ends)
    )
    predicates = (f"`{time}` >= {start} AND `{time}` < {end}" for start, end in bounds)
    return F.expr(" OR ".join(predicates) or "false")


def _timestamp_sql(micros: int) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL {micros} MICROSECONDS"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, truncating each timestamp to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def period_index(ticks: Column, length: int) -> Column:
    """Return ``floor(ticks / length)`` using exact integer arithmetic, for values below 2^62."""
    # ``div`` truncates towards zero, so shift by whole periods to make the dividend non-negative.
    offset_periods = 2**62 // length
    return (
        F.call_function("div", ticks + offset_periods * length, F.lit(length))
        - offset_periods
    )
