"""DuckDB SQL equivalents of the ``records`` expressions, shared by the other ``*_sql`` modules.

Positions are identified by their column name prefix, such as ``t.pickup_`` or ``a.``.
"""

from __future__ import annotations


def located(prefix: str) -> str:
    return (
        f"coalesce(isfinite({prefix}latitude) AND isfinite({prefix}longitude), false)"
    )


def valid_position_sql(prefix: str) -> str:
    return f"""coalesce(
        {prefix}latitude BETWEEN -90 AND 90 AND {prefix}longitude BETWEEN -180 AND 180
        AND NOT ({prefix}latitude = 0 AND {prefix}longitude = 0), false)"""


def cell(prefix: str, alias: str = "cell") -> str:
    return f"""floor({prefix}latitude * 100)::INT AS {alias}_lat,
        floor({prefix}longitude * 100)::INT AS {alias}_lon"""


def miles(start: str, end: str) -> str:
    return f"""CASE WHEN {located(start)} AND {located(end)} THEN
        2 * 3959 * asin(sqrt(least(1, abs(
            pow(sin(radians({end}latitude - {start}latitude) / 2), 2)
            + cos(radians({start}latitude)) * cos(radians({end}latitude))
            * pow(sin(radians({end}longitude - {start}longitude) / 2), 2))))) END"""


def seconds(start: str, end: str) -> str:
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def slots(distance_column: str = "pickup_to_accident") -> str:
    """Build aggregates that pivot ``miles`` and casualties by rank (``place``) into 15 columns."""
    source_columns = {
        distance_column: "miles",
        "number_of_persons_killed": "number_of_persons_killed",
        "number_of_persons_injured": "number_of_persons_injured",
    }
    return ", ".join(
        f"max({column}) FILTER (place = {rank}) AS {alias}_{rank}"
        for alias, column in source_columns.items()
        for rank in range(1, 6)
    )


def calendar_features_sql(column: str) -> str:
    return f"""isodow({column})::INT AS {column}_day_of_week, hour({column})::INT AS {column}_hour_of_day,
        month({column})::INT AS {column}_month_of_year"""


JOURNEY_COLUMNS_SQL = """pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, trip_distance"""

DURATION_SECONDS = seconds("pickup_datetime", "dropoff_datetime")

IS_COMPLETE = f"""({DURATION_SECONDS} IS NOT NULL AND {located("pickup_")} AND {located("dropoff_")}
    AND coalesce(isfinite(trip_distance), false))"""

HAS_SPEED = (
    f"({DURATION_SECONDS} > 0 AND trip_distance > 0 AND isfinite(trip_distance))"
)

IS_HISTORY = "(pickup_datetime < TIMESTAMP '2016-04-01')"

MPH = f"sum(trip_distance) / (sum({DURATION_SECONDS}) / 3600)"

ACCIDENT_DAY = r"""CASE WHEN regexp_full_match(accident_date, '\d{1,2}/\d{1,2}/\d{4}')
    AND accident_date NOT LIKE '%0000' THEN try_strptime(accident_date, '%m/%d/%Y')::DATE END"""

ACCIDENT_DATETIME = rf"""CASE WHEN regexp_full_match(accident_time, '([01]?\d|2[0-3]):[0-5]\d')
    THEN {ACCIDENT_DAY} + try_strptime(accident_time, '%H:%M')::TIME END"""

CASUALTY_TOTALS = """coalesce(sum(number_of_persons_killed), 0)::BIGINT AS killed,
    coalesce(sum(number_of_persons_injured), 0)::BIGINT AS injured"""


def dated_accidents_sql(accidents: str = "accidents") -> str:
    """Build a subquery adding each accident's date (``accident_day``) and timestamp (``moment``)."""
    return f"""(SELECT *, {ACCIDENT_DAY} AS accident_day, {ACCIDENT_DATETIME} AS moment
        FROM {accidents})"""


def candidate_pairs_sql(prefix: str = "pickup_", accidents: str = "accidents") -> str:
    """Build a subquery joining trips to same-day accidents, with ``miles``, row number and rank."""
    return f"""(
    SELECT trip_id, accident_id, number_of_persons_killed, number_of_persons_injured,
           {miles(f"t.{prefix}", "a.")} AS miles,
           row_number() OVER (PARTITION BY trip_id ORDER BY miles, accident_id)::INT AS place,
           rank() OVER (PARTITION BY trip_id ORDER BY miles)::INT AS shared_place
    FROM trips t JOIN {dated_accidents_sql(accidents)} a ON t.pickup_datetime::DATE = a.accident_day
    WHERE {located(f"t.{prefix}")} AND {located("a.")})"""
