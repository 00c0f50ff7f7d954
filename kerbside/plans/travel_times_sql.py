"""DuckDB SQL equivalents of the exact queries in ``travel_times``."""

from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    HAS_SPEED,
    MPH,
    cell,
    valid_position_sql,
)

_SUMMARY = f"""count(*) AS trip_count, avg({DURATION_SECONDS}) AS mean_seconds,
    list_sort(list({DURATION_SECONDS}))[(count(*) + 1) // 2] AS median_seconds"""

CALENDAR_ROLLUP = f"""
SELECT (3 - bit_count(grouping(fleet, day_of_week, hour_of_day)))::INT AS group_depth,
       fleet, day_of_week, hour_of_day, {_SUMMARY}, {MPH} AS mph
FROM (
    SELECT *, isodow(pickup_datetime)::INT AS day_of_week, hour(pickup_datetime)::INT AS hour_of_day
    FROM trips WHERE {HAS_SPEED})
GROUP BY ROLLUP (fleet, day_of_week, hour_of_day) HAVING count(*) > 0
"""

ORIGIN_DESTINATION_TIMES = f"""
SELECT {cell("pickup_", "from")}, {cell("dropoff_", "to")}, {_SUMMARY},
       list_sort(list({DURATION_SECONDS}))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM trips WHERE {valid_position_sql("pickup_")} AND {valid_position_sql("dropoff_")} AND {DURATION_SECONDS} > 0 GROUP BY ALL
"""
