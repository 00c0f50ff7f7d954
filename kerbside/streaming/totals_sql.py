"""DuckDB batch queries that reproduce the final results of the ``totals`` streaming jobs."""

from kerbside.plans.corrections_sql import CURRENT_ACCIDENTS
from kerbside.plans.records_sql import (
    CASUALTY_TOTALS,
    HAS_SPEED,
    JOURNEY_COLUMNS_SQL,
    MPH,
    cell,
    dated_accidents_sql,
    valid_position_sql,
)

DAILY_TRIPS_AND_JOURNEYS = f"""
SELECT pickup_datetime::DATE::TIMESTAMP AS window_start, count(DISTINCT trip_id) AS count_distinct,
       count(DISTINCT ({JOURNEY_COLUMNS_SQL})) AS journeys
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

CELL_SPEEDS = f"""
SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) - earlier AS window_start,
       {cell("pickup_")}, count(*) AS trip_count, {MPH} AS mph
FROM (SELECT *, unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS earlier FROM trips)
WHERE {HAS_SPEED} AND {valid_position_sql("pickup_")} AND received_at <= dropoff_datetime + INTERVAL 24 HOUR
GROUP BY ALL
"""

DAILY_CASUALTIES = f"""
SELECT accident_day, count(*) AS accident_count, {CASUALTY_TOTALS}
FROM {dated_accidents_sql(f"({CURRENT_ACCIDENTS})")} WHERE accident_day IS NOT NULL GROUP BY ALL
"""
