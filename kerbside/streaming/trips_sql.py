"""DuckDB batch queries that reproduce the final results of the ``trips`` streaming jobs."""

from kerbside.plans.enrichment_sql import NEAREST_ACCIDENTS
from kerbside.plans.records_sql import (
    CASUALTY_TOTALS,
    dated_accidents_sql,
    miles,
    valid_position_sql,
)

NEIGHBOUR_SUMMARIES = f"""
SELECT trip_id, count(accident_id)::INT AS neighbour_count,
       max(accident_id) FILTER (distance_rank = 1) AS nearest_accident_id,
       min(pickup_to_accident) AS nearest_miles, max(pickup_to_accident) AS farthest_miles,
       {CASUALTY_TOTALS}
FROM trips LEFT JOIN ({NEAREST_ACCIDENTS}) USING (trip_id) GROUP BY trip_id
"""

ACCIDENT_ALERTS = f"""
WITH t AS (SELECT * FROM trips WHERE pickup_datetime IS NOT NULL AND {valid_position_sql("pickup_")}),
alerts AS (
    SELECT trip_id, accident_id, {miles("t.pickup_", "a.")} AS miles
    FROM t JOIN {dated_accidents_sql()} a ON pickup_datetime BETWEEN moment AND moment + INTERVAL 2 HOUR
    WHERE {valid_position_sql("a.")} AND miles <= 0.5
)
SELECT trip_id, count(accident_id) AS alert_count,
       first(accident_id ORDER BY miles, accident_id) AS nearest_accident_id,
       min(miles) AS nearest_miles
FROM t LEFT JOIN alerts USING (trip_id) GROUP BY trip_id
"""
