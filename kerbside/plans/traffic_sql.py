"""DuckDB SQL equivalent of the ``traffic`` plan, implemented with self-joins on trips."""

from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    HAS_SPEED,
    located,
    valid_position_sql,
)

TRAFFIC_AT_PICKUP = f"""
WITH placed AS (
    SELECT *, {DURATION_SECONDS} AS seconds, {HAS_SPEED} AS is_traffic,
           CASE WHEN {located("pickup_")} AND {valid_position_sql("pickup_")}
                THEN [floor(pickup_latitude * 100)::INT, floor(pickup_longitude * 100)::INT]
           END AS cell
    FROM trips WHERE pickup_datetime IS NOT NULL
),
traffic AS (FROM placed WHERE is_traffic),
city AS (
    SELECT t.trip_id, count(o.trip_id) AS under_way
    FROM placed t LEFT JOIN traffic o
      ON o.pickup_datetime < t.pickup_datetime AND o.dropoff_datetime > t.pickup_datetime
    GROUP BY ALL
),
recent AS (
    SELECT t.trip_id, count(o.trip_id) AS recent_trips,
           sum(o.trip_distance) / (sum(o.seconds) / 3600) AS recent_mph
    FROM placed t LEFT JOIN traffic o ON o.cell = t.cell
     AND o.dropoff_datetime BETWEEN t.pickup_datetime - INTERVAL 1 HOUR AND t.pickup_datetime
    WHERE t.cell IS NOT NULL GROUP BY ALL
)
SELECT trip_id, under_way, recent_trips, recent_mph
FROM trips LEFT JOIN city USING (trip_id) LEFT JOIN recent USING (trip_id)
"""
