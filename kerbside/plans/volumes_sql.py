"""DuckDB SQL equivalents of the queries in ``volumes``."""

from kerbside.plans.records_sql import dated_accidents_sql, seconds

_FEEDS_UNION = f"""(
    SELECT 'trips', trip_id, pickup_datetime::DATE, pickup_datetime, received_at FROM trips
    UNION ALL SELECT 'accidents', accident_id, accident_day, moment, received_at FROM {dated_accidents_sql()}
) feeds(dataset, id, event_day, event_time, received_at)"""

DAILY_VOLUMES = f"""
SELECT dataset, event_day::TIMESTAMP AS window_start, count(DISTINCT id) AS count_distinct
FROM {_FEEDS_UNION} WHERE event_day IS NOT NULL GROUP BY ALL
"""

VOLUME_ANOMALIES = f"""
WITH volumes AS ({DAILY_VOLUMES}),
calendar AS (
    SELECT dataset,
           unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 DAY))
               AS window_start
    FROM volumes GROUP BY dataset
),
compared AS (
    SELECT dataset, window_start::DATE AS calendar_day, coalesce(count_distinct, 0) AS volume,
           (lag(volume, 7) OVER days + lag(volume, 14) OVER days + lag(volume, 21) OVER days
            + lag(volume, 28) OVER days) / 4 AS baseline
    FROM calendar LEFT JOIN volumes USING (dataset, window_start)
    WINDOW days AS (PARTITION BY dataset ORDER BY window_start)
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN volume < baseline / 2 THEN 'low'
               WHEN volume > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
"""

ARRIVAL_LATENESS = f"""
WITH arrivals AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY dataset ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
    FROM {_FEEDS_UNION} WHERE event_time IS NOT NULL
)
SELECT dataset, received_at::DATE AS received_day, count(*) AS row_count,
       count(*) FILTER (lateness > 3600) AS over_hour,
       count(*) FILTER (lateness > 86400) AS over_day, max(lateness) AS max_lateness
FROM (SELECT *, greatest({seconds("event_time", "newest")}, 0) AS lateness FROM arrivals)
GROUP BY ALL
"""
