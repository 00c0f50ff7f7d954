"""DuckDB SQL reference queries for the ``accidents`` plans."""

from kerbside.plans.records_sql import (
    CASUALTY_TOTALS,
    DURATION_SECONDS,
    HAS_SPEED,
    MPH,
    candidate_pairs_sql,
    cell,
    dated_accidents_sql,
    miles,
    valid_position_sql,
)

MONTHLY_HOTSPOTS = f"""
WITH cells AS (
    SELECT date_trunc('month', accident_day)::DATE AS month_start, {cell("")},
           count(*) AS accident_count, {CASUALTY_TOTALS}
    FROM {dated_accidents_sql()} WHERE {valid_position_sql("")} AND accident_day IS NOT NULL GROUP BY ALL
),
traffic AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, {cell("pickup_")},
           count(*) AS trips
    FROM trips WHERE {valid_position_sql("pickup_")} GROUP BY ALL
)
SELECT month_start, row_number() OVER worst::INT AS hotspot_rank, cell_lat, cell_lon,
       accident_count, killed, injured, coalesce(trips, 0) AS pickups,
       1000 * accident_count / trips AS accidents_per_1000_pickups
FROM cells LEFT JOIN traffic USING (month_start, cell_lat, cell_lon)
WINDOW worst AS (
    PARTITION BY month_start ORDER BY accident_count DESC, injured DESC, cell_lat, cell_lon)
QUALIFY hotspot_rank <= 10
"""

BLACK_SPOTS = f"""
WITH RECURSIVE sites AS (
    SELECT latitude, longitude, min(accident_id) AS site, count(*) AS reports
    FROM accidents WHERE {valid_position_sql("")} GROUP BY ALL
),
near AS (
    SELECT a.site, b.site AS other, b.reports
    FROM sites a JOIN sites b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE {miles("a.", "b.")} <= 0.05
),
cores AS (SELECT site FROM near GROUP BY site HAVING sum(reports) >= 5),
reached(site, origin) AS (
    SELECT site, site FROM cores
    UNION SELECT other, origin FROM reached JOIN cores USING (site) JOIN near USING (site)
),
spots AS (SELECT site, min(origin) AS spot_id FROM reached GROUP BY site)
SELECT accident_id,
       CASE WHEN site IN (FROM cores) THEN 'core' WHEN spot_id IS NULL THEN 'noise'
            ELSE 'border' END AS role,
       spot_id, nullif(count(spot_id) OVER (PARTITION BY spot_id), 0) AS spot_size
FROM accidents JOIN sites USING (latitude, longitude) LEFT JOIN spots USING (site)
"""

INCIDENTS = f"""
WITH RECURSIVE reports AS (SELECT * FROM {dated_accidents_sql()} WHERE {valid_position_sql("")}),
links AS (
    SELECT a.accident_id, b.accident_id AS other FROM reports a JOIN reports b
      ON b.moment BETWEEN a.moment - INTERVAL 10 MINUTE AND a.moment + INTERVAL 10 MINUTE
    WHERE {miles("a.", "b.")} <= 0.05
),
reached(accident_id, origin) AS (
    SELECT accident_id, accident_id FROM accidents
    UNION SELECT other, origin FROM reached JOIN links USING (accident_id)
)
SELECT accident_id, min(origin) AS incident_id, count(*) AS report_count FROM reached GROUP BY ALL
"""

SLOWDOWNS = f"""
WITH a AS (SELECT * FROM {dated_accidents_sql()} WHERE {valid_position_sql("")} AND moment IS NOT NULL),
periods AS (
    SELECT accident_id, pickup_datetime < moment AS is_before, count(*) AS trips, {MPH} AS mph
    FROM a JOIN trips t
      ON pickup_datetime >= moment - INTERVAL 2 HOUR AND pickup_datetime < moment + INTERVAL 2 HOUR
    WHERE {HAS_SPEED} AND {valid_position_sql("t.pickup_")} AND {miles("a.", "t.pickup_")} <= 0.5 GROUP BY ALL
)
SELECT accident_id, coalesce(max(trips) FILTER (is_before), 0) AS trips_before,
       coalesce(max(trips) FILTER (NOT is_before), 0) AS trips_after,
       max(mph) FILTER (is_before) AS mph_before, max(mph) FILTER (NOT is_before) AS mph_after
FROM a LEFT JOIN periods USING (accident_id) GROUP BY ALL
"""

DURATION_BY_ACCIDENT_DISTANCE = f"""
SELECT CASE WHEN miles < 0.1 THEN 'under_0.1' WHEN miles < 0.25 THEN 'under_0.25'
            WHEN miles < 0.5 THEN 'under_0.5' WHEN miles < 1 THEN 'under_1'
            WHEN miles >= 1 THEN 'far' ELSE 'none' END AS distance_band,
       (number_of_persons_killed > 0 OR number_of_persons_injured > 0) IS TRUE AS with_casualties,
       count(*) AS trip_count, avg({DURATION_SECONDS}) AS mean_seconds, {MPH} AS mph
FROM trips LEFT JOIN (SELECT * FROM {candidate_pairs_sql()} WHERE place = 1) USING (trip_id)
WHERE {HAS_SPEED} GROUP BY ALL
"""
