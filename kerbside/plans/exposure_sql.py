"""DuckDB SQL equivalents of the ``exposure`` jobs."""

from kerbside.plans.records_sql import (
    CASUALTY_TOTALS,
    candidate_pairs_sql,
    cell,
    dated_accidents_sql,
    located,
    miles,
    seconds,
    valid_position_sql,
)

NEAREST_PRIOR_ACCIDENTS = f"""
WITH pairs AS (
    SELECT trip_id, accident_id, {miles("t.pickup_", "a.")} AS pickup_to_accident,
           {seconds("moment", "pickup_datetime")} AS seconds_before
    FROM trips t JOIN {dated_accidents_sql()} a
      ON moment BETWEEN pickup_datetime - INTERVAL 3 HOUR AND pickup_datetime
    WHERE {located("t.pickup_")} AND {located("a.")}
)
SELECT trip_id, row_number() OVER nearest::INT AS distance_rank, * EXCLUDE (trip_id) FROM pairs
WINDOW nearest AS (PARTITION BY trip_id ORDER BY pickup_to_accident, accident_id)
QUALIFY distance_rank <= 5
"""

NEAREST_TO_EITHER_END = f"""
WITH pairs AS (
    SELECT trip_id, accident_id, {miles("t.pickup_", "a.")} AS from_pickup,
           least(from_pickup, {miles("t.dropoff_", "a.")}) AS miles
    FROM trips t JOIN {dated_accidents_sql()} a ON pickup_datetime::DATE = accident_day
)
SELECT trip_id,
       row_number() OVER (PARTITION BY trip_id ORDER BY miles, accident_id)::INT AS distance_rank,
       accident_id, miles, if(from_pickup = miles, 'pickup', 'dropoff') AS nearer_end
FROM pairs WHERE miles IS NOT NULL QUALIFY distance_rank <= 5
"""

NEAREST_KNOWN_AT_PICKUP = f"""
WITH versions AS (
    SELECT *, received_at AS known_from FROM accidents
    UNION ALL BY NAME SELECT DISTINCT *, updated_at AS known_from FROM accident_updates
),
nearest AS (
    SELECT trip_id, accident_id, update_id, {miles("t.pickup_", "v.")} AS pickup_to_accident,
           number_of_persons_injured
    FROM trips t JOIN {dated_accidents_sql("versions")} v ON pickup_datetime::DATE = accident_day
    WHERE known_from <= pickup_datetime AND withdrawn IS NOT TRUE
      AND {located("t.pickup_")} AND {located("v.")}
      AND NOT EXISTS (
          SELECT 1 FROM accident_updates later
          WHERE later.accident_id = v.accident_id AND later.updated_at <= t.pickup_datetime
            AND (v.update_id IS NULL
                 OR (later.updated_at, later.update_id) > (v.updated_at, v.update_id)))
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY pickup_to_accident, accident_id) = 1
)
SELECT trip_id, nearest.* EXCLUDE (trip_id) FROM trips LEFT JOIN nearest USING (trip_id)
"""

ACCIDENTS_WITHIN_RADIUS = f"""
WITH counts AS (
    SELECT trip_id, count(*) FILTER (miles <= 0.1) AS within_tenth_mile,
           count(*) FILTER (miles <= 0.25) AS within_quarter_mile,
           count(miles) AS within_half_mile, {CASUALTY_TOTALS}
    FROM trips LEFT JOIN (SELECT * FROM {candidate_pairs_sql()} WHERE miles <= 0.5) USING (trip_id)
    WHERE pickup_datetime IS NOT NULL AND {located("pickup_")} GROUP BY trip_id
)
SELECT trip_id, counts.* EXCLUDE (trip_id) FROM trips LEFT JOIN counts USING (trip_id)
"""

ACCIDENTS_ALONG_ROUTE = f"""
WITH t AS (
    SELECT *, {miles("pickup_", "dropoff_")} AS straight_miles FROM trips
    WHERE pickup_datetime IS NOT NULL AND {valid_position_sql("pickup_")} AND {valid_position_sql("dropoff_")}
),
on_route AS (
    SELECT trip_id, a.* FROM t JOIN {dated_accidents_sql()} a ON pickup_datetime::DATE = accident_day
    WHERE {valid_position_sql("a.")}
      AND {miles("t.pickup_", "a.")} + {miles("t.dropoff_", "a.")} <= straight_miles + 0.1
)
SELECT trip_id, straight_miles, count(accident_id) AS accident_count, {CASUALTY_TOTALS}
FROM t LEFT JOIN on_route USING (trip_id) GROUP BY ALL
"""

TIME_SINCE_LAST_ACCIDENT = f"""
WITH latest AS (
    SELECT trip_id, accident_id, {seconds("moment", "pickup_datetime")} AS seconds_since
    FROM (SELECT *, {cell("pickup_")} FROM trips WHERE {valid_position_sql("pickup_")})
    JOIN (SELECT *, {cell("")} FROM {dated_accidents_sql()} WHERE {valid_position_sql("")}) USING (cell_lat, cell_lon)
    WHERE moment <= pickup_datetime
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY moment DESC, accident_id) = 1
)
SELECT trip_id, accident_id, seconds_since FROM trips LEFT JOIN latest USING (trip_id)
"""
