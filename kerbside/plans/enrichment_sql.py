"""DuckDB SQL reference queries for the ``enrichment`` plans."""

from kerbside.plans.records_sql import (
    CASUALTY_TOTALS,
    JOURNEY_COLUMNS_SQL,
    candidate_pairs_sql,
    dated_accidents_sql,
    located,
    slots,
)

NEAREST_ACCIDENTS = f"""
SELECT trip_id, place AS distance_rank, accident_id, miles AS pickup_to_accident,
       number_of_persons_killed, number_of_persons_injured
FROM {candidate_pairs_sql()} WHERE place <= 5
"""

NEIGHBOUR_SLOTS = (
    f"SELECT trip_id, {slots()} FROM {candidate_pairs_sql()} GROUP BY trip_id"
)

ENRICHED_TRIPS = f"""
SELECT trip_id, {JOURNEY_COLUMNS_SQL}, s.* EXCLUDE (trip_id)
FROM trips LEFT JOIN ({NEIGHBOUR_SLOTS}) s USING (trip_id)
"""

NEAREST_ACCIDENTS_WITH_TIES = f"""
SELECT trip_id, accident_id, shared_place AS distance_rank, miles AS pickup_to_accident
FROM {candidate_pairs_sql()} WHERE shared_place <= 5
"""

SHARED_RANK_SLOTS = f"""
WITH s AS (
    SELECT trip_id, {slots()},
           count(number_of_persons_killed::BIGINT + number_of_persons_injured) AS full_slots
    FROM {candidate_pairs_sql()} WHERE place = shared_place AND place <= 5 GROUP BY trip_id
)
SELECT trip_id, s.* EXCLUDE (trip_id, full_slots),
       coalesce(
           full_slots = 5 AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
           AND NOT (isnan(pickup_longitude) OR isnan(pickup_latitude) OR isnan(dropoff_longitude)
                    OR isnan(dropoff_latitude) OR isnan(trip_distance)), false) AS is_complete
FROM trips LEFT JOIN s USING (trip_id)
"""

SAME_DAY_TOTALS = f"""
SELECT trip_id, pickup_datetime::DATE AS pickup_day, count(accident_id) AS accident_count,
       {CASUALTY_TOTALS}
FROM trips LEFT JOIN {dated_accidents_sql()} a ON pickup_datetime::DATE = accident_day AND {located("a.")}
GROUP BY ALL
"""

ACCIDENT_REACH = f"""
SELECT accident_id, count(trip_id) AS trip_count,
       count(*) FILTER (distance_rank = 1) AS nearest_count,
       avg(pickup_to_accident) AS mean_miles, max(pickup_to_accident) AS max_miles
FROM accidents LEFT JOIN ({NEAREST_ACCIDENTS}) USING (accident_id) GROUP BY ALL
"""

DAILY_COVERAGE = f"""
SELECT calendar_day, count(trip) AS trip_count, count(*) FILTER (trip) AS located_trips,
       count(accident) AS accident_count, count(*) FILTER (accident) AS located_accidents,
       located_trips * located_accidents AS candidate_pairs,
       5 * trip_count - located_trips * least(located_accidents, 5) AS empty_slots
FROM (
    SELECT pickup_datetime::DATE, {located("pickup_")}, NULL FROM trips
    UNION ALL SELECT accident_day, NULL, {located("")} FROM {dated_accidents_sql()}
) r(calendar_day, trip, accident)
WHERE calendar_day IS NOT NULL GROUP BY calendar_day
"""
