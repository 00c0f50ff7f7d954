"""DuckDB SQL reference queries for the ``baselines`` plans."""

from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    IS_COMPLETE,
    IS_HISTORY,
    miles,
    valid_position_sql,
)

RULE_PREDICTIONS = f"""
WITH t AS (
    SELECT *, {DURATION_SECONDS} AS label, hour(pickup_datetime) AS pickup_hour
    FROM trips WHERE {IS_COMPLETE}
),
rates AS (
    SELECT pickup_hour, sum(label) / sum(trip_distance) AS rate
    FROM t WHERE {IS_HISTORY} AND trip_distance > 0 GROUP BY ALL
)
SELECT trip_id, label, mean, coalesce(trip_distance * rate, mean) AS pace
FROM (SELECT *, (SELECT avg(label) FROM t WHERE {IS_HISTORY}) AS mean FROM t)
LEFT JOIN rates USING (pickup_hour) WHERE NOT {IS_HISTORY}
"""

RULE_ERRORS = " UNION ALL ".join(
    f"""SELECT '{baseline}' AS predictor, count(*) AS test_rows,
        sqrt(avg(pow({baseline} - label, 2))) AS rmse, avg(abs({baseline} - label)) AS mae,
        avg({baseline} - label) AS bias FROM ({RULE_PREDICTIONS})"""
    for baseline in ("mean", "pace")
)

SIMILAR_TRIP_DURATIONS = f"""
WITH used AS (
    SELECT *, {DURATION_SECONDS} AS label, {IS_HISTORY} AS is_history FROM trips
    WHERE {DURATION_SECONDS} IS NOT NULL AND {valid_position_sql("pickup_")} AND {valid_position_sql("dropoff_")}
),
taken AS (
    SELECT t.trip_id, h.trip_id AS other, h.label AS other_label,
           {miles("t.pickup_", "h.pickup_")} + {miles("t.dropoff_", "h.dropoff_")} AS gap,
           row_number() OVER (PARTITION BY t.trip_id ORDER BY gap, h.trip_id) AS place
    FROM used t JOIN used h ON hour(t.pickup_datetime) = hour(h.pickup_datetime)
    WHERE h.is_history AND NOT t.is_history QUALIFY place <= 5
)
SELECT trip_id, label, count(other)::INT AS neighbour_count,
       max(other) FILTER (place = 1) AS nearest_trip_id, avg(other_label) AS prediction,
       avg(gap) AS mean_gap
FROM used LEFT JOIN taken USING (trip_id) WHERE NOT is_history GROUP BY ALL
"""
