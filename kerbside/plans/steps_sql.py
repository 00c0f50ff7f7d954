"""DuckDB SQL equivalents of the ``steps`` plans that involve no randomness."""

from kerbside.plans.baselines_sql import RULE_PREDICTIONS
from kerbside.plans.enrichment_sql import (
    ENRICHED_TRIPS,
    NEAREST_ACCIDENTS,
    NEIGHBOUR_SLOTS,
)
from kerbside.plans.features_sql import FEATURE_NAMES, FEATURE_VALUES
from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    JOURNEY_COLUMNS_SQL,
    calendar_features_sql,
    candidate_pairs_sql,
    dated_accidents_sql,
    located,
    miles,
    slots,
)

_NUMERIC_COLUMNS = "COLUMNS('itude$|distance$|_[1-5]$')"
_SEVERITY_ORDER = "number_of_persons_killed DESC, number_of_persons_injured DESC"

TRIP_TABLE_SUMMARY = """
SELECT row_number() OVER ()::INT AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM trips) AS row_count
FROM (DESCRIBE trips)
"""

DAILY_DROPOFFS = """
SELECT dropoff_datetime::DATE::TIMESTAMP AS window_start, count(DISTINCT trip_id) AS count_distinct
FROM trips WHERE dropoff_datetime IS NOT NULL GROUP BY ALL
"""

LATEST_TRIPS = f"SELECT trip_id, {JOURNEY_COLUMNS_SQL} FROM trips ORDER BY received_at DESC, trip_id LIMIT 5"

TYPED_ACCIDENTS = f"""
SELECT accident_id, accident_day AS date, nullif(accident_time, '') AS time, latitude, longitude,
       number_of_persons_injured, number_of_persons_killed
FROM {dated_accidents_sql()}
"""

ACCIDENT_TIMESTAMPS = f"""
SELECT accident_id, accident_date, accident_day::TIMESTAMP AS accident_timestamp FROM {dated_accidents_sql()}
"""

NUMBERED_ACCIDENTS = """
SELECT accident_id, received_at, row_number() OVER (ORDER BY received_at, accident_id) AS row_id
FROM accidents
"""

LOCATED_ACCIDENTS = f"SELECT * FROM accidents WHERE {located('')}"

WORST_ACCIDENTS_PER_DAY = f"""
SELECT accident_day, row_number() OVER worst::INT AS rank, accident_id, number_of_persons_killed,
       number_of_persons_injured
FROM {dated_accidents_sql()} WHERE accident_day IS NOT NULL
WINDOW worst AS (PARTITION BY accident_day ORDER BY {_SEVERITY_ORDER}, accident_id) QUALIFY rank <= 5
"""

ACCIDENT_DAY_TRAFFIC = f"""
SELECT accident_id, accident_day, nullif(count(trip_id), 0) AS trip_count,
       CASE WHEN trip_count > 0 THEN count(*) FILTER ({located("pickup_")}) END AS located_trips
FROM {dated_accidents_sql()} LEFT JOIN trips ON accident_day = pickup_datetime::DATE
GROUP BY accident_id, accident_day
"""

TRIP_DAYS = (
    "SELECT trip_id, pickup_datetime, pickup_datetime::DATE AS pickup_day FROM trips"
)

TRIP_CALENDAR = f"""
SELECT trip_id, pickup_datetime, dropoff_datetime, {calendar_features_sql("pickup_datetime")},
       {calendar_features_sql("dropoff_datetime")}
FROM trips
"""

TRIP_DURATIONS = f"""
SELECT trip_id, pickup_datetime, dropoff_datetime, {DURATION_SECONDS} AS label FROM trips
"""

STRAIGHT_DISTANCES = (
    f"SELECT trip_id, {miles('pickup_', 'dropoff_')} AS straight_miles FROM trips"
)

DROPOFF_NEIGHBOURS = f"""
SELECT trip_id, place AS rank, accident_id, miles FROM {candidate_pairs_sql("dropoff_")} WHERE place <= 5
"""

DROPOFF_SLOTS = f"""
SELECT trip_id, s.* EXCLUDE (trip_id) FROM trips LEFT JOIN (
    SELECT trip_id, {slots("dropoff_to_accident")} FROM {candidate_pairs_sql("dropoff_")} GROUP BY trip_id
) s USING (trip_id)
"""

NEIGHBOURS_BY_SEVERITY = f"""
SELECT trip_id, accident_id, number_of_persons_killed, number_of_persons_injured,
       rank() OVER (PARTITION BY trip_id ORDER BY {_SEVERITY_ORDER})::INT AS severity_rank
FROM ({NEAREST_ACCIDENTS})
"""

NEIGHBOUR_SLOT_NAMES = f"""
SELECT trip_id, accident_id, 'pickup_to_accident_' || distance_rank AS slot
FROM ({NEAREST_ACCIDENTS})
"""

TRIPS_WITH_PIVOTED_NEIGHBOURS = (
    f"SELECT * FROM trips LEFT JOIN ({NEIGHBOUR_SLOTS}) USING (trip_id)"
)

FULLY_ENRICHED_TRIPS = f"""
SELECT * FROM ({ENRICHED_TRIPS}) WHERE {DURATION_SECONDS} IS NOT NULL AND NOT isnan({_NUMERIC_COLUMNS})
"""

FILLED_ENRICHED_TRIPS = f"""
SELECT trip_id, pickup_datetime, dropoff_datetime,
       CASE WHEN NOT isnan({_NUMERIC_COLUMNS}) THEN {_NUMERIC_COLUMNS} ELSE 99999 END
FROM ({ENRICHED_TRIPS})
"""

FEATURE_VECTORS = f"SELECT trip_id, idx, feature_value FROM ({FEATURE_VALUES})"

CATEGORICAL_FEATURES = f"""
SELECT idx, name, count(DISTINCT feature_value) BETWEEN 1 AND 20 AS is_categorical
FROM ({FEATURE_NAMES}) LEFT JOIN ({FEATURE_VALUES}) USING (idx, name) GROUP BY idx, name
"""

PACE_PREDICTIONS = (
    f"SELECT trip_id, pace AS prediction, label FROM ({RULE_PREDICTIONS})"
)

PACE_RMSE = f"SELECT sqrt(avg(pow(pace - label, 2))) AS rmse FROM ({RULE_PREDICTIONS})"
