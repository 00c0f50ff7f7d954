"""DuckDB SQL equivalents of the ``quality`` plans."""

from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    IS_COMPLETE,
    JOURNEY_COLUMNS_SQL,
    miles,
    valid_position_sql,
)
from kerbside.sources.tables import TABLE_SCHEMAS


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    value_expr = f"nullif({column}, 'NaN'::DOUBLE)" if data_type == "double" else column
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({value_expr}) AS missing_count, count(DISTINCT {value_expr}) AS distinct_count
        FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType.simpleString())
    for table in ("trips", "accidents")
    for field in TABLE_SCHEMAS[table]
)

TRIP_VERDICTS = f"""
SELECT trip_id, {DURATION_SECONDS} AS label,
       CASE WHEN {valid_position_sql("pickup_")} AND {valid_position_sql("dropoff_")} THEN {miles("pickup_", "dropoff_")} END
           AS straight_miles,
       CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
            WHEN straight_miles IS NULL THEN 'bad_position'
            WHEN label < 1 OR label > 10800 THEN 'bad_duration'
            WHEN trip_distance <= 0 OR trip_distance < straight_miles / 2 THEN 'bad_distance'
            WHEN trip_distance * 36 > label THEN 'too_fast'
            ELSE 'ok' END AS verdict
FROM trips
"""

DISTINCT_JOURNEYS = f"""
SELECT trip_id, {JOURNEY_COLUMNS_SQL}, count(*) OVER (PARTITION BY {JOURNEY_COLUMNS_SQL}) AS copies FROM trips
QUALIFY row_number() OVER (PARTITION BY {JOURNEY_COLUMNS_SQL} ORDER BY received_at, trip_id) = 1
"""

TRIMMED_DURATIONS = f"""
WITH RECURSIVE remaining(trip_id, label, mile_band, pass, is_final) AS (
    SELECT trip_id, {DURATION_SECONDS}, floor(least(trip_distance, 20))::INT, 1, false FROM trips
    WHERE {DURATION_SECONDS} IS NOT NULL AND isfinite(trip_distance) AND trip_distance >= 0
    UNION ALL
    SELECT trip_id, label, mile_band, pass + 1, NOT bool_or(is_far) OVER (PARTITION BY mile_band)
    FROM (
        SELECT *, (abs(label - avg(label) OVER band) > 3 * stddev_samp(label) OVER band) IS TRUE
            AS is_far
        FROM remaining WHERE NOT is_final WINDOW band AS (PARTITION BY mile_band))
    QUALIFY NOT is_far
)
SELECT trip_id, label, mile_band,
       CASE WHEN NOT bool_or(is_final) THEN max(pass) END AS removed_in_round,
       avg(CASE WHEN bool_or(is_final) THEN label END) OVER (PARTITION BY mile_band) AS band_mean
FROM remaining GROUP BY trip_id, label, mile_band
"""
