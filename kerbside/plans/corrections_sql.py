"""DuckDB SQL reference queries for the ``corrections`` plans, as full rebuilds instead of merges."""

from kerbside.plans.records_sql import candidate_pairs_sql

CURRENT_ACCIDENTS = """
SELECT accident_id, accident_date, accident_time, latitude, longitude, number_of_persons_injured,
       number_of_persons_killed, update_id AS last_update_id
FROM (FROM accidents UNION ALL BY NAME FROM accident_updates)
QUALIFY withdrawn IS NOT TRUE AND row_number() OVER (
    PARTITION BY accident_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""

REFRESHED_NEIGHBOURS = f"""
SELECT trip_id, place AS distance_rank, fresh.accident_id, fresh.miles AS pickup_to_accident,
       fresh.number_of_persons_killed, fresh.number_of_persons_injured,
       stale.accident_id AS previous_accident_id
FROM {candidate_pairs_sql(accidents=f"({CURRENT_ACCIDENTS})")} fresh
LEFT JOIN {candidate_pairs_sql()} stale USING (trip_id, place) WHERE place <= 5
"""
