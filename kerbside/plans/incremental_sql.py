"""DuckDB SQL equivalent of the ``incremental`` job, computed as a full refresh."""

from kerbside.plans.enrichment_sql import ENRICHED_TRIPS

SLOTS_BY_DAY = f"""
SELECT trip_id, pickup_datetime::DATE AS pickup_day, COLUMNS('_[1-5]$') FROM ({ENRICHED_TRIPS})
"""
