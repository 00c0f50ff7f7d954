"""DuckDB SQL equivalents of the ``sampling`` plans that involve no randomness."""

TRIP_NUMBERS = """
SELECT trip_id, row_number() OVER (ORDER BY pickup_datetime NULLS LAST, trip_id) AS row_id
FROM trips
"""
