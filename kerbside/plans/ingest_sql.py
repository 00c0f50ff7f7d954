"""DuckDB SQL equivalents of the ``ingest`` jobs, over the source file and raw line tables."""

from kerbside.plans.records_sql import ACCIDENT_DAY
from kerbside.sources.schemas import ACCIDENT_FILE_SCHEMA, TRIP_FILE_SCHEMA


def _fields(line: str) -> str:
    return rf"""list_transform(
        regexp_extract_all(',' || {line}, ',(( *"([^"]|"")*"?)?[^,]*)', 1),
        lambda field: if(
            ltrim(field, ' ') LIKE '"%',
            replace(regexp_replace(field, '^ *"(([^"]|"")*)"?', '\1'), '""', '"'),
            field))"""


_PARSE_TIMESTAMP = r"""CASE
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND text NOT LIKE '0000%'
    THEN try_strptime(text, '%Y-%m-%d %H:%M:%S') END"""

_PARSE_NUMBER = r"""CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END"""

_HEADER_LAYOUTS = f"""(
    SELECT *, list_filter(needed, lambda name: name NOT IN names) AS missing,
           list_filter(needed, lambda name: len(list_filter(names, lambda n: n = name)) > 1)
               AS doubled
    FROM (
        SELECT *, list_sort(if(feed = 'trips', {TRIP_FILE_SCHEMA.names}, {ACCIDENT_FILE_SCHEMA.names})) AS needed,
               coalesce(list_transform({_fields("header_text")}, lambda name: replace(
                   replace(replace(lower(name), 'tpep_', ''), 'lpep_', ''), ' ', '_')), []) AS names
        FROM source_files))"""


def _parsed_values_sql(feed: str, lines_table: str) -> str:
    """Build SQL that parses each required field in accepted files as both timestamp and number."""
    return f"""(
    SELECT *, {_PARSE_TIMESTAMP} AS time, {_PARSE_NUMBER} AS number FROM (
        SELECT line_id, file_name, column_name,
               trim(fields[list_position(names, column_name)], ' ') AS text
        FROM (
            SELECT line_id, file_name, names, {_fields("line_text")} AS fields,
                   unnest(needed) AS column_name
            FROM {lines_table} JOIN {_HEADER_LAYOUTS} USING (file_name)
            WHERE feed = '{feed}' AND file_name LIKE '%.csv' AND len(missing || doubled) = 0
              AND trim(line_text, ' ') <> '')))"""


def _columns(value_expr: str, *names: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (column_name = '{name}') AS {name}" for name in names
    )


TYPED_TRIP_LINES = f"""
SELECT line_id, file_name, {_columns("time", *TRIP_FILE_SCHEMA.names[:2])},
       {_columns("number", *TRIP_FILE_SCHEMA.names[2:])}
FROM {_parsed_values_sql("trips", "trip_lines")} GROUP BY line_id, file_name
"""

TYPED_ACCIDENT_LINES = f"""
SELECT line_id, file_name, {ACCIDENT_DAY}::TIMESTAMP AS accident_timestamp,
       * EXCLUDE (line_id, file_name, accident_date)
FROM (
    SELECT line_id, file_name, max(text) FILTER (column_name = 'date') AS accident_date,
           max(nullif(text, '')) FILTER (column_name = 'time') AS accident_time,
           {_columns("number", "latitude", "longitude")},
           {_columns("if(number % 1 = 0, try_cast(number AS INT), NULL)", *ACCIDENT_FILE_SCHEMA.names[4:])}
    FROM {_parsed_values_sql("accidents", "accident_lines")} GROUP BY line_id, file_name)
"""

FILE_AUDIT = f"""
WITH lines AS (
    SELECT file_name, is_trips, trim(line_text, ' ') = '' AS is_blank,
           len({_fields("line_text")}) AS fields
    FROM (SELECT *, true AS is_trips FROM trip_lines UNION ALL SELECT *, false FROM accident_lines)
)
SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored'
            WHEN len(missing || doubled) > 0 THEN 'rejected' ELSE 'accepted' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(doubled, ','), '') AS doubled_columns,
       count(*) FILTER (NOT is_blank) AS data_lines, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND fields < len(names)) AS short_lines,
       count(*) FILTER (NOT is_blank AND fields > len(names)) AS long_lines
FROM (SELECT *, feed = 'trips' AS is_trips FROM {_HEADER_LAYOUTS})
LEFT JOIN lines USING (file_name, is_trips) GROUP BY ALL
"""

TRIP_LINE_ERRORS = f"""
SELECT line_id, column_name, file_name,
       CASE WHEN text IS NULL THEN 'absent' WHEN text = '' THEN 'empty' ELSE 'unreadable' END
           AS problem,
       nullif(text, '') AS raw_value
FROM {_parsed_values_sql("trips", "trip_lines")}
WHERE if(column_name LIKE '%datetime', time IS NULL, number IS NULL)
"""
