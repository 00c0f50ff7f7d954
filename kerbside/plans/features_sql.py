"""DuckDB SQL equivalents of the ``features`` jobs."""

from kerbside.plans.enrichment_sql import ENRICHED_TRIPS
from kerbside.plans.features import feature_columns
from kerbside.plans.records_sql import (
    DURATION_SECONDS,
    IS_COMPLETE,
    IS_HISTORY,
    JOURNEY_COLUMNS_SQL,
    calendar_features_sql,
)

FEATURE_TABLE = f"""
SELECT trip_id, {JOURNEY_COLUMNS_SQL}, coalesce(COLUMNS('_[1-5]$'), 99999),
       {calendar_features_sql("pickup_datetime")}, {calendar_features_sql("dropoff_datetime")}, {DURATION_SECONDS} AS label
FROM ({ENRICHED_TRIPS}) WHERE {IS_COMPLETE}
"""

FEATURE_NAMES = (
    f"SELECT unnest(range(26))::INT AS idx, unnest({feature_columns()}) AS name"
)

FEATURE_VALUES = f"""
{FEATURE_NAMES}, unnest([{", ".join(feature_columns())}])::DOUBLE AS feature_value,
trip_id, pickup_datetime, label FROM ({FEATURE_TABLE})
"""

CATEGORY_INDEXES = f"""
SELECT idx,
       row_number() OVER (PARTITION BY idx ORDER BY feature_value <> 0, feature_value)::INT - 1
           AS category_index,
       name, feature_value, count(*) AS trip_count
FROM ({FEATURE_VALUES}) GROUP BY idx, name, feature_value
QUALIFY count(*) OVER (PARTITION BY idx) <= 20
"""

FEATURE_STATISTICS = f"""
SELECT name, count(known) AS value_count, count(feature_value) - count(known) AS filler_count,
       avg(known) AS mean_value, stddev_samp(known) AS stddev_value,
       min(known) AS min_value, max(known) AS max_value,
       nullif(corr(known, label), 'NaN'::DOUBLE) AS label_correlation
FROM ({FEATURE_NAMES})
LEFT JOIN (SELECT *, nullif(feature_value, 99999) AS known FROM ({FEATURE_VALUES})) USING (name)
GROUP BY name
"""

MONTHLY_DRIFT = f"""
WITH v AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, {IS_HISTORY} AS trains, *
    FROM (
        SELECT pickup_datetime, name, feature_value FROM ({FEATURE_VALUES})
        UNION ALL SELECT pickup_datetime, 'label', label FROM ({FEATURE_TABLE}))
    WHERE name NOT LIKE '%month_of_year'
),
ranked AS (
    SELECT name, feature_value, count(*) OVER (PARTITION BY name ORDER BY feature_value) AS up_to,
           count(*) OVER (PARTITION BY name) AS total
    FROM v WHERE trains
),
edges AS (
    SELECT name, list(edge) AS edges FROM (
        SELECT name, min(feature_value) AS edge
        FROM (SELECT *, unnest(range(1, 10)) AS tenth FROM ranked)
        WHERE up_to * 10 >= total * tenth GROUP BY name, tenth)
    GROUP BY name
),
binned AS (
    SELECT *, len(list_filter(edges, lambda edge: edge < feature_value)) AS own_bin,
           unnest(range(10)) AS bin
    FROM v LEFT JOIN edges USING (name)
),
months AS (
    SELECT month_start, name, bin, count(*) AS trip_count, avg((own_bin = bin)::INT) AS share
    FROM binned GROUP BY ALL
),
training AS (
    SELECT name, bin, avg((own_bin = bin)::INT) AS share FROM binned WHERE trains GROUP BY ALL
)
SELECT month_start, name, trip_count, sum(abs(months.share - training.share)) / 2 AS drift
FROM months LEFT JOIN training USING (name, bin) GROUP BY ALL
"""
