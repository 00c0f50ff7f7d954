"""Streaming jobs for trip enrichment, accident alerts and model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import as_date
from kerbside.functions.geo import is_valid
from kerbside.functions.values import array_sum
from kerbside.operators.proximity import with_totals_within
from kerbside.plans.enrichment import with_nearest_accidents
from kerbside.plans.exposure import match_prior_accidents
from kerbside.plans.incremental import IncrementalJoinStore, store_accident_sites
from kerbside.plans.records import (
    INJURED,
    KILLED,
    NUM_NEIGHBOURS,
    PICKUP,
    PICKUP_COLUMNS,
    ACCIDENT_SITE,
    accident_datetime,
    duration_seconds,
    is_history,
    pickup_day,
)
from kerbside.plans.training import can_score, save_pickup_time_model, score_trips
from kerbside.sources.day_table import DayTable, collect_distinct_days
from kerbside.sources.outputs import ModelRegistry, load_model
from kerbside.sources.tables import stream_table
from kerbside.streaming.batches import await_and_read_results, start_foreach_batch
from kerbside.workspace import new_work_dir

ALERT_MILES, ALERT_HOURS = 0.5, 2


def results_table(spark: SparkSession, job_dir: str) -> DayTable:
    """Return the output table of a job in this module, with one row per trip."""
    return DayTable(spark, f"{job_dir}/results", "pickup_day")


def start_enrichment(
    trips: DataFrame,
    accidents: DayTable,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one row per trip summarizing the five nearest accidents in ``accidents``."""
    results = results_table(trips.sparkSession, job_dir)

    def enrich_batch(batch_name: str, batch_df: DataFrame) -> None:
        same_day_accidents = accidents.read(
            collect_distinct_days(batch_df, "pickup_datetime")
        )
        summaries = with_nearest_accidents(
            batch_df, same_day_accidents, NUM_NEIGHBOURS
        ).select(
            "trip_id",
            pickup_day().alias("pickup_day"),
            F.size("nearest").alias("neighbour_count"),
            F.get("nearest.accident_id", 0).alias("nearest_accident_id"),
            F.array_min("nearest.miles").alias("nearest_miles"),
            F.array_max("nearest.miles").alias("farthest_miles"),
            array_sum(f"nearest.{KILLED}", NUM_NEIGHBOURS).alias("killed"),
            array_sum(f"nearest.{INJURED}", NUM_NEIGHBOURS).alias("injured"),
        )
        results.commit(batch_name, summaries, clustered=True)

    return start_foreach_batch(
        trips.select(*PICKUP_COLUMNS), job_dir, enrich_batch, trigger_interval
    )


def start_alerts(
    trips: DataFrame,
    accidents: DataFrame,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join the trip and accident streams to track recent accidents near each pickup.

    Late-arriving accidents update the rows of matching trips, with no limit on lateness.
    """
    store = IncrementalJoinStore(
        trips.sparkSession, job_dir, _compute_alerts, days_after=1
    )
    pickups = trips.filter(is_valid(PICKUP) & F.isnotnull("pickup_datetime")).select(
        *PICKUP_COLUMNS, pickup_day().alias("pickup_day")
    )
    reports = (
        accidents.withColumn("moment", accident_datetime())
        .filter(is_valid(ACCIDENT_SITE) & F.isnotnull("moment"))
        .select(
            "accident_id",
            *ACCIDENT_SITE,
            "moment",
            as_date("moment").alias("accident_day"),
        )
    )

    def join_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_pickups = batch_df.filter(F.isnotnull("pickup_day")).select(
            *pickups.columns
        )
        new_reports = batch_df.filter(F.isnotnull("accident_day")).select(
            *reports.columns
        )
        store.add(batch_name, new_pickups, new_reports)

    events = pickups.unionByName(reports, allowMissingColumns=True)
    return start_foreach_batch(events, job_dir, join_batch, trigger_interval)


def start_scoring(
    trips: DataFrame,
    accidents: DayTable,
    model_path: str,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each trip with the saved model's prediction, or ``scored=False`` if inputs are missing."""
    model = load_model(model_path)
    results = results_table(trips.sparkSession, job_dir)

    def score_batch(batch_name: str, batch_df: DataFrame) -> None:
        same_day_accidents = accidents.read(
            collect_distinct_days(batch_df, "pickup_datetime")
        )
        scored = score_trips(model, batch_df, same_day_accidents).withColumn(
            "scored", F.lit(True)
        )
        skipped = batch_df.filter(~can_score(model)).select(
            "trip_id",
            "pickup_datetime",
            duration_seconds().alias("label"),
            F.lit(False).alias("scored"),
        )
        all_trips = scored.unionByName(skipped, allowMissingColumns=True)
        results.commit(
            batch_name, all_trips.withColumn("pickup_day", pickup_day()), clustered=True
        )

    return start_foreach_batch(trips, job_dir, score_batch, trigger_interval)


def stream_enrich_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each streamed trip with the count, distances and casualties of its nearest accidents."""
    job_dir = output_dir or new_work_dir(spark, "enriched-stream")
    accidents = store_accident_sites(spark, data_dir, f"{job_dir}/accidents")
    query = start_enrichment(stream_table(spark, data_dir, "trips"), accidents, job_dir)
    schema_ddl = (
        "trip_id long, neighbour_count int, nearest_accident_id long, nearest_miles double,"
        " farthest_miles double, killed long, injured long"
    )
    return await_and_read_results(query, results_table(spark, job_dir), schema_ddl)


def stream_accident_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the accidents within half a mile of each pickup in the preceding two hours."""
    job_dir = output_dir or new_work_dir(spark, "alerts")
    trips, accidents = (
        stream_table(spark, data_dir, name) for name in ("trips", "accidents")
    )
    query = start_alerts(trips, accidents, job_dir)
    schema_ddl = (
        "trip_id long, alert_count long, nearest_accident_id long, nearest_miles double"
    )
    return await_and_read_results(query, results_table(spark, job_dir), schema_ddl)


def stream_score_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model on historical trips, then score later trips as they stream in.

    A restart reuses the active model registered in ``<output_dir>/models``.
    """
    job_dir = output_dir or new_work_dir(spark, "scored-stream")
    registry = ModelRegistry(spark, f"{job_dir}/models")
    if not registry.in_use():
        registry.put_in_use(save_pickup_time_model(spark, data_dir, registry.folder))
    accidents = store_accident_sites(spark, data_dir, f"{job_dir}/accidents")
    trips = stream_table(spark, data_dir, "trips").filter(~is_history())
    query = start_scoring(trips, accidents, registry.in_use().path, job_dir)
    schema_ddl = "trip_id long, scored boolean, label long, prediction double"
    return await_and_read_results(query, results_table(spark, job_dir), schema_ddl)


def _compute_alerts(pickups: DataFrame, reports: DataFrame) -> DataFrame:
    match = match_prior_accidents(ALERT_HOURS)
    radii = {"near": ALERT_MILES}
    metrics = {"alerts": F.lit(1)}
    return with_totals_within(
        pickups, reports, match, radii, metrics, "accident_id"
    ).select(
        "trip_id",
        "pickup_day",
        F.col("near.alerts").cast("long").alias("alert_count"),
        F.get("nearest.accident_id", 0).alias("nearest_accident_id"),
        F.get("nearest.miles", 0).alias("nearest_miles"),
    )
