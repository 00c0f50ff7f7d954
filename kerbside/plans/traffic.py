"""Point-in-time congestion features, computed from the data available at each trip's pickup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import settings
from kerbside.functions.clock import MICROS_PER_HOUR, epoch_micros, period_index
from kerbside.functions.geo import is_valid, grid_cell_columns
from kerbside.functions.values import zero_if_null, total
from kerbside.operators.joins import sized_lookup_join
from kerbside.operators.running import with_running_aggregates
from kerbside.plans.records import PICKUP, duration_seconds, has_speed, mph
from kerbside.sources.tables import read_trips
from kerbside.workspace import checkpoint

# Ids of the three sweep-line passes that a trip emits events for.
CITY, THIS_HOUR, HOUR_BEFORE = range(3)

_SWEEP_KEYS = ["sweep", "cell_lat", "cell_lon", "hour"]
_METRIC_COLUMNS = ["trips", "miles", "seconds"]

# Sentinel task id for a skewed hour, which has too many events for a single task.
_SKEWED_TASK_ID = -1


def traffic_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active trip count at each trip's pickup and the recent speed from its grid cell.

    Only trips with a positive duration and distance count as traffic. ``recent_trips`` and
    ``recent_mph`` cover those from the same cell that ended in the hour up to the pickup, bounds
    inclusive. Both are null without a valid pickup position, and all three features are null
    without a pickup time.

    A sweep line avoids a self-join: each trip updates running totals and queries them at its
    pickup. The trailing hour combines a forward sweep of the current clock hour with a backward
    sweep of the previous one. Totals are therefore never subtracted from each other, and an
    extreme distance cannot cause precision loss in later hours.

    Each task processes a range of whole hours, so most trips are shuffled as one row and only then
    exploded into events. Events in an hour too large for one task are range-partitioned instead.
    """
    trips = read_trips(spark, data_dir)
    timed_trips = trips.filter(F.isnotnull("pickup_datetime")).select(
        "trip_id",
        *grid_cell_columns(PICKUP),
        epoch_micros("pickup_datetime").alias("pickup"),
        epoch_micros("dropoff_datetime").alias("dropoff"),
        F.col("trip_distance").alias("miles"),
        duration_seconds().alias("seconds"),
        has_speed().alias("is_traffic"),
        is_valid(PICKUP).alias("has_cell"),
    )
    hour_tasks = _assign_hours_to_tasks(timed_trips)
    hour_count, min_task_id, max_task_id = hour_tasks.agg(
        F.count("*"), F.min("task"), F.max("task")
    ).first()
    replicated = _replicate_to_tasks(timed_trips, hour_tasks, hour_count)
    is_skewed = F.col("task") == _SKEWED_TASK_ID
    # Use at least two partitions, because Spark would reshuffle a single one.
    partitioned = replicated.filter(~is_skewed).repartitionById(
        max((max_task_id or 0) + 1, 2), "task"
    )
    running_totals = _run_sweep_line(partitioned, dealt_by="task")
    if min_task_id == _SKEWED_TASK_ID:
        running_totals = running_totals.unionByName(
            _run_sweep_line(replicated.filter(is_skewed))
        )

    def sum_cell_metric(metric: str) -> Column:
        return F.sum(F.when(F.col("sweep") != CITY, F.col(f"all_{metric}")))

    active_trip_count = F.col("under_way_before") + F.col("all_trips")
    queries_by_trip = running_totals.filter("reads").groupBy("trip_id")
    features = queries_by_trip.agg(
        F.sum(F.when(F.col("sweep") == CITY, active_trip_count)).alias("under_way"),
        sum_cell_metric("trips").alias("recent_trips"),
        mph(sum_cell_metric("miles"), sum_cell_metric("seconds")).alias("recent_mph"),
    )
    untimed_trips = trips.filter(F.isnull("pickup_datetime")).select("trip_id")
    return features.unionByName(untimed_trips, allowMissingColumns=True)


def _assign_hours_to_tasks(trips: DataFrame) -> DataFrame:
    """Return each ``hour`` with events, its ``task``, and the active trip count carried into it."""
    spark = trips.sparkSession
    max_rows_per_task = settings.MAX_ROWS_PER_TASK.get(spark)
    events = trips.select(F.inline(F.array(*_build_sweep_events()))).filter("applies")
    hourly_stats = checkpoint(
        events.groupBy("hour").agg(
            F.when(F.count("*") <= max_rows_per_task, F.count("*")).alias("load"),
            F.sum(F.when(F.col("sweep") == CITY, F.col("trips"))).alias("change"),
        )
    )
    (total_load,) = hourly_stats.agg(total("load")).first()
    sum_columns = {"load_before": "load", "under_way_before": "change"}
    cumulative = with_running_aggregates(
        hourly_stats, [], ["hour"], F.sum, sum_columns, inclusive=False
    )

    # Bucket each hour by the midpoint of its rows, so a multi-hour task is at most twice the target.
    target_rows = (
        min(max_rows_per_task // 2, total_load // spark.sparkContext.defaultParallelism)
        or 1
    )
    task_id = F.floor(
        (zero_if_null("load_before") + F.col("load") / 2) / target_rows
    ).cast("int")
    return checkpoint(
        cumulative.select(
            "hour",
            F.coalesce(task_id, F.lit(_SKEWED_TASK_ID)).alias("task"),
            zero_if_null("under_way_before").alias("under_way_before"),
        )
    )


def _replicate_to_tasks(
    trips: DataFrame, hour_tasks: DataFrame, hour_count: int
) -> DataFrame:
    """Replicate each trip to every ``task`` it has events in, flagging the hours that task owns."""
    hour_columns = list(_sweep_event_hours())
    assigned = trips.withColumns(_sweep_event_hours())
    for name in hour_columns:
        lookup = hour_tasks.withColumnsRenamed({"hour": name, "task": f"{name}_task"})
        if name != "pickup_hour":
            lookup = lookup.drop("under_way_before")
        assigned = sized_lookup_join(assigned, lookup, hour_count, [name], "left")
    task_ids = F.array_distinct(F.array(*(f"{name}_task" for name in hour_columns)))
    flags = (
        (F.col(f"{name}_task") == F.col("task")).alias(f"has_{name}")
        for name in hour_columns
    )
    return (
        assigned.withColumn("task", F.explode(task_ids))
        .filter(F.isnotnull("task"))
        .select(*trips.columns, "under_way_before", "task", *flags)
    )


def _run_sweep_line(replicated: DataFrame, dealt_by: str | None = None) -> DataFrame:
    """Explode replicated trips into the events in their task's hours and add running totals."""
    task_events = _build_sweep_events(is_swept=lambda hour: F.col(f"has_{hour}"))
    events = replicated.select(
        "trip_id", "under_way_before", "task", F.inline(F.array(*task_events))
    )
    events = events.filter("applies").drop("applies")
    order_by = ["tick", "reads", "trip_id"]
    sum_columns = {f"all_{name}": name for name in _METRIC_COLUMNS}
    return with_running_aggregates(
        events, _SWEEP_KEYS, order_by, F.sum, sum_columns, dealt_by=dealt_by
    )


def _sweep_event_hours() -> dict[str, Column]:
    """Return the clock hours in which a trip can emit events, keyed by column name."""
    pickup, dropoff = (
        period_index(F.col(name), MICROS_PER_HOUR) for name in ("pickup", "dropoff")
    )
    return {"pickup_hour": pickup, "dropoff_hour": dropoff, "next_hour": dropoff + 1}


def _build_sweep_events(
    is_swept: Callable[[str], Column] = lambda hour: F.lit(True),
) -> list[Column]:
    """Build the events with which a trip updates and queries each sweep's running totals.

    An event applies only if ``is_swept`` is true for its hour's key in ``_sweep_event_hours``.
    """
    hours = _sweep_event_hours()

    def build_event(
        sweep: int, hour: str, event_time: Column, trip_delta: int = 0
    ) -> Column:
        applies = is_swept(hour) & (F.col("is_traffic") if trip_delta else F.lit(True))
        keys = [sweep, 0, 0, hours[hour]]
        metrics = [trip_delta, 0.0, 0]
        if sweep != CITY:
            applies &= F.col("has_cell")
            keys[1:3] = F.col("cell_lat"), F.col("cell_lon")
            metrics[1:] = (F.col("miles"), F.col("seconds")) if trip_delta else (0.0, 0)
        fields = {
            **dict(zip(_SWEEP_KEYS + _METRIC_COLUMNS, keys + metrics)),
            "tick": -event_time if sweep == HOUR_BEFORE else event_time,
            "reads": not trip_delta,
            "applies": applies,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    pickup = F.col("pickup")
    dropoff = F.col("dropoff")
    return [
        build_event(CITY, "pickup_hour", pickup + 1, trip_delta=+1),
        build_event(CITY, "dropoff_hour", dropoff, trip_delta=-1),
        build_event(THIS_HOUR, "dropoff_hour", dropoff, trip_delta=+1),
        build_event(HOUR_BEFORE, "next_hour", dropoff + MICROS_PER_HOUR, trip_delta=+1),
        *(
            build_event(sweep, "pickup_hour", pickup)
            for sweep in (CITY, THIS_HOUR, HOUR_BEFORE)
        ),
    ]
