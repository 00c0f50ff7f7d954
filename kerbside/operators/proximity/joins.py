"""Nearest-neighbour and radius joins.

Each operator scans its inputs twice, once to size the groups and once to shuffle them, so
checkpoint any input that is expensive to compute. Points should have a unique id: skewed groups
are salted by row hash, which cannot distribute exact duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import EARTH_RADIUS_MILES
from kerbside.functions.values import ColumnOrName, zero_if_null
from kerbside.operators.joins import grid_join
from kerbside.operators.proximity.match import SINCE, UNTIL, Match, leg_positions
from kerbside.operators.proximity.measures import Nearest, RadiusTotals
from kerbside.operators.proximity.search import ProximitySearch
from kerbside.operators.proximity.tasks import JITTER, TaskLayout
from kerbside.operators.ranking import Ties, slot_column_names, top_k_per_group
from kerbside.operators.running import with_running_aggregate
from kerbside.workspace import checkpoint

NEAREST = "nearest"
_RADIUS = "_radius"


def with_nearest(
    points: DataFrame,
    events: DataFrame,
    match: Match,
    order_by: Sequence[str],
    payload: Sequence[str] = (),
    k: int = 5,
    radius: float = math.inf,
    tolerance: tuple[float, float] = (0.0, 0.0),
) -> DataFrame:
    """Add ``nearest``: each point's ``k`` nearest events as an array of structs, nearest first.

    Each struct contains ``miles``, the ``order_by`` columns, which break distance ties (nulls
    last), and the ``payload`` columns. The array is shorter, or empty, if fewer than ``k`` events
    match within ``radius`` miles.

    A ``tolerance`` of (relative error, absolute error in miles) lets the search stop early. The
    distance to the n-th result may then exceed the true n-th nearest by both errors combined.
    """
    carry = _carried_columns(order_by, payload)

    def prune_events(frame: DataFrame) -> DataFrame:
        order = [F.asc_nulls_last(name) for name in order_by]
        top_k = top_k_per_group(frame, match.site_columns, order, k, out="_place").drop(
            "_place"
        )
        return (
            _expire_superseded_events(top_k, match, order)
            if match.clock and k == 1
            else top_k
        )

    measure = Nearest(NEAREST, _RADIUS, k, tuple(order_by), carry, tolerance=tolerance)
    results = ProximitySearch(_build_layout(match), (measure,), prune_events).run(
        match.points(points).withColumn(_RADIUS, F.lit(float(radius))),
        match.events(events, carry),
    )
    return results.select(*points.columns, NEAREST)


def nearest_events(
    points: DataFrame,
    events: DataFrame,
    match: Match,
    order_by: Sequence[str],
    payload: Sequence[str] = (),
    k: int = 5,
    ties: Ties = "id",
) -> DataFrame:
    """Return one row per point-event pair ranked in the top ``k``, with ``rank`` and ``miles``.

    With ``ties="id"``, distance ties are broken by ``order_by``. With ``ties="rank"``, tied events
    share a rank and leave a gap, as in SQL ``RANK``, so a point can have more than ``k`` rows.
    """
    if _keeps_ties(ties):
        return _nearest_with_ties(
            points, events, match, _carried_columns(order_by, payload), k
        )
    results = with_nearest(points, events, match, order_by, payload, k)
    exploded = results.select(
        *points.columns, F.posexplode(NEAREST).alias("_index", "_event")
    )
    return exploded.select(
        *points.columns, (F.col("_index") + 1).alias("rank"), "_event.*"
    )


def enrich_with_nearest(
    points: DataFrame,
    events: DataFrame,
    match: Match,
    order_by: Sequence[str],
    payload: Sequence[str],
    k: int = 5,
    ties: Ties = "id",
    distance: str = "miles",
) -> DataFrame:
    """Add ``<distance>_1..k`` to each point, then ``<column>_1..k`` for each payload column.

    All ``k`` columns are always present, with nulls for missing ranks. With ``ties="rank"``, a
    shared rank takes its first event by ``order_by``, and the skipped ranks are null.
    """
    neighbours = [F.get(NEAREST, index) for index in range(k)]
    if _keeps_ties(ties):
        # The n-th event has rank n unless it ties with the previous event.
        neighbours[1:] = [
            F.when(b["miles"] > a["miles"], b) for a, b in pairwise(neighbours)
        ]
    rank_columns = {
        column_name: neighbour[field]
        for name, field in {distance: "miles", **dict(zip(payload, payload))}.items()
        for column_name, neighbour in zip(slot_column_names(name, k), neighbours)
    }
    results = with_nearest(points, events, match, order_by, payload, k)
    return results.withColumns(rank_columns).drop(NEAREST)


def with_totals_within(
    points: DataFrame,
    events: DataFrame,
    match: Match,
    radii: Mapping[str, float | Column],
    values: Mapping[str, ColumnOrName],
    nearest_id: str | None = None,
) -> DataFrame:
    """For each of ``radii``, add a struct with the sums of ``values`` over the events within it.

    A radius is a finite number of miles or a column of ``points``. Sums are doubles and treat nulls
    as 0; use ``lit(1)`` to count events. If ``nearest_id`` is given, the same pass also adds
    ``nearest``, equivalent to ``with_nearest`` with ``k=1`` and the first radius.
    """
    radius_columns = {
        f"{_RADIUS}_{name}": F.lit(miles).cast("double")
        for name, miles in radii.items()
    }
    measures = [
        RadiusTotals(name, radius, tuple(values))
        for name, radius in zip(radii, radius_columns)
    ]
    id_columns = (nearest_id,) if nearest_id else ()
    if nearest_id:
        radius_columns[_RADIUS] = next(iter(radius_columns.values()))
        measures.append(Nearest(NEAREST, _RADIUS, 1, id_columns, id_columns))

    def aggregate_by_site(frame: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in values]
        return frame.groupBy(*match.site_columns).agg(
            *sums, *(F.min(n).alias(n) for n in id_columns)
        )

    events_with_values = events.withColumns(
        {name: zero_if_null(v).cast("double") for name, v in values.items()}
    )
    max_radius = max(
        (miles for miles in radii.values() if not isinstance(miles, Column)), default=0
    )
    results = ProximitySearch(
        _build_layout(match, max_radius), tuple(measures), aggregate_by_site
    ).run(
        match.points(points).withColumns(radius_columns),
        match.events(events_with_values, [*values, *id_columns]),
    )
    return results.select(*points.columns, *(measure.name for measure in measures))


def _nearest_with_ties(
    points: DataFrame, events: DataFrame, match: Match, carry: Sequence[str], k: int
) -> DataFrame:
    """Group events at the same position into sites, rank the sites, then join the events back.

    This keeps large sets of tied events as rows instead of collecting them into an array.
    """
    prepared_events = match.events(events, carry)
    site_keys = match.site_columns
    sites = prepared_events.groupBy(*site_keys).agg(F.count("*").alias("_events"))
    sites = sites.withColumn("_site", F.struct(*site_keys))
    measure = Nearest(NEAREST, _RADIUS, k, (), ("_events", "_site"), keep_ties=True)
    results = ProximitySearch(
        _build_layout(match), (measure,), condense=lambda frame: frame
    ).run(match.points(points).withColumn(_RADIUS, F.lit(math.inf)), sites)

    def count_closer_events(acc: Column, site: Column) -> Column:
        return acc + F.when(site["miles"] < F.col("miles"), site["_events"]).otherwise(
            0
        )

    ranked = (
        results.select(*points.columns, NEAREST, F.inline(NEAREST))
        .withColumn(
            "rank", F.aggregate(NEAREST, F.lit(1).cast("long"), count_closer_events)
        )
        .filter(F.col("rank") <= k)
        .select(*points.columns, F.col("rank").cast("int"), "miles", "_site.*")
    )
    joined = grid_join(checkpoint(ranked), prepared_events, site_keys)
    return joined.select(*points.columns, "rank", "miles", *carry)


def _expire_superseded_events(
    events: DataFrame, match: Match, order: Sequence[Column]
) -> DataFrame:
    """Expire each event when a higher-ranked one with the same position and end time starts.

    When such events accumulate at a position, only one of them is then active at a time.
    """
    partition_keys = [name for name in match.site_columns if name != SINCE]
    return (
        with_running_aggregate(
            events, partition_keys, order, F.min, SINCE, "_outranked", inclusive=False
        )
        .filter(F.isnull("_outranked") | (F.col("_outranked") > F.col(SINCE)))
        .withColumn(UNTIL, F.least(UNTIL, "_outranked"))
        .drop("_outranked")
    )


def _carried_columns(
    order_by: Sequence[str], payload: Sequence[str]
) -> tuple[str, ...]:
    return tuple(dict.fromkeys([*order_by, *payload]))


def _build_layout(match: Match, radius: float = 0.0) -> TaskLayout:
    """Build the task layout, scaling one time period to the search diameter.

    Without a radius, the time weight is only large enough to separate events at the same position.
    """
    time_weight = (
        max(2 * radius / EARTH_RADIUS_MILES, 10 * JITTER) if match.clock else None
    )
    return TaskLayout(tuple(map(tuple, leg_positions(len(match.legs)))), time_weight)


def _keeps_ties(ties: Ties) -> bool:
    if ties not in ("id", "rank"):
        raise ValueError(f"ties must be 'id' or 'rank', not {ties!r}")
    return ties == "rank"
