"""Exact proximity joins between points and events, without a cross join within each group.

* ``match`` defines the join condition and the distance metric.
* ``joins`` provides the operators: nearest-neighbour joins and totals within a radius.
* ``search`` splits oversized groups into tiles and routes each point to the relevant tiles.
* ``colocation`` shuffles both sides into evenly sized tasks, salting skewed groups.
* ``measures`` defines what is computed and how per-tile results are merged.
* ``tasks``, ``trees`` and ``ellipses`` implement the vectorised search within a task.
"""

from kerbside.operators.proximity.joins import (
    enrich_with_nearest,
    nearest_events,
    with_nearest,
    with_totals_within,
)
from kerbside.operators.proximity.match import Match

__all__ = [
    "Match",
    "enrich_with_nearest",
    "nearest_events",
    "with_nearest",
    "with_totals_within",
]
