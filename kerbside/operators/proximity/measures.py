"""Per-point search measures and the aggregations that merge their per-tile results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from kerbside.operators.proximity import tasks


@dataclass(frozen=True)
class Nearest:
    """The ``k`` nearest events within the ``radius`` column, as an array of (miles, *carry).

    Distance ties are broken by ``order_by``, nulls last. With ``keep_ties``, the array also
    includes every event tied with the ``k``-th.
    """

    name: str
    radius: str
    k: int
    order_by: tuple[str, ...]
    carry: tuple[str, ...]
    keep_ties: bool = False
    tolerance: tuple[float, float] = (0.0, 0.0)
    values = ()

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    def field(self, event_schema: StructType) -> StructField:
        fields = [
            StructField("miles", DoubleType()),
            *(event_schema[name] for name in self.carry),
        ]
        return StructField(self.name, ArrayType(StructType(fields)))

    def in_task(self) -> Callable:
        return partial(
            tasks.nearest_lists,
            k=self.k,
            carry=self.carry,
            keep_ties=self.keep_ties,
            tolerance=self.tolerance,
        )

    def remaining_reach(self) -> Column:
        """Return the search radius for other tiles, narrowed to the ``k``-th event if found."""
        return F.coalesce(F.get(self.name, self.k - 1)["miles"], F.col(self.radius))

    def combined(self) -> Column:
        """Return an aggregate expression that merges per-tile results into the top ``k``."""

        def add_sort_key(event: Column) -> Column:
            tiebreakers = [
                key
                for name in self.order_by
                for key in (event[name].isNull(), event[name])
            ]
            return F.struct(event["miles"], *tiebreakers, event.alias("event"))

        events = F.sort_array(
            F.transform(F.flatten(F.collect_list(self.name)), add_sort_key)
        )["event"]
        top_k = F.slice(events, 1, self.k)
        if self.keep_ties:
            return F.filter(
                events, lambda event: event["miles"] <= F.array_max(top_k["miles"])
            )
        return top_k


@dataclass(frozen=True)
class RadiusTotals:
    """The sums of the events' ``values``, all doubles, within the ``radius`` column."""

    name: str
    radius: str
    values: tuple[str, ...]
    order_by = ()

    def field(self, event_schema: StructType) -> StructField:
        return StructField(
            self.name, StructType([event_schema[name] for name in self.values])
        )

    def in_task(self) -> Callable:
        return partial(tasks.total_structs, values=self.values)

    def remaining_reach(self) -> Column:
        return F.col(self.radius)

    def combined(self) -> Column:
        return F.struct(
            *(F.sum(F.col(self.name)[name]).alias(name) for name in self.values)
        )


Measure = Nearest | RadiusTotals
