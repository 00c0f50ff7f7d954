"""The join condition between points and events, and the internal columns it adds to both sides."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import epoch_days, period_index
from kerbside.functions.geo import Position, has_finite_coordinates
from kerbside.functions.values import ColumnOrName, as_column, is_finite

GROUP = "_group"
AT, SINCE, UNTIL = "_at", "_since", "_until"

# Sentinel group keys for rows that cannot match. Such points are returned with empty results.
# Such events are dropped, like those of any other group without points.
NO_GROUP = -(2**63)
_NO_EVENT_GROUP = NO_GROUP + 1

# A (point position, event position) pair between which distance is measured.
Leg = tuple[Position, Position]


def leg_positions(num_legs: int) -> list[Position]:
    """Return the internal coordinate columns for each leg, named the same on both sides."""
    return [
        Position(f"_latitude_{leg}", f"_longitude_{leg}") for leg in range(num_legs)
    ]


@dataclass(frozen=True)
class Match:
    """The join condition and distance metric for points and events.

    A point matches an event if their integer group keys are equal. If ``clock`` is set to
    ``(at, since, until)``, the point's ``at`` must also be between the event's ``since`` and
    ``until``, inclusive. Their distance is the sum of the great-circle miles of all ``legs``.
    Rows with a null group key or time, or with a non-finite coordinate, never match.
    """

    legs: tuple[Leg, ...]
    point_group: Column
    event_group: Column
    clock: tuple[Column, Column, Column] | None = None

    @classmethod
    def anywhere(cls, *legs: Leg) -> Match:
        """Match points to all events by putting every row with finite coordinates in one group."""
        return cls(
            legs,
            *(has_finite_coordinates(position).cast("int") for position in legs[0]),
        )

    @classmethod
    def same_key(
        cls, point_key: ColumnOrName, event_key: ColumnOrName, *legs: Leg
    ) -> Match:
        """Match points to events with the same integer join key."""
        return cls(legs, as_column(point_key), as_column(event_key))

    @classmethod
    def same_day(
        cls, point_time: ColumnOrName, event_time: ColumnOrName, *legs: Leg
    ) -> Match:
        """Match points to events on the same calendar day, regardless of time of day."""
        return cls(legs, epoch_days(point_time), epoch_days(event_time))

    @classmethod
    def during(
        cls, at: Column, since: Column, until: Column, period: int, *legs: Leg
    ) -> Match:
        """Match each point to the events active at its time. Times are given in integer ticks.

        Time is bucketed into groups of ``period`` ticks, and an event is replicated to each bucket
        it overlaps. The period only affects performance; the typical event duration is fastest.
        """
        buckets = F.sequence(period_index(since, period), period_index(until, period))
        event_group = F.explode(F.when(since <= until, buckets))
        bucket_start = F.col(GROUP) * period
        clock = (
            F.pmod(at, F.lit(period)) / period,
            F.greatest(since - bucket_start, F.lit(0)) / period,
            F.least(until - bucket_start, F.lit(period)) / period,
        )
        return cls(legs, period_index(at, period), event_group, clock)

    @property
    def site_columns(self) -> list[str]:
        """The internal event columns. Events sharing these values match every point identically."""
        coordinates = [
            name for position in leg_positions(len(self.legs)) for name in position
        ]
        return [GROUP, *coordinates, *([SINCE, UNTIL] if self.clock else [])]

    def points(self, frame: DataFrame) -> DataFrame:
        """Add the internal group, coordinate and time columns to every point."""
        coordinates = self._places([point for point, _ in self.legs])
        group = F.when(is_finite(*coordinates.values()), self.point_group.cast("long"))
        times = {AT: self.clock[0].cast("double")} if self.clock else {}
        return frame.withColumns(
            {GROUP: F.coalesce(group, F.lit(NO_GROUP)), **coordinates, **times}
        )

    def events(self, frame: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        """Select the internal columns and ``extra_columns`` for events with finite coordinates."""
        coordinates = self._places([event for _, event in self.legs])
        times = [time.cast("double") for time in self.clock[1:]] if self.clock else []
        group = F.coalesce(F.col(GROUP).cast("long"), F.lit(_NO_EVENT_GROUP))
        return (
            frame.filter(is_finite(*coordinates.values()))
            .withColumn(GROUP, self.event_group)
            .withColumns(
                {GROUP: group, **coordinates, **dict(zip((SINCE, UNTIL), times))}
            )
            .select(*self.site_columns, *extra_columns)
        )

    @staticmethod
    def _places(positions: Sequence[Position]) -> dict[str, Column]:
        return {
            internal_name: F.col(source_name).cast("double")
            for leg, position in zip(leg_positions(len(positions)), positions)
            for internal_name, source_name in zip(leg, position)
        }
