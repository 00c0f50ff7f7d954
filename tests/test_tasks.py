"""Tests for how a proximity search task processes its query points. Does not require Spark."""

from __future__ import annotations

import pyarrow as pa

from kerbside.operators.proximity.match import AT, GROUP, SINCE, UNTIL
from kerbside.operators.proximity.tasks import TaskLayout, measure_points, total_structs


def test_only_identical_queries_are_deduplicated():
    base_point = {GROUP: 1, "lat": 0.0, "lon": 0.0, AT: 5.0, "radius": 100.0}
    overrides = [
        {},
        {GROUP: 2},
        {"lat": 9.0},
        {"lon": 9.0},
        {AT: 50.0},
        {"radius": 1.0},
    ]
    points = pa.Table.from_pylist(
        [{**base_point, **overrides[n % 6], "id": n} for n in range(60)]
    )
    event = {GROUP: 1, "lat": 0.0, "lon": 1.0, SINCE: 0.0, UNTIL: 10.0, "injured": 3.0}
    batch_sizes = []

    def sum_injured(batch, radius):
        batch_sizes.append(batch.points.num_rows)
        return total_structs(batch, radius, ["injured"]).field("injured")

    layout = TaskLayout((("lat", "lon"),), 1e-3)
    measures = [("injured", "radius", sum_injured)]
    (result,) = measure_points(
        points, pa.Table.from_pylist([event]), layout, [], measures
    )
    assert batch_sizes == [len(overrides)]
    assert result.sort_by("id")["injured"].to_pylist() == [3, 0, 0, 0, 0, 0] * 10
