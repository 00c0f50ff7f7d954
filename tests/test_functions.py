"""Test column expressions on hand-written values. The malformed strings are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock, parsing
from kerbside.functions.geo import (
    Position,
    haversine_miles,
    has_finite_coordinates,
    is_valid,
    grid_cell_columns,
)
from kerbside.workspace import create_local_dataframe

A = Position("a_lat", "a_lon")
B = Position("b_lat", "b_lon")


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input (scalar or row) in ``cases`` to its expected value."""

    def assert_cases(
        expression, schema: str, cases: dict, approx: bool = False
    ) -> None:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        result_df = create_local_dataframe(spark, rows, schema).select(expression)
        results = [value for (value,) in result_df.collect()]
        assert dict(zip(cases, results)) == (pytest.approx(cases) if approx else cases)

    return assert_cases


def test_haversine(check):
    cases = {
        (0, 0, 0, 0): 0,
        (0, 0, 0, 1): 69.097585,
        (0, 179.5, 0, -179.5): 69.097585,
        (0, 0, 0, 180): 12437.565316,
        (12, 0, -12, 180): 12437.565316,
        (40.758, -73.9855, 40.6413, -73.7781): 13.530183,
        (None, 0, 0, 0): None,
    }
    check(
        haversine_miles(A, B),
        ", ".join(f"{name} double" for name in A + B),
        cases,
        approx=True,
    )


def test_finite_and_valid_coordinates(check):
    cases = {
        (90, -180): [True, True],
        (0, 1): [True, True],
        (-0.0, 0): [True, False],
        (407, -74): [True, False],
        (None, 1): [False, False],
        (nan, 1): [False, False],
        (1, -inf): [False, False],
    }
    check(
        F.array(has_finite_coordinates(A), is_valid(A)),
        "a_lat double, a_lon double",
        cases,
    )


def test_grid_cells_round_down(check):
    check(
        F.array(*grid_cell_columns(A)),
        "a_lat double, a_lon double",
        {(40.759, -73.981): [4075, -7399]},
    )


def test_parse_date(check):
    cases = dict.fromkeys(["01/05/2016", "1/5/2016"], date(2016, 1, 5))
    cases |= dict.fromkeys(["02/30/2016", "oops", "1/5/16", "1/5/0000", None])
    cases |= dict.fromkeys([" 1/5/2016", "1/5/2016\n"])
    check(parsing.parse_date("text"), "text string", cases)


def test_parse_date_time_accepts_times_in_dst_gap(check):
    cases = {
        "2:30": datetime(2016, 3, 13, 2, 30),
        "23:59": datetime(2016, 3, 13, 23, 59),
    }
    cases |= dict.fromkeys(["24:00", "7:75", "7:5", "7:05:00", "", None])
    check(parsing.parse_date_time(F.lit("3/13/2016"), "text"), "text string", cases)


def test_parse_timestamp(check):
    cases = {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)}
    cases |= dict.fromkeys(
        ["2015-02-29 10:00:00", "2016-01-05 24:00:00", "2016-01-05T10:00:00"]
    )
    cases |= dict.fromkeys(
        ["2016-01-05 10:00:60", "2016-01-05 10:00", "2016-01-05 10:00:00.5"]
    )
    check(parsing.parse_timestamp("text"), "text string", cases)


def test_parse_decimal(check):
    cases = {"-73.5": -73.5, "+1.": 1.0, ".5e1": 5.0}
    cases |= dict.fromkeys(["NaN", "Infinity", "1e999", "2,5", "1d", "0x1p3", ".", ""])
    check(parsing.parse_decimal("text"), "text string", cases)


def test_parse_count(check):
    cases = {"1": 1, "1.0": 1, "-2147483648": -(2**31), "1.5": None, "2147483648": None}
    check(parsing.parse_count("text"), "text string", cases)


def test_split_and_unquote_fields(check):
    cases = {
        ",a,,": ["", "a", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a 5" gap,b': ['a 5" gap', "b"],
        'a,"open, to the end': ["a", "open, to the end"],
        '"' + 'x"",' * 20_000 + '",z': ['x",' * 20_000, "z"],
    }
    check(
        F.transform(parsing.split_fields("line"), parsing.unquote), "line string", cases
    )


def test_seconds_between_uses_wall_clock_time(check):
    cases = {
        (datetime(2016, 3, 13, 1, 50), datetime(2016, 3, 13, 3, 10)): 4_800,
        (datetime(2016, 1, 1, 0, 1), datetime(2016, 1, 1)): -60,
        (
            datetime(2016, 1, 1, 0, 0, 0, 900_000),
            datetime(2016, 1, 1, 0, 0, 1, 100_000),
        ): 1,
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(1970, 1, 1)): 1,
        (None, datetime(2016, 1, 1)): None,
    }
    check(clock.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_iso_weekday_runs_from_monday_to_sunday(check):
    check(
        clock.iso_weekday("day"), "day date", {date(2024, 1, 1): 1, date(2024, 1, 7): 7}
    )


def test_period_index_rounds_down(check):
    cases = {-61: -2, -60: -1, -1: -1, 0: 0, 59: 0, 60 * 2**56 - 1: 2**56 - 1}
    check(clock.period_index(F.col("ticks"), 60), "ticks long", cases)
