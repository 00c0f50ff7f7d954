"""Small synthetic trip, accident and source file tables. All data quality issues are deliberate."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.sources.tables import TABLE_SCHEMAS

NOON = datetime(2016, 1, 5, 12)
TAXI_STAND_LOCATION = (40.75, -73.98)

# Covers the year boundary, both DST transitions and the days around the training cutoff.
SAMPLE_DATES = [
    datetime(2015, 11, 1),
    datetime(2015, 12, 31),
    datetime(2016, 1, 1),
    datetime(2016, 3, 13),
    datetime(2016, 3, 31),
    datetime(2016, 4, 1),
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (40.75, None),
    (nan, -73.98),
    (inf, -73.98),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-73.98, 40.75),
    (407.5, -73.98),
    (40.75, -739.8),
    (10.0, 179.9999),
    (10.0, -179.9998),
    (89.9999, 20.0),
    (89.9998, -160.0),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2/30/2016",
    "31/12/2015",
    "2016-01-01",
    " 1/1/2016",
    "1/1/16",
    "1/1/2016\n",
]
EDGE_CASE_TIMES = [None, "", "24:00", "7:75", "9.30", "9:5", "noon", "9:30 "]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    '"2,5"',
    "1e999",
    "1d",
    "0x10",
    "1.2.3",
    "1.5",
]
PARSEABLE_NUMBERS = [
    " 2 ",
    '"3"',
    '" 4 "',
    "1e1",
    "+1.",
    ".0",
    "-0",
    "1.0",
    "3000000000",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2016-02-30 10:00:00",
    "2016-1-5 10:00:00",
    "2016-01-05",
    "1/5/16 9:05 PM",
]

YELLOW_HEADER = (
    ",tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,pickup_longitude,pickup_latitude,"
    "dropoff_longitude,dropoff_latitude,remark"
)
GREEN_HEADER = (
    'Remark,Lpep_dropoff_datetime,lpep_pickup_datetime,"PICKUP LATITUDE",Pickup_longitude,'
    "Dropoff_latitude,Dropoff_longitude,Trip Distance"
)
ACCIDENT_HEADER = "DATE,TIME,NOTE,LATITUDE,LONGITUDE,NUMBER OF PERSONS KILLED,NUMBER OF PERSONS INJURED"


def trip(
    trip_id: int,
    at=NOON,
    start=TAXI_STAND_LOCATION,
    end=(40.76, -73.97),
    seconds=600,
    **other,
) -> dict:
    return {
        "trip_id": trip_id,
        "pickup_datetime": at,
        "dropoff_datetime": at and at + timedelta(seconds=seconds),
        "pickup_latitude": start[0],
        "pickup_longitude": start[1],
        "dropoff_latitude": end[0],
        "dropoff_longitude": end[1],
        "trip_distance": 1.5,
        "fleet": "yellow",
        "received_at": (at or NOON) + timedelta(hours=1),
        **other,
    }


def accident(
    accident_id: int, at=NOON, place=TAXI_STAND_LOCATION, killed=0, injured=0, **other
) -> dict:
    return {
        "accident_id": accident_id,
        "accident_date": f"{at.month}/{at.day}/{at.year}",
        "accident_time": f"{at.hour}:{at.minute:02}",
        "latitude": place[0],
        "longitude": place[1],
        "number_of_persons_killed": killed,
        "number_of_persons_injured": injured,
        "received_at": at,
        **other,
    }


def update(update_id: int, record: dict, at=NOON, withdrawn=False) -> dict:
    return {**record, "update_id": update_id, "updated_at": at, "withdrawn": withdrawn}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def append_rows(
    data_dir: Path | str, table_name: str, rows: list[dict], days_old: int = 0
) -> None:
    """Append a Parquet file to a table. ``days_old`` backdates its mtime to simulate a backfill."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), file_path)
    os.utime(file_path, (file_path.stat().st_mtime - 86_400 * days_old,) * 2)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving any that are not provided empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_csv_files(output_dir: Path, files: list[dict], lines: list[dict]) -> str:
    """Write a CSV file with the header and lines of each ``source_files`` row."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file in files:
        data_lines = [
            line["line_text"]
            for line in lines
            if line["file_name"] == file["file_name"]
        ]
        file_lines = (
            [] if file["header_text"] is None else [file["header_text"], *data_lines]
        )
        (output_dir / file["file_name"]).write_text(
            "".join(f"{text}\n" for text in file_lines)
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small, spatially dense dataset with many invalid values, ties and duplicates."""
    return _EdgeCaseDataGenerator(seed).tables()


def make_training_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a year of edge-case data for the same area, but with learnable trip durations."""
    return _TrainingDataGenerator(seed).tables()


class _EdgeCaseDataGenerator(random.Random):
    trip_count = 400
    days = SAMPLE_DATES
    odd_seconds = (0, -60, 0.4, 10_800, 90_000)

    def tables(self) -> dict[str, list[dict]]:
        ids = self.sample(range(-500, 2**40, 2**20), self.trip_count + 1_600)
        trips = [self.trip(ids.pop()) for _ in range(self.trip_count)]
        trips += [{**row, "trip_id": ids.pop()} for row in self.sample(trips, 40)]
        accidents = [self.accident(ids.pop()) for _ in range(300)]
        accidents += [
            {**row, "accident_id": ids.pop()} for row in self.sample(accidents, 20)
        ]
        accidents += [accident(ids.pop(), place=self.place()) for _ in range(2)]
        trips += [trip(ids.pop()), trip(ids.pop(), NOON + timedelta(days=1))]

        updated_ids = [row["accident_id"] for row in accidents[:50]] + [
            ids.pop() for _ in range(10)
        ]
        updates = [
            update(
                ids.pop(),
                self.accident(self.choice(updated_ids)),
                self.hour(),
                self.random() < 0.2,
            )
            for _ in range(200)
        ]
        files = self.files()
        return {
            "trips": trips,
            "accidents": accidents,
            "accident_updates": updates + self.sample(updates, 20),
            "source_files": files,
            "trip_lines": self.lines(files, "trips", self.trip_fields),
            "accident_lines": self.lines(files, "accidents", self.accident_fields),
        }

    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hour(self) -> datetime:
        return self.choice(self.days) + timedelta(
            hours=self.choice([0, 1, 2, 3, 22, 23])
        )

    def moment(self) -> datetime:
        return self.hour() + timedelta(minutes=5 * self.randrange(12))

    def place(self) -> tuple:
        nearby = tuple(
            degrees + self.gauss(0, 0.002) for degrees in TAXI_STAND_LOCATION
        )
        distant = tuple(
            degrees + self.gauss(0, 0.02) for degrees in TAXI_STAND_LOCATION
        )
        return self.mostly(
            self.choice([TAXI_STAND_LOCATION, nearby, nearby, nearby, distant]),
            EDGE_CASE_COORDINATES,
        )

    def trip(self, trip_id: int) -> dict:
        pickup_time = self.moment() + timedelta(
            microseconds=self.choice([0, 0, 1, -1, 61_700_000])
        )
        miles = round(self.expovariate(0.5), 1)
        seconds = self.mostly(200 + 240 * miles + self.gauss(0, 30), self.odd_seconds)
        row = trip(trip_id, pickup_time, self.place(), self.place(), seconds)
        row["received_at"] = self.mostly(
            row["received_at"], [NOON, pickup_time + timedelta(days=20)]
        )
        row["trip_distance"] = self.mostly(
            miles, [None, nan, inf, 0.0, -0.0, -1.5, 20.0, 400.0]
        )
        row["fleet"] = self.choice(["yellow", "green", "Green", None])
        for column in ("pickup_datetime", "dropoff_datetime"):
            row[column] = self.mostly(row[column], [None], 0.03)
        return row

    def accident(self, accident_id: int) -> dict:
        event_time = self.moment()
        killed = self.mostly(0, [None, 1])
        injured = self.mostly(self.randrange(3), [None, -1, 40])
        row = accident(accident_id, event_time, self.place(), killed, injured)
        row["received_at"] = self.mostly(
            event_time, [NOON, event_time + timedelta(days=30)]
        )
        row["accident_date"] = self.mostly(
            row["accident_date"], [f"{event_time:%m/%d/%Y}", *EDGE_CASE_DATES]
        )
        row["accident_time"] = self.mostly(
            row["accident_time"], [f"{event_time:%H:%M}", *EDGE_CASE_TIMES]
        )
        return row

    def files(self) -> list[dict]:
        file_specs = [
            ("yellow.csv", "trips", YELLOW_HEADER),
            ("accidents.csv", "accidents", ACCIDENT_HEADER),
            ("zones.csv", "trips", YELLOW_HEADER.replace("pickup_l", "zone_l")),
            ("green [100%] +ü.csv", "trips", GREEN_HEADER),
            ("doubled.csv", "trips", YELLOW_HEADER + ",lpep_pickup_datetime"),
            ("unfinished.csv.tmp", "trips", YELLOW_HEADER),
            ("shouted.CSV", "trips", YELLOW_HEADER),
            ("empty.csv", "trips", None),
            ("late accidents.csv", "accidents", ACCIDENT_HEADER.title()),
            ("new form.csv", "accidents", "EVENT " + ACCIDENT_HEADER),
        ]
        columns = TABLE_SCHEMAS["source_files"].names
        rows = [
            (*spec, NOON + timedelta(days=days)) for days, spec in enumerate(file_specs)
        ]
        return [dict(zip(columns, row)) for row in rows]

    def lines(self, files: list[dict], feed: str, generate_fields) -> list[dict]:
        feed_files = [
            file for file in files if file["feed"] == feed and file["header_text"]
        ]
        feed_files.append(
            {"file_name": "unlisted.csv", "header_text": feed_files[0]["header_text"]}
        )
        rows = []
        for file in feed_files:
            for _ in range(120):
                line = ",".join(generate_fields(file["header_text"]))
                truncated_line = line[: self.randrange(90)]
                malformed_lines = [
                    "",
                    "  ",
                    "\t",
                    file["header_text"],
                    line + ",,",
                    truncated_line,
                ]
                n_copies = self.mostly(1, [2])
                rows += [
                    (file["file_name"], self.mostly(line, malformed_lines, 0.25))
                ] * n_copies
        columns = TABLE_SCHEMAS["trip_lines"].names
        return [dict(zip(columns, (line_id, *row))) for line_id, row in enumerate(rows)]

    def number(self, value) -> str:
        return self.mostly(
            "" if value is None else str(value), EDGE_CASE_NUMBERS + PARSEABLE_NUMBERS
        )

    def remark(self) -> str:
        long_text = '"' + 'a, ""b"" ' * 3_000 + '"'
        return self.mostly(
            "", ['"wet, ""closed"" 渋滞"', 'a 5" gap', '"open, ', long_text], 0.4
        )

    def trip_fields(self, header: str) -> list[str]:
        pickup, dropoff = (
            self.mostly(str(self.moment()), EDGE_CASE_TIMESTAMPS) for _ in range(2)
        )
        start, end = (
            [self.number(degrees) for degrees in self.place()] for _ in range(2)
        )
        if header == GREEN_HEADER:
            return [self.remark(), dropoff, pickup, *start, *end, self.number(2.5)]
        return [
            "1",
            pickup,
            dropoff,
            self.number(2.5),
            *start[::-1],
            *end[::-1],
            self.remark(),
        ]

    def accident_fields(self, header: str) -> list[str]:
        date, time, *numbers, _ = list(self.accident(0).values())[1:]
        return [
            (date or "").rstrip(),
            time or "",
            self.remark(),
            *map(self.number, numbers),
        ]


class _TrainingDataGenerator(_EdgeCaseDataGenerator):
    trip_count = 6_000
    days = [datetime(2015, 7, 1) + timedelta(days=day) for day in range(0, 366, 6)]
    odd_seconds = (0, -60, 0.4)
