"""Explicit schemas for the raw files and loaded tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_JOURNEY_FIELDS = _fields(
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    trip_distance=DoubleType(),
)
_LOCATION_AND_CASUALTY_FIELDS = _fields(
    latitude=DoubleType(),
    longitude=DoubleType(),
    number_of_persons_injured=IntegerType(),
    number_of_persons_killed=IntegerType(),
)
_REPORT_FIELDS = (
    _fields(accident_date=StringType(), accident_time=StringType())
    + _LOCATION_AND_CASUALTY_FIELDS
)

# Required columns of the raw CSV files, by normalised header name.
TRIP_FILE_SCHEMA = StructType(_JOURNEY_FIELDS)
ACCIDENT_FILE_SCHEMA = StructType(
    _fields(date=DateType(), time=StringType()) + _LOCATION_AND_CASUALTY_FIELDS
)

TRIPS_SCHEMA = StructType(
    _fields(trip_id=LongType())
    + _JOURNEY_FIELDS
    + _fields(fleet=StringType(), received_at=TimestampNTZType())
)
ACCIDENTS_SCHEMA = StructType(
    _fields(accident_id=LongType())
    + _REPORT_FIELDS
    + _fields(received_at=TimestampNTZType())
)
ACCIDENT_UPDATES_SCHEMA = StructType(
    _fields(
        update_id=LongType(),
        accident_id=LongType(),
        updated_at=TimestampNTZType(),
        withdrawn=BooleanType(),
    )
    + _REPORT_FIELDS
)
SOURCE_FILES_SCHEMA = StructType(
    _fields(
        file_name=StringType(),
        feed=StringType(),
        header_text=StringType(),
        arrived_at=TimestampNTZType(),
    )
)
LINES_SCHEMA = StructType(
    _fields(line_id=LongType(), file_name=StringType(), line_text=StringType())
)

JOURNEY_COLUMNS = tuple(field.name for field in _JOURNEY_FIELDS)
REPORT_COLUMNS = tuple(field.name for field in _REPORT_FIELDS)
