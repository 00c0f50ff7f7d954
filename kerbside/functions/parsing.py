"""Strict parsers for raw text input. Malformed values become null instead of raising.

Spark's casts are lenient (``'2016-7'`` is a timestamp and ``'1d'`` a double), so every parser
validates the exact format first and leaves only the calendar and range checks to the cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.clock import as_timestamp_ntz
from kerbside.functions.values import ColumnOrName, as_column

# Accepted formats: M/d/yyyy, H:mm, yyyy-MM-dd HH:mm:ss and a decimal number.
_DATE = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_TIME_OF_DAY = r"\A(?:[01]?\d|2[0-3]):[0-5]\d\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"

# Optional spaces and a quoted string ("" escapes a quote). An unclosed quote runs to end of line.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED = r' *+"([^"]*+(?:""[^"]*+)*+)"?+'
_COMMA_AND_FIELD = rf",((?:{_QUOTED})?+[^,]*+)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``M/d/yyyy`` date, with or without zero padding."""
    text = as_column(text)
    year = F.substring_index(text, "/", -1)
    month_and_day = F.substring_index(text, "/", 2)
    iso = F.concat_ws("-", year, F.replace(month_and_day, F.lit("/"), F.lit("-")))
    return F.when(text.rlike(_DATE), iso.try_cast("date"))


def parse_date_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Parse an ``M/d/yyyy`` date and an ``H:mm`` time into a ``timestamp_ntz``."""
    time_text = as_column(time_text)
    hours, minutes = (
        F.substring_index(time_text, ":", side).try_cast("int") for side in (1, -1)
    )
    since_midnight = F.when(
        time_text.rlike(_TIME_OF_DAY), F.make_dt_interval(F.lit(0), hours, minutes)
    )
    return as_timestamp_ntz(parse_date(date_text)) + since_midnight


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid, zero-padded ``yyyy-MM-dd HH:mm:ss`` string into a ``timestamp_ntz``."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent into a finite double."""
    text = as_column(text)
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)


def parse_count(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer. Accepts ``1.0``, which exports write for 1, but not ``1.5``."""
    number = parse_decimal(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_text(text: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Quoted commas are not delimiters.

    Unlike ``from_csv``, this needs no fixed schema and distinguishes missing from empty fields.
    """
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape doubled quotes."""
    field = as_column(field)
    unquoted = F.replace(
        F.regexp_replace(field, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.contains('"'), unquoted).otherwise(field)
