"""Column name normalisation, type casting, row ids, null handling, sampling and splitting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kerbside.functions import parsing
from kerbside.functions.values import ColumnOrName, deterministic_uniform
from kerbside.operators.running import with_row_number
from kerbside.workspace import checkpoint

# Column name prefixes used by the yellow and green taxi datasets.
FLEET_PREFIXES = ("tpep_", "lpep_")

# Sentinel for missing values in model input.
FILL_VALUE = 99999

_STRICT_PARSERS = {
    DateType(): parsing.parse_date,
    TimestampNTZType(): parsing.parse_timestamp,
    DoubleType(): parsing.parse_decimal,
    IntegerType(): parsing.parse_count,
    StringType(): parsing.parse_text,
}


def _name_replacements(strip: Sequence[str]) -> list[tuple[str, str]]:
    return [*((substring, "") for substring in strip), (" ", "_")]


def normalized_name(name: Column, strip: Sequence[str] = FLEET_PREFIXES) -> Column:
    """Apply the ``normalize_columns`` naming rules to the values of a string column."""
    # The first ``lower`` call in a JVM takes over a second to load Unicode tables; skip it for ASCII.
    ascii_lowered = F.translate(name, ascii_uppercase, ascii_lowercase)
    lowered = F.when(F.octet_length(name) == F.length(name), ascii_lowered).otherwise(
        F.lower(name)
    )
    replacements = _name_replacements(strip)
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, lowered
    )


def normalize_columns(
    frame: DataFrame, strip: Sequence[str] = FLEET_PREFIXES
) -> DataFrame:
    """Lowercase column names, remove all ``strip`` substrings and replace spaces with ``_``."""
    replacements = _name_replacements(strip)
    names = [
        reduce(lambda acc, pair: acc.replace(*pair), replacements, name.lower())
        for name in frame.columns
    ]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"several columns normalise to {duplicates}")
    return frame.toDF(*names)


def conform_schema(
    frame: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns in order, cast to their types.

    Strings are parsed with the strict parsers in ``functions.parsing``. Values that cannot be
    converted become null. A missing column raises ``ValueError``.
    """
    if missing := [name for name in schema.fieldNames() if name not in frame.columns]:
        raise ValueError(f"missing columns: {missing}")
    return frame.select(*keep, *(try_cast_column(frame, field) for field in schema))


def try_cast_column(frame: DataFrame, field: StructField) -> Column:
    """Cast the column named by ``field`` to the field's type, returning null for invalid values."""
    is_string = frame.schema[field.name].dataType == StringType()
    if is_string and field.dataType in _STRICT_PARSERS:
        return _STRICT_PARSERS[field.dataType](field.name).alias(field.name)
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def add_row_id(
    frame: DataFrame, name: str, order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Add a unique 64-bit id. Duplicate rows get different ids.

    The ids are checkpointed, so they are stable when a plan is recomputed. With ``order_by`` they
    are consecutive from 1 in that order; without it, no shuffle is needed.
    """
    if order_by:
        return with_row_number(frame, order_by, name)
    return checkpoint(frame.withColumn(name, F.monotonically_increasing_id()))


def drop_incomplete(frame: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any ``subset`` column (all columns by default)."""
    return frame.na.drop("any", subset=subset and list(subset))


def fill_missing(
    frame: DataFrame, fill_value: int = FILL_VALUE, subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace nulls and NaN in the numeric columns of ``subset``, or in all numeric columns."""
    return frame.na.fill(fill_value, subset=subset and list(subset))


def is_sampled(key: str, fraction: float, seed: int = 1) -> Column:
    """Return true for each ``key`` with probability ``fraction``, regardless of partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    return deterministic_uniform("sample", seed, key) < fraction


def sample_fraction(
    frame: DataFrame, key: str | None, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return a Bernoulli sample. Without a ``key``, use Spark's partition-dependent sampling."""
    if key is None:
        return frame.sample(fraction=float(fraction), seed=seed)
    return frame.filter(is_sampled(key, fraction, seed))


def assign_split(key: str, weights: Mapping[str | int, float], seed: int = 1) -> Column:
    """Assign each ``key`` a label from ``weights``, with probability proportional to its weight.

    The assignment is independent of ``is_sampled``, even with the same seed.
    """
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"weights must not be negative or all zero: {dict(weights)}")
    draw = deterministic_uniform("split", seed, key)
    *bounds, (last, _) = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *(F.when(draw < bound / total, name) for name, bound in bounds), F.lit(last)
    )


def train_test_split(
    frame: DataFrame,
    key: str | None,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test sets, with every row in exactly one set."""
    if key is None:
        train, test = train_test_split(add_row_id(frame, "_row"), "_row", weights, seed)
        return train.drop("_row"), test.drop("_row")
    split = assign_split(key, dict(zip(("train", "test"), weights, strict=True)), seed)
    return frame.filter(split == "train"), frame.filter(split == "test")


def preview(
    frame: DataFrame,
    columns: Sequence[str],
    n: int = 5,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (frame.orderBy(*order_by) if order_by else frame).limit(n).select(*columns)
