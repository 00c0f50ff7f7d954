"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable
from functools import reduce

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def numeric_array_literal(values: ArrayLike) -> Column:
    """Build an array literal, possibly nested, of longs or finite doubles.

    The array is sent as a single SQL expression, whereas ``lit`` makes one JVM call per value.
    """

    def to_sql(array: np.ndarray) -> str:
        suffix = "D" if array.dtype.kind == "f" else "L"
        return (
            f"array({', '.join(map(to_sql, array))})"
            if array.ndim
            else f"{array}{suffix}"
        )

    return F.expr(to_sql(np.asarray(values)))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Never null; supports Parquet pushdown."""
    max_float = sys.float_info.max
    columns = map(as_column, values)
    return all_of(
        column.isNotNull() & column.between(-max_float, max_float) for column in columns
    )


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Return the aggregate sum of ``value``, or 0 if all values are null."""
    return zero_if_null(F.sum(value))


def array_sum(values: ColumnOrName, max_length: int) -> Column:
    """Sum an array of at most ``max_length`` numbers as a long or double, treating nulls as 0."""
    elements = (zero_if_null(F.get(values, index)) for index in range(max_length))
    return sum(elements, F.lit(0).cast("long"))


def deterministic_uniform(salt: str, seed: int, *keys: ColumnOrName) -> Column:
    """Hash the salt, seed and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable under reordering, repartitioning and recomputation.
    Different salts give independent values, so sampling and splitting can share a seed.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
