"""Rank rows within groups and pivot ranked rows into columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.values import ColumnOrName

# "id": every row gets a distinct rank, so the ordering should end in a unique column.
# "rank": tied rows share a rank, leaving a gap in the ranks that follow.
Ties = Literal["id", "rank"]

_RANK_FUNCTIONS = {"id": F.row_number, "rank": F.rank}


def slot_column_names(value_col: str, k: int) -> list[str]:
    """Return the column names ``<value_col>_1`` to ``<value_col>_<k>``, in numeric order."""
    return [f"{value_col}_{rank}" for rank in range(1, k + 1)]


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    ties: Ties = "id",
    out: str = "rank",
) -> DataFrame:
    """Rank the rows within each group, starting at 1.

    Each group is sorted in a single task, so use this only for groups of bounded size. For larger
    groups use ``top_k_per_group``, or ``running.with_running_aggregate`` if every row needs a rank.
    """
    if ties not in _RANK_FUNCTIONS:
        raise ValueError(f"ties must be one of {sorted(_RANK_FUNCTIONS)}, not {ties!r}")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(out, _RANK_FUNCTIONS[ties]().over(window))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    ties: Ties = "id",
    out: str = "rank",
) -> DataFrame:
    """Keep the rows ranked ``k`` or better in each group. Tied ranks may yield more than ``k``.

    For ``k`` up to 1000 Spark plans a partial ``WindowGroupLimit``: each input partition keeps its
    local top ``k`` before the shuffle, so a skewed group is never sent to one task in full.
    """
    return rank_within(df, keys, order_by, ties, out).filter(F.col(out) <= k)


def add_rank_label(
    df: DataFrame, value_col: str, rank_col: str = "rank", out: str = "slot"
) -> DataFrame:
    """Add each row's pivot column name, ``<value_col>_<rank>``."""
    return df.withColumn(
        out, F.concat(F.lit(f"{value_col}_"), F.col(rank_col).cast("string"))
    )


def pivot_by_rank(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    k: int,
    rank_col: str = "rank",
    tie_break: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``key``, with ``k`` columns for each of ``values``.

    Columns are created even for ranks that do not occur. If rows share a rank, all values for that
    rank come from the row with the lowest ``tie_break``.
    """
    pivot_exprs = [
        F.min_by(
            value_col, F.when(F.col(rank_col) == rank, F.col(tie_break or rank_col))
        ).alias(name)
        for value_col in values
        for rank, name in enumerate(slot_column_names(value_col, k), start=1)
    ]
    return df.groupBy(key).agg(*pivot_exprs)
