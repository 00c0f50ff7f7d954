"""Iterative sigma clipping of integer values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.values import numeric_array_literal
from kerbside.operators.quantiles import ROWS, histogram
from kerbside.workspace import checkpoint

_LONG_RANGE = (-(2**63), 2**63 - 1)


def sigma_clip(
    df: DataFrame, band_col: str, num_bands: int, value_col: str, sigmas: int = 3
) -> DataFrame:
    """Add ``clipped_in``, the iteration that clips the row or null, and the band's ``clipped_mean``.

    Each iteration clips rows more than ``sigmas`` sample standard deviations from the mean of their
    band's remaining rows, until none are clipped. ``band_col`` must be in ``[0, num_bands)``.

    The remaining values always form an interval, so iterations run on a histogram and track two
    bounds per band. The input rows are scanned twice and never shuffled.
    """
    histogram_df = checkpoint(histogram(df, [band_col], value_col))
    decimal_value = F.col(value_col).cast("decimal(19,0)")
    moments = (
        F.sum(ROWS),
        F.sum(decimal_value * F.col(ROWS)),
        F.sum(decimal_value * decimal_value * F.col(ROWS)),
    )

    def is_within(bounds_by_band: list[tuple[int, int]]) -> Column:
        band_bounds = F.get(numeric_array_literal(bounds_by_band), band_col)
        return F.col(value_col).between(band_bounds[0], band_bounds[1])

    bounds = [_LONG_RANGE] * num_bands
    means = [None] * num_bands
    clip_exprs = []
    while True:
        remaining = histogram_df.filter(is_within(bounds)).groupBy(band_col)
        new_bounds = list(bounds)
        band_stats = remaining.agg(
            F.min(value_col), F.max(value_col), *moments
        ).collect()
        for band_idx, min_value, max_value, *sums in band_stats:
            row_count, sum_x, sum_sq = map(int, sums)
            low, high = _compute_clip_bounds(row_count, sum_x, sum_sq, sigmas)
            means[band_idx] = sum_x / row_count
            if low > min_value or high < max_value:
                new_bounds[band_idx] = max(low, min_value), min(high, max_value)
        if new_bounds == bounds:
            break
        bounds = new_bounds
        clip_exprs.append(F.when(~is_within(bounds), len(clip_exprs) + 1))

    clipped_in = F.coalesce(*clip_exprs, F.lit(None).cast("int"))
    clipped_mean = F.get(F.lit(means).cast("array<double>"), band_col)
    return df.withColumns({"clipped_in": clipped_in, "clipped_mean": clipped_mean})


def _compute_clip_bounds(
    row_count: int, sum_x: int, sum_sq: int, sigmas: int
) -> tuple[int, int]:
    """Return the exact inclusive integer range within ``sigmas`` standard deviations of the mean.

    With n rows, x is kept if (n x - sum_x)^2 (n - 1) <= sigmas^2 n (n sum_sq - sum_x^2).
    """
    scaled_half_width = math.isqrt(
        sigmas**2 * row_count * (row_count * sum_sq - sum_x**2) // max(row_count - 1, 1)
    )
    return (
        -((scaled_half_width - sum_x) // row_count),
        (sum_x + scaled_half_width) // row_count,
    )
