"""Single-pass ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LinearFit(NamedTuple):
    intercept: float
    coefficients: dict[str, float]
    rows: int


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str = "label"
) -> LinearFit:
    """Regress ``label_col`` on ``feature_cols`` without regularisation. Nulls are not allowed.

    Spark aggregates the means and covariances, and only that small system is solved on the driver.
    The solution stays exact for constant or collinear features, where MLlib falls back to an
    iterative solver. For empty input, all terms are 0.
    """
    columns = [*feature_cols, label_col]
    upper_idx = np.triu_indices(len(columns))
    row_count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_idx))),
    ).first()
    if not row_count:
        return LinearFit(0.0, dict.fromkeys(feature_cols, 0.0), 0)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_idx] = covariance.T[upper_idx] = covariances
    # Standardise the features for numerical stability when their scales differ widely.
    scale = np.sqrt(covariance.diagonal()[:-1])
    scale[scale == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    coefficients = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / scale, rcond=1e-12)[0]
        / scale
    )
    intercept = means[-1] - coefficients @ means[:-1]
    return LinearFit(
        float(intercept), dict(zip(feature_cols, coefficients.tolist())), row_count
    )
