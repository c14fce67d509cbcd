"""Least absolute deviations (LAD) regression on the points in each row."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from feedstrata.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Enough iterations to narrow any interval to double precision.
BISECTION_ITERATIONS = 64


def fit_median_line(times: Column, values: Column) -> Column:
    """Return ``intercept``, ``slope`` and ``mean_abs_error`` for values at increasing times."""
    fit_udf = pandas_udf(
        _fit_rows, "intercept double, slope double, mean_abs_error double"
    )
    return fit_udf(times, values)


def fit_lines(times: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return intercept, slope and mean absolute error for each row of two same-shape matrices.

    For a given slope the optimal intercept is the median residual, and the error is then convex in
    the slope. It decreases while the upper half of the residuals has a later mean time than the
    lower half. The optimal slope is found by bisection between the minimum and maximum slopes of
    adjacent points, on an ``asinh`` scale so that an extreme outlier does not reduce precision.
    """
    half = times.shape[1] // 2
    scaled_slopes = np.arcsinh(np.diff(values) / np.diff(times))
    low = scaled_slopes.min(axis=1, keepdims=True)
    high = scaled_slopes.max(axis=1, keepdims=True)
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        times_by_residual = np.take_along_axis(
            times, np.argsort(values - np.sinh(mid) * times), 1
        )
        slope_too_low = (
            times_by_residual[:, -half:] - times_by_residual[:, :half]
        ).sum(axis=1, keepdims=True) > 0
        low = np.where(slope_too_low, mid, low)
        high = np.where(slope_too_low, high, mid)
    slope = np.sinh((low + high) / 2)
    residuals = values - slope * times
    intercept = np.median(residuals, axis=1, keepdims=True)
    return np.column_stack(
        [intercept, slope, np.abs(residuals - intercept).mean(axis=1)]
    )


def _fit_rows(times: pd.Series, values: pd.Series) -> pd.DataFrame:
    results = np.empty((len(times), 3))
    for indices in times.groupby(times.map(len)).indices.values():
        results[indices] = fit_lines(
            np.stack(times.values[indices]), np.stack(values.values[indices])
        )
    return pd.DataFrame(results, columns=["intercept", "slope", "mean_abs_error"])
