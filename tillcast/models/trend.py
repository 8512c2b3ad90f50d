"""Robust regression of trend and annual seasonality for each series."""

import numpy as np
from pyspark.sql import DataFrame

from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.models.kernels.regressions import fit_lad_regression
from tillcast.models.per_series import Outcome, Series, map_series
from tillcast.operators.columns import Keys

_COEFFICIENTS = ("intercept", "slope", "sin_weight", "cos_weight")


def _fit_trend(series: Series) -> Outcome:
    sales = series.values
    months = np.arange(series.n_months)
    angle = 2 * np.pi * (series.first_month.month + months) / MONTHS_PER_YEAR
    design = np.column_stack(
        [np.ones(len(months)), months, np.sin(angle), np.cos(angle)]
    )
    baseline = np.array([np.median(sales), 0.0, 0.0, 0.0])

    def compute_mae(coefficients: np.ndarray) -> float:
        return float(np.abs(sales - design @ coefficients).mean())

    best = min(baseline, fit_lad_regression(design, sales), key=compute_mae)
    return {
        **dict(zip(_COEFFICIENTS, best)),
        "mae": compute_mae(best),
        "baseline_mae": compute_mae(baseline),
    }


def fit_median_trend(series_df: DataFrame, keys: Keys) -> DataFrame:
    """Fit a linear trend and annual harmonic to each series by least absolute deviations.

    Return the coefficients, the model's ``mae`` and the ``baseline_mae`` of predicting the median.
    """
    output_types = dict.fromkeys([*_COEFFICIENTS, "mae", "baseline_mae"], "double")
    cast_df = series_df.withColumn("values", series_df["values"].cast("array<double>"))
    return map_series(cast_df, _fit_trend, output_types).select(
        *keys, "n_months", *output_types
    )
