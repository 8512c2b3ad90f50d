"""Column expressions for a monthly time series stored as an array."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    floor,
    lit,
    pandas_udf,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillcast.functions.numeric import square


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda it would be re-evaluated for every element."""
    return transform(array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def is_constant(values: Column) -> Column:
    """Return whether all values are equal."""
    return array_min(values) == array_max(values)


def difference(values: Column, lag: int = 1) -> Column:
    """Compute x[t] - x[t - lag]. The result is ``lag`` elements shorter, and decimals stay exact."""
    return _bind(
        values,
        lambda x: transform(F.slice(x, lag + 1, size(x)), lambda lead, t: lead - x[t]),
    )


def demean(values: Column) -> Column:
    """Subtract the mean and return doubles. The first value is subtracted before casting to preserve precision."""
    shifted = _bind(
        values, lambda x: transform(x, lambda value: (value - x[0]).cast("double"))
    )
    return _bind(
        shifted,
        lambda x: _bind(
            _array_sum(x) / size(x), lambda mean: transform(x, lambda v: v - mean)
        ),
    )


def sum_of_squares(values: Column) -> Column:
    """Sum the squared elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def lagged_product_sum(centred: Column, lag: Column) -> Column:
    """Sum centred[t] * centred[t + lag] over all t."""
    return _array_sum(
        transform(
            F.slice(centred, lag + 1, size(centred)), lambda lead, t: lead * centred[t]
        )
    )


def autocorrelations(values: Column, lags: Column) -> Column:
    """Compute the autocorrelations at ``lags`` using the full-series mean and variance; null for a constant series."""

    def compute_acf(centred: Column) -> Column:
        sum_sq = sum_of_squares(centred)
        return _bind(
            sum_sq,
            lambda scale: transform(
                lags, lambda lag: lagged_product_sum(centred, lag) / scale
            ),
        )

    return when(~is_constant(values), _bind(demean(values), compute_acf))


def autocorrelation_block(centred: Column, first_lag: Column, n_lags: int) -> Column:
    """Compute up to ``n_lags`` autocorrelations with dot products, from ``first_lag`` to at most lag n - 1.

    ``centred`` is the output of ``demean``. Use ``autocorrelations`` for a few lags; it is roughly 100x too slow for
    all lags of a long series.
    """

    def compute_block(values: np.ndarray, start_lag: int) -> np.ndarray:
        shifted = values[start_lag:]
        padded = np.append(shifted, np.zeros(min(n_lags, len(shifted)) - 1))
        return np.correlate(padded, values[: len(shifted)]) / (values @ values)

    @pandas_udf("array<double>")
    def compute_blocks(series: pd.Series, first_lags: pd.Series) -> pd.Series:
        return pd.Series(list(map(compute_block, series, first_lags)))

    return compute_blocks(centred, first_lag)


def partial_autocorrelations(correlations: Column) -> Column:
    """Compute partial autocorrelations at lags 0 to L from autocorrelations at lags 1 to L, using Durbin-Levinson."""

    def durbin_levinson(r: Column) -> Column:
        def fit_next_order(state: Column, r_k: Column) -> Column:
            weights = state["weights"]
            explained = _array_sum(
                transform(reverse(weights), lambda weight, j: weight * r[j])
            )

            def update_state(pacf: Column) -> Column:
                new_weights = zip_with(
                    weights,
                    reverse(weights),
                    lambda w, w_reversed: w - pacf * w_reversed,
                )
                return struct(
                    array_append(new_weights, pacf).alias("weights"),
                    (state["variance"] * (1 - pacf * pacf)).alias("variance"),
                    array_append(state["partial"], pacf).alias("partial"),
                )

            return _bind(try_divide(r_k - explained, state["variance"]), update_state)

        initial_state = struct(array(), lit(1.0), array(lit(1.0))).cast(
            "struct<weights: array<double>, variance: double, partial: array<double>>"
        )
        return aggregate(r, initial_state, fit_next_order)["partial"]

    return _bind(correlations, durbin_levinson)


def kpss_statistic(values: Column) -> Column:
    """Compute the KPSS statistic for level stationarity (Kwiatkowski et al., 1992); null for a constant series."""

    def compute_statistic(centred: Column) -> Column:
        n_obs = size(centred)
        n_lags = floor(4 * F.pow(n_obs / 100, 0.25)).cast("int")
        long_run_sum_sq = aggregate(
            sequence(lit(1), n_lags),
            sum_of_squares(centred),
            lambda acc, lag: acc
            + 2 * (1 - lag / (n_lags + 1)) * lagged_product_sum(centred, lag),
        )
        partial_sums = aggregate(
            centred,
            struct(lit(0.0).alias("level"), lit(0.0).alias("squares")),
            lambda acc, x: struct(
                (acc["level"] + x).alias("level"),
                (acc["squares"] + square(acc["level"] + x)).alias("squares"),
            ),
        )
        return partial_sums["squares"] / (n_obs * long_run_sum_sq)

    return when(~is_constant(values), _bind(demean(values), compute_statistic))
