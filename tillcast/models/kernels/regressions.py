"""Single-series regressions: the OCSB seasonal unit-root test and least absolute deviations (LAD) regression."""

import math

import numpy as np

from tillcast.models.kernels.sarima import MIN_VARIANCE, PERIOD

_OCSB_MAX_LAG = 3
_MAX_STEPS = 200


def _lag_matrix(series: np.ndarray, lags: range, n_rows: int) -> np.ndarray:
    """Build the lag matrix for the last ``n_rows`` observations, with one column per lag."""
    row_indices = np.arange(len(series) - n_rows, len(series))
    return series[row_indices[:, None] - np.array(lags, dtype=int)]


def ocsb_statistic(series: np.ndarray) -> tuple[float | None, int | None]:
    """Return the seasonal unit-root t-statistic (Osborn, Chui, Smith and Birchenhall, 1988) and its lag order.

    The order is selected by AIC, with all orders fitted on the same rows. Both values are None if the regression
    is degenerate at every order, e.g. a perfect fit with no residual variance.
    """
    seasonal_diff = series[PERIOD:] - series[:-PERIOD]
    first_diff = np.diff(series)
    double_diff = np.diff(seasonal_diff)
    n_rows = len(double_diff) - _OCSB_MAX_LAG
    target = double_diff[-n_rows:]
    best = (math.inf, None, None)
    for order in range(_OCSB_MAX_LAG + 1):
        target_lags = _lag_matrix(double_diff, range(1, order + 1), n_rows)
        ar_filter = np.concatenate([[1.0], -np.linalg.lstsq(target_lags, target)[0]])
        level_term = _lag_matrix(seasonal_diff, range(1, order + 2), n_rows) @ ar_filter
        seasonal_term = (
            _lag_matrix(first_diff, range(PERIOD, PERIOD + order + 1), n_rows)
            @ ar_filter
        )
        design = np.column_stack([target_lags, level_term, seasonal_term])
        pinv = np.linalg.pinv(design)
        residuals = target - design @ (pinv @ target)
        variance = residuals @ residuals / (n_rows - design.shape[1])
        if variance <= MIN_VARIANCE or not seasonal_term.any():
            continue
        aic = n_rows * math.log(residuals @ residuals) + 2 * design.shape[1]
        if aic < best[0]:
            best = (
                aic,
                float(pinv[-1] @ target / math.sqrt(variance * pinv[-1] @ pinv[-1])),
                order,
            )
    return best[1:]


def fit_lad_regression(
    design: np.ndarray, target: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit LAD coefficients by affine scaling on the dual linear program (Meketon, 1986).

    The dual objective is a lower bound on the minimum loss, so stopping on the duality gap guarantees a loss
    within ``tolerance`` of the optimum.
    """
    dual = np.zeros(len(target))
    coefficients = np.zeros(design.shape[1])
    residuals = target
    abs_tolerance = 1e-12 * np.abs(target).sum()
    for _ in range(_MAX_STEPS):
        slack = 1 - np.abs(dual)
        coefficients = (
            coefficients
            + np.linalg.lstsq(design * slack[:, None], residuals * slack)[0]
        )
        residuals = target - design @ coefficients
        loss = np.abs(residuals).sum()
        if loss - residuals @ dual <= tolerance * loss + abs_tolerance:
            break
        direction = slack**2 * residuals
        dual += (
            2
            / 3
            * direction
            / np.max(np.abs(direction) / (1 - np.sign(direction) * dual))
        )
    return coefficients
