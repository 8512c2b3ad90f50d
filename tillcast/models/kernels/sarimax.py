"""Regression with ARIMA (1,2,1)(2,1,0) errors of period 12, fitted by restricted maximum likelihood (REML).

Differencing leaves barely more observations than regressors. Least squares and ordinary maximum likelihood
then overfit the error model, and their forecasts diverge. REML (Harville, 1977) accounts for the degrees of
freedom used by the regression, and stays stable without constraints on the ARMA coefficients.
"""

from typing import NamedTuple

import numpy as np

from tillcast.models.kernels import sarima
from tillcast.models.kernels.sarima import MIN_VARIANCE, TERMS

ORDERS = sarima.Orders(p=1, q=1, seasonal_p=2, seasonal_q=0)
DIFFERENCES = {"d": 2, "seasonal_d": 1}

_MAX_STEPS = 200
_FIRST_STRIDE, _LAST_STRIDE = 0.25, 0.002


class _Whitened(NamedTuple):
    """The whitened sample ``columns`` for each candidate, and the ``variances`` used to standardize them."""

    columns: np.ndarray
    variances: np.ndarray
    basis: np.ndarray


def _whiten(sample: np.ndarray, candidates: np.ndarray) -> _Whitened:
    """Filter out the AR terms, then apply a sine transform, which decorrelates MA(1) errors for any coefficient."""
    months = np.arange(1, sample.shape[1] + 1)
    angles = np.pi * months / (len(months) + 1)
    basis = np.sin(np.outer(angles, months)) * np.sqrt(2 / (len(months) + 1))
    ar, _, seasonal_ar, _ = sarima.filters(candidates)
    filtered = ar.apply(
        seasonal_ar.apply(sample.T[:, :, None].repeat(len(candidates), axis=2))
    )
    ma = candidates[:, [TERMS.index("ma_1")]]
    variances = 1 + ma**2 + 2 * ma * np.cos(angles)
    return _Whitened(
        basis @ filtered.transpose(2, 0, 1) / np.sqrt(variances)[:, :, None],
        variances,
        basis,
    )


def _deviances(sample: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return -2 times the restricted log-likelihood of each candidate, up to a constant."""
    whitened = _whiten(sample, candidates)
    log_diag = np.log(
        np.linalg.qr(whitened.columns, "r").diagonal(axis1=1, axis2=2) ** 2
        + MIN_VARIANCE
    )
    degrees_of_freedom = sample.shape[1] - len(sample[:-1])
    return (
        np.log(whitened.variances).sum(axis=1)
        + log_diag[:, :-1].sum(axis=1)
        + degrees_of_freedom * log_diag[:, -1]
    )


def fit(sample: np.ndarray) -> sarima.Fit:
    """Fit the ARMA terms by coordinate search with step halving, then regress on the whitened sample."""
    directions = np.eye(len(TERMS))[ORDERS.has_term()]
    offsets = np.vstack([np.zeros(len(TERMS)), directions, -directions])
    terms, step_size = offsets[0], _FIRST_STRIDE
    for _ in range(_MAX_STEPS):
        best_index = _deviances(sample, terms + step_size * offsets).argmin()
        terms = terms + step_size * offsets[best_index]
        step_size = step_size if best_index else step_size / 2
        if step_size < _LAST_STRIDE:
            break
    (columns,), (variances,), basis = _whiten(sample, terms[None])
    ols_fit = sarima.regress(columns.T)
    innovations = basis @ (ols_fit.errors / np.sqrt(variances))
    return sarima.Fit(
        ORDERS, np.append(terms, ols_fit.weights), innovations, ols_fit.sigma2
    )


def _orthonormalizing_weights(
    features: np.ndarray, differenced: np.ndarray
) -> np.ndarray:
    """Return a matrix that projects the differenced features onto orthonormal regressors, dropping redundant ones.

    Differencing removes the trend and seasonality, and other features may be constant or collinear.
    """
    scale = np.abs(features).max(axis=1, keepdims=True).clip(min=1.0)
    singular_vectors, singular_values, _ = np.linalg.svd(
        differenced / scale, full_matrices=False
    )
    is_nonzero = singular_values > 1e-8
    return (singular_vectors[:, is_nonzero] / singular_values[is_nonzero] / scale).T


def forecast(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit on the months that have ``labels`` and forecast the remaining months from their features."""
    n_train = len(labels)
    diff_filter = sarima.differencing(**DIFFERENCES)
    differenced = np.array(
        [
            np.convolve(row, diff_filter, "valid")
            for row in [*features[:, :n_train], labels]
        ]
    )
    projection = _orthonormalizing_weights(features[:, :n_train], differenced[:-1])
    model = fit(np.vstack([projection @ differenced[:-1], differenced[-1]]))
    exog_effect = model.weights @ projection @ features
    error_forecast, _ = sarima.forecast(
        model, labels - exog_effect[:n_train], diff_filter, len(exog_effect) - n_train
    )
    return exog_effect[n_train:] + error_forecast
