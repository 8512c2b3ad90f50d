"""Naive reference implementations of the statistics, using exact fractions where possible."""

import math
from collections import Counter
from fractions import Fraction
from statistics import mean, median, variance

import numpy as np


def f_tail(statistic: float, df1: float, df2: float) -> float:
    """Compute the F distribution's upper-tail probability by numerically integrating the density of log F."""
    if statistic == 0:
        return 1.0
    nodes, weights = np.polynomial.legendre.leggauss(24)
    positive_edges = np.geomspace(1e-3, 90, 120)
    log_statistic = math.log(statistic)
    edges = np.unique(
        np.concatenate([-positive_edges, [0, log_statistic], positive_edges])
    )
    half_widths = np.diff(edges)[:, None] / 2
    z = edges[:-1, None] + half_widths * (1 + nodes)
    log_density = df1 / 2 * z - (df1 + df2) / 2 * np.log1p(df1 * np.exp(z) / df2)
    mass = (np.exp(log_density - log_density.max()) * half_widths * weights).sum(axis=1)
    return float(mass[edges[:-1] >= log_statistic].sum() / mass.sum())


def average_ranks(values: list) -> list[Fraction]:
    n_smaller, rank_by_value = 0, {}
    for value, count in sorted(Counter(values).items()):
        rank_by_value[value] = n_smaller + Fraction(count + 1, 2)
        n_smaller += count
    return [rank_by_value[value] for value in values]


def correlation_test(xs: list, ys: list) -> tuple[float | None, float | None]:
    """Return Pearson's r and its p-value."""
    xs, ys, n = list(map(Fraction, xs)), list(map(Fraction, ys)), len(xs)

    def scaled_cov(a, b):
        return n * sum(x * y for x, y in zip(a, b)) - sum(a) * sum(b)

    if not scaled_cov(xs, xs) or not scaled_cov(ys, ys):
        return None, None
    r_squared = scaled_cov(xs, ys) ** 2 / (scaled_cov(xs, xs) * scaled_cov(ys, ys))
    r = math.copysign(math.sqrt(r_squared), scaled_cov(xs, ys))
    if n < 3:
        return r, None
    return r, (
        0.0
        if abs(r) > 1 - 1e-12
        else f_tail(float(r_squared * (n - 2) / (1 - r_squared)), 1, n - 2)
    )


def _between_within_sum_of_squares(
    groups: list[list[Fraction]],
) -> tuple[Fraction, Fraction]:
    grand_mean = mean(value for group in groups for value in group)
    means = list(map(mean, groups))
    ss_between = sum(
        len(group) * (group_mean - grand_mean) ** 2
        for group, group_mean in zip(groups, means)
    )
    return ss_between, sum(
        (value - group_mean) ** 2
        for group, group_mean in zip(groups, means)
        for value in group
    )


def levene(groups: list[list]) -> dict:
    groups = [list(map(Fraction, group)) for group in groups]
    n, k = sum(map(len, groups)), len(groups)
    abs_deviations = [
        [abs(value - centre) for value in group]
        for group, centre in zip(groups, map(median, groups))
    ]
    ss_between, ss_within = (
        _between_within_sum_of_squares(abs_deviations) if k > 1 else (0, 0)
    )
    if not ss_within:
        return {
            "n": n,
            "k": k,
            "statistic": None,
            "p_value": None,
            "variances_differ": None,
        }
    statistic = float(ss_between / ss_within * (n - k) / (k - 1))
    p_value = f_tail(statistic, k - 1, n - k)
    return {
        "n": n,
        "k": k,
        "statistic": statistic,
        "p_value": p_value,
        "variances_differ": p_value < 0.05,
    }


def welch(all_groups: list[list]) -> dict:
    groups = [list(map(Fraction, group)) for group in all_groups if len(set(group)) > 1]
    k = len(groups)
    counts = {"n": sum(map(len, groups)), "k": k, "n_excluded": len(all_groups) - k}
    if k < 2:
        return {
            **counts,
            "f_statistic": None,
            "df2": None,
            "p_value": None,
            "eta_squared": None,
        }
    sizes = np.array([len(group) for group in groups])
    means, variances = (
        np.array([float(stat_fn(group)) for group in groups])
        for stat_fn in (mean, variance)
    )
    weights = sizes / variances
    welch_lambda = (
        3 * np.sum((1 - weights / weights.sum()) ** 2 / (sizes - 1)) / (k * k - 1)
    )
    weighted_ms_between = np.sum(
        weights * (means - np.average(means, weights=weights)) ** 2
    ) / (k - 1)
    statistic = weighted_ms_between / (1 + 2 * welch_lambda * (k - 2) / 3)
    ss_between, ss_within = _between_within_sum_of_squares(groups)
    f_test = {
        "f_statistic": statistic,
        "df2": 1 / welch_lambda,
        "p_value": f_tail(statistic, k - 1, 1 / welch_lambda),
    }
    return {
        **counts,
        **f_test,
        "eta_squared": float(ss_between / (ss_between + ss_within)),
    }


def _deviations(series: list) -> np.ndarray:
    series_mean = mean(map(Fraction, series))
    return np.array([float(Fraction(value) - series_mean) for value in series])


def autocorrelations(series: list) -> np.ndarray:
    """Return the ACF at lags 0 to n - 1."""
    e = _deviations(series)
    return np.correlate(e, e, "full")[len(e) - 1 :] / (e @ e)


def partial_autocorrelations(series: list) -> list[float]:
    """Return the PACF at lags 0 to min(22, n // 2), solving each order's Yule-Walker equations directly."""
    acf, pacf = autocorrelations(series), [1.0]
    for order in range(1, min(22, len(series) // 2) + 1):
        lags = np.arange(order)
        pacf.append(
            np.linalg.solve(acf[np.abs(lags[:, None] - lags)], acf[1 : order + 1])[-1]
        )
    return pacf


def kpss(series: list) -> float | None:
    if len(set(series)) == 1:
        return None
    e, n = _deviations(series), len(series)
    n_lags = math.floor(4 * (n / 100) ** 0.25)
    long_run_variance = (
        e @ e
        + 2
        * sum((1 - j / (n_lags + 1)) * (e[j:] @ e[:-j]) for j in range(1, n_lags + 1))
    ) / n
    return float(np.sum(e.cumsum() ** 2) / (n * n * long_run_variance))


def simulate(
    shocks: np.ndarray, ar: dict | None = None, ma: dict | None = None
) -> np.ndarray:
    """Simulate an ARMA series. ``ar`` and ``ma`` map lags to coefficients."""
    values = np.zeros(len(shocks))
    for t in range(len(shocks)):
        values[t] = shocks[t] + sum(
            coef * values[t - lag] for lag, coef in (ar or {}).items() if lag <= t
        )
        values[t] += sum(
            coef * shocks[t - lag] for lag, coef in (ma or {}).items() if lag <= t
        )
    return values


def residual_diagnostics(residuals: list[float]) -> dict:
    n = len(residuals)
    z = _deviations(residuals) / np.std(residuals)
    ljung_box = n * (n + 2) * autocorrelations(residuals)[1] ** 2 / (n - 1)
    jarque_bera = n / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4)
    return {
        "n": n,
        "ljung_box": ljung_box,
        "ljung_box_p": math.erfc(math.sqrt(ljung_box / 2)),
        "skewness": np.mean(z**3),
        "kurtosis": np.mean(z**4),
        "jarque_bera": jarque_bera,
        "jarque_bera_p": math.exp(-jarque_bera / 2),
    }


def scores(rows: list[dict]) -> dict:
    """Compute MAE, MAPE and RMSE from ``actual`` and ``predicted``, using the same keys as a saved scores file."""
    errors = [row["actual"] - row["predicted"] for row in rows]
    relative_errors = [
        abs(error / row["actual"]) for error, row in zip(errors, rows) if row["actual"]
    ]
    return {
        "MAE": mean(map(abs, errors)),
        "MAPE(en %)": 100 * mean(relative_errors) if relative_errors else None,
        "rmse": math.sqrt(mean(error * error for error in errors)),
    }
