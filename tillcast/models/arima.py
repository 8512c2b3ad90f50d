"""Automatic seasonal ARIMA model selection (period 12) for many series in parallel.

Inputs named ``series_df`` have one row per series, as produced by ``operators.monthly.collect_series_arrays``.
Inputs named ``models`` are the output of ``auto_arima``, passed directly or read from a saved table.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    least,
    lit,
    log,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    try_divide,
    when,
)

from tillcast.functions.dates import shift_month
from tillcast.functions.numeric import finite_or_null, square
from tillcast.functions.series import difference, is_constant, sum_of_squares
from tillcast.functions.tails import Z_95, chi_squared_tail, f_tail
from tillcast.models.kernels import sarima
from tillcast.models.kernels.regressions import ocsb_statistic
from tillcast.models.kernels.sarima import MAX_ORDERS, PERIOD, TERMS, Fit, Orders
from tillcast.models.per_series import Outcome, Series, map_chunks, map_series
from tillcast.operators.columns import Keys
from tillcast.operators.diagnostics import with_differencing_order
from tillcast.operators.evaluation import residual_tests

MIN_MONTHS = 3 * PERIOD
SHORT = "short"
CONSTANT = "constant"
FITTED = "fitted"
ORDER_COLUMNS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")

# The 5% critical value of the OCSB test for monthly data.
OCSB_CRITICAL_VALUE = -1.803

# Initial orders and steps for the stepwise search of Hyndman and Khandakar (2008).
_INITIAL_ORDERS = (Orders(1, 0, 1, 0), Orders(0, 1, 0, 1), Orders(2, 2, 1, 1))
_ORDER_STEPS = (
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (0, 0, 1, 1),
    (1, 1, 0, 0),
)

_MODEL_COLUMNS = {
    **dict.fromkeys(Orders._fields, "int"),
    "terms": "map<string, double>",
    "errors": "array<double>",
    **dict.fromkeys(
        ("mean", "intercept", "sigma2", "log_likelihood", "aic", "null_aic"), "double"
    ),
}


def _test_seasonal_root(series: Series) -> Outcome:
    if series.status != FITTED:
        return {}
    return dict(
        zip(
            ("ocsb_statistic", "ocsb_lags"), ocsb_statistic(series.values.astype(float))
        )
    )


def with_seasonal_order(series_df: DataFrame) -> DataFrame:
    """Add ``status`` and, unless the series is short or constant, the OCSB test results and ``seasonal_d``.

    Seasonal differencing is selected unless the test rejects a seasonal unit root. A noise-free series
    has no test statistic; it is differenced if it repeats a yearly pattern exactly.
    """
    values = col("values")
    status = (
        when(col("n_months") < MIN_MONTHS, SHORT)
        .when(is_constant(values), CONSTANT)
        .otherwise(FITTED)
    )
    ocsb_df = map_series(
        series_df.withColumn("status", status),
        _test_seasonal_root,
        {"ocsb_statistic": "double", "ocsb_lags": "int"},
    )
    repeats_yearly = is_constant(difference(values, PERIOD)) & ~is_constant(
        difference(values)
    )
    has_unit_root = coalesce(
        col("ocsb_statistic") > OCSB_CRITICAL_VALUE, repeats_yearly
    )
    return ocsb_df.withColumn(
        "seasonal_d", when(col("status") == FITTED, has_unit_root.cast("int"))
    )


def _build_sample(series: Series) -> np.ndarray:
    """Stack a constant regressor on top of the differenced series.

    The constant is omitted after two or more differences, where it would imply a quadratic or higher-order trend.
    """
    d = int(series.d)
    seasonal_d = int(series.seasonal_d)
    differenced = np.convolve(
        series.values.astype(float), sarima.differencing(d, seasonal_d), "valid"
    )
    return np.vstack(
        [np.ones((int(d + seasonal_d < 2), len(differenced))), differenced]
    )


def _neighbour_orders(orders: Orders) -> list[Orders]:
    neighbours = (
        Orders(*(order + sign * delta for order, delta in zip(orders, step)))
        for step in _ORDER_STEPS
        for sign in (-1, 1)
    )
    return [
        candidate
        for candidate in neighbours
        if all(0 <= order <= limit for order, limit in zip(candidate, MAX_ORDERS))
    ]


def _intercept(params: np.ndarray) -> float:
    """Compute the intercept from ``params``, which holds the ARMA coefficients followed by the mean."""
    ar, _, seasonal_ar, _ = (
        lag_filter.polynomial() for lag_filter in sarima.filters(params)
    )
    return params[-1] * ar.sum() * seasonal_ar.sum()


def _model_columns(best: Fit, null_model: Fit) -> Outcome:
    columns = {
        name: getattr(best, name)
        for name in ("errors", "sigma2", "log_likelihood", "aic")
    }
    terms = {
        name: value
        for name, value, estimated in zip(TERMS, best.values, best.is_estimated)
        if estimated
    }
    if len(best.weights):
        columns.update(mean=best.weights[0], intercept=_intercept(best.values))
    return {
        **best.orders._asdict(),
        **columns,
        "terms": terms,
        "null_aic": null_model.aic,
    }


def _restore_fit(model: Series) -> Fit:
    params = [model.terms.get(name, 0.0) for name in TERMS] + (
        [] if np.isnan(model.mean) else [model.mean]
    )
    orders = Orders(*(int(getattr(model, name)) for name in Orders._fields))
    return Fit(orders, np.array(params), model.errors, model.sigma2)


def _search_orders(chunk: list[Series]) -> list[Outcome]:
    """Run a stepwise order search for each series, stopping when no neighbouring order lowers the AIC."""
    samples = {
        idx: _build_sample(series)
        for idx, series in enumerate(chunk)
        if series.status == FITTED
    }
    null_models = {idx: sarima.regress(sample) for idx, sample in samples.items()}
    best = dict(null_models)
    visited = {(idx, Orders()) for idx in samples}
    pending = [(idx, orders) for idx in samples for orders in _INITIAL_ORDERS]
    while pending:
        visited.update(pending)
        indices = [idx for idx, _ in pending]
        warm_starts = [best[idx]._replace(orders=orders) for idx, orders in pending]
        for idx, fit in zip(
            indices, sarima.refit([samples[idx] for idx in indices], warm_starts)
        ):
            best[idx] = fit if fit.aic < best[idx].aic else best[idx]
        neighbours = (
            (idx, orders)
            for idx in sorted(set(indices))
            for orders in _neighbour_orders(best[idx].orders)
        )
        pending = [candidate for candidate in neighbours if candidate not in visited]
    return [
        _model_columns(best[idx], null_models[idx]) if idx in best else {}
        for idx in range(len(chunk))
    ]


def auto_arima(series_df: DataFrame) -> DataFrame:
    """Select and fit a model per series: ``seasonal_d`` by OCSB, then ``d`` by KPSS, then the ARMA orders by AIC.

    Adds ``status``, the ``ORDER_COLUMNS``, the ARMA ``terms`` by name, the ``mean`` of the differenced series
    and the ``intercept`` it implies, the one-step ``errors``, ``sigma2``, ``log_likelihood``, ``aic`` and
    ``null_aic`` (the AIC without ARMA terms). The model columns are null unless ``status`` is ``fitted``.
    """
    values = col("values")
    deseasonalized = when(col("seasonal_d") == 1, difference(values, PERIOD)).otherwise(
        values
    )
    orders_df = with_differencing_order(with_seasonal_order(series_df), deseasonalized)
    prepared_df = orders_df.withColumn("d", when(col("status") == FITTED, col("d")))
    return map_chunks(prepared_df, _search_orders, _MODEL_COLUMNS)


def _filter_fitted(models: DataFrame) -> DataFrame:
    return models.filter(col("status") == FITTED)


def estimates() -> Column:
    """Return a map of a fitted model's parameter estimates: the ARMA terms, ``intercept`` if present, and ``sigma2``."""
    extra_params = create_map(lit("intercept"), "intercept", lit("sigma2"), "sigma2")
    return map_filter(
        map_concat("terms", extra_params), lambda _, estimate: estimate.isNotNull()
    )


def information_criterion(penalty: Column) -> Column:
    """Compute ``k * penalty - 2 * log_likelihood`` for a fitted model with ``k`` estimated parameters."""
    return size(estimates()) * penalty - 2 * col("log_likelihood")


def arima_summary(models: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per fitted series and estimated ``term``, with the model's log-likelihood, AIC and BIC."""
    n_used = size("errors").cast("bigint")
    return _filter_fitted(models).select(
        *keys,
        explode(estimates()).alias("term", "estimate"),
        "n_months",
        n_used.alias("n_used"),
        "log_likelihood",
        "aic",
        information_criterion(log(n_used)).alias("bic"),
    )


def _standard_errors(model: Series) -> Outcome:
    """Compute standard errors for all ``TERMS``, the intercept (delta method) and the variance (assuming normality)."""
    sample = _build_sample(model)
    fit = _restore_fit(model)
    intercept_se = np.nan
    if len(fit.weights):
        # The intercept is linear in each parameter, so a finite difference with step 1 gives the exact gradient.
        gradient = (
            np.array(
                [
                    _intercept(perturbed)
                    for perturbed in fit.values + np.eye(len(fit.values))
                ]
            )
            - model.intercept
        )
        intercept_se = np.sqrt(
            abs(gradient @ sarima.covariance(sample, fit) @ gradient)
        )
    variance_se = fit.sigma2 * np.sqrt(2 / len(fit.errors))
    return {
        "std_errors": np.append(
            sarima.standard_errors(sample, fit)[: len(TERMS)],
            [intercept_se, variance_se],
        )
    }


def coefficient_tests(models: DataFrame, keys: Keys) -> DataFrame:
    """Compute the standard error, two-sided z-test against 0 and 95% interval per fitted series and ``term``."""
    estimate = col("estimate")
    std_error = finite_or_null("std_error")
    z = try_divide(estimate, std_error)
    return (
        map_series(
            _filter_fitted(models), _standard_errors, {"std_errors": "array<double>"}
        )
        .select(*keys, "std_errors", explode(estimates()).alias("term", "estimate"))
        .withColumn(
            "std_error",
            map_from_arrays(lit([*TERMS, "intercept", "sigma2"]), "std_errors")[
                col("term")
            ],
        )
        .select(
            *keys,
            "term",
            estimate,
            std_error.alias("std_error"),
            z.alias("z"),
            chi_squared_tail(square(z), 1).alias("p_value"),
            (estimate - Z_95 * std_error).alias("lower_95"),
            (estimate + Z_95 * std_error).alias("upper_95"),
        )
    )


def residual_diagnostics(models: DataFrame, keys: Keys) -> DataFrame:
    """Run ``residual_tests`` and a heteroskedasticity test on each fitted series' one-step errors.

    ``variance_ratio`` is the sum of squared errors in the last third of the months divided by that in the first third.
    """
    errors = col("errors")
    third = F.round(size("errors") / 3).cast("int")
    ratio = try_divide(
        sum_of_squares(F.slice(errors, -third, third)),
        sum_of_squares(F.slice(errors, 1, third)),
    )
    tail_prob = f_tail(col("variance_ratio"), third, third)
    variance_cols = ["variance_ratio", "variance_ratio_p"]
    residuals = (
        _filter_fitted(models)
        .withColumn("variance_ratio", ratio)
        .withColumn("variance_ratio_p", 2 * least(tail_prob, 1 - tail_prob))
        .select(*keys, *variance_cols, posexplode(errors).alias("month_no", "residual"))
    )
    diagnostics = residual_tests(residuals, [*keys, *variance_cols], ["month_no"])
    return diagnostics.select(*diagnostics.drop(*variance_cols).columns, *variance_cols)


def arima_forecast(models: DataFrame, keep_cols: Keys, steps: int) -> DataFrame:
    """Forecast ``steps`` months with 95% intervals. Constant series get a flat forecast; short series are dropped."""

    def forecast_series(model: Series) -> Outcome:
        values = model.values.astype(float)
        if model.status == CONSTANT:
            return {"predicted": np.full(steps, values[0]), "spread": np.zeros(steps)}
        d = int(model.d)
        seasonal_d = int(model.seasonal_d)
        # Deterministic trend whose differences equal the fitted mean: a constant level, or drift after one difference.
        trend = np.nan_to_num(model.mean) * (
            np.arange(len(values) + steps) / PERIOD**seasonal_d
        ) ** (d + seasonal_d)
        diff_polynomial = sarima.differencing(d, seasonal_d)
        detrended, std_errors = sarima.forecast(
            _restore_fit(model), values - trend[:-steps], diff_polynomial, steps
        )
        return {"predicted": trend[-steps:] + detrended, "spread": std_errors}

    output_schema = {"predicted": "array<double>", "spread": "array<double>"}
    forecasts = map_series(
        models.filter(col("status") != SHORT), forecast_series, output_schema
    )
    predicted = col("step.predicted")
    margin = Z_95 * col("step.spread")
    return forecasts.select(
        "*", posexplode(arrays_zip(*output_schema)).alias("index", "step")
    ).select(
        *keep_cols,
        (col("index") + 1).alias("horizon"),
        shift_month("first_month", (col("n_months") + col("index")).cast("int")).alias(
            "month_end"
        ),
        predicted.alias("predicted"),
        (predicted - margin).alias("lower_95"),
        (predicted + margin).alias("upper_95"),
    )


def holdout_forecast(
    series_df: DataFrame, keys: Keys, steps: int = PERIOD
) -> DataFrame:
    """Hold out each series' last ``steps`` months and return their forecasts alongside the ``actual`` values."""
    n_history = col("n_months") - steps
    history = series_df.filter(n_history >= MIN_MONTHS).withColumns(
        {
            "n_months": n_history,
            "values": F.slice("values", 1, n_history.cast("int")),
            "held_out": F.slice("values", -steps, steps).cast("array<double>"),
        }
    )
    actual = element_at("held_out", col("horizon")).alias("actual")
    forecasts = arima_forecast(auto_arima(history), [*keys, "held_out"], steps)
    return forecasts.select(
        *keys, "horizon", "month_end", actual, "predicted", "lower_95", "upper_95"
    )
