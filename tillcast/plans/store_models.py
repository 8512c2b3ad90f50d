"""Time-series models of monthly sales for each franchise store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillcast.models import arima
from tillcast.models.trend import fit_median_trend
from tillcast.operators.monthly import collect_series_arrays
from tillcast.plans.inputs import load_store_series
from tillcast.sources.tables import STORE_KEYS
from tillcast.workspace import resolve_job_folder, save_table

MIN_TREND_MONTHS = 24


def _load_store_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect_series_arrays(load_store_series(spark, data_dir), STORE_KEYS)


def store_seasonal_differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the OCSB test to determine whether each store's series needs twelve-month seasonal differencing.

    ``seasonal_d`` is 1 where ``ocsb_statistic`` exceeds ``critical_value``, meaning a seasonal unit root is
    not rejected. Stores whose ``status`` is ``short`` (under three years) or ``constant`` are not tested and
    default to 0.
    """
    ocsb_df = arima.with_seasonal_order(_load_store_arrays(spark, data_dir)).replace(
        arima.FITTED, "tested", "status"
    )
    return ocsb_df.select(
        *STORE_KEYS,
        "n_months",
        "status",
        "ocsb_lags",
        "ocsb_statistic",
        lit(arima.OCSB_CRITICAL_VALUE).alias("critical_value"),
        coalesce("seasonal_d", lit(0)).alias("seasonal_d"),
    )


def store_auto_arima(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and fit a seasonal ARIMA for each store, saving the model orders and coefficients as ``models``."""
    path = f"{resolve_job_folder(spark, 'store_arima', output_dir)}/models"
    models_df = save_table(arima.auto_arima(_load_store_arrays(spark, data_dir)), path)
    return models_df.select(
        *STORE_KEYS, "n_months", "status", *arima.ORDER_COLUMNS, "aic", "null_aic"
    )


def store_arima_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, log-likelihood, AIC and BIC of each store's selected seasonal ARIMA."""
    return arima.arima_summary(
        arima.auto_arima(_load_store_arrays(spark, data_dir)), STORE_KEYS
    )


def store_arima_term_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, significance tests and confidence intervals for the ARMA terms of each store's model."""
    tests_df = arima.coefficient_tests(
        arima.auto_arima(_load_store_arrays(spark, data_dir)), STORE_KEYS
    )
    return tests_df.filter(col("term").isin(*arima.TERMS))


def store_arima_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each store's seasonal ARIMA residuals for autocorrelation, non-normality and heteroskedasticity.

    The forecast intervals assume none are present, so small p-values flag stores whose intervals may be unreliable.
    """
    return arima.residual_diagnostics(
        arima.auto_arima(_load_store_arrays(spark, data_dir)), STORE_KEYS
    )


def store_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out and forecast the last twelve months of each store with at least four years of history."""
    return arima.holdout_forecast(_load_store_arrays(spark, data_dir), STORE_KEYS)


def store_sales_outlook(
    spark: SparkSession, data_dir: str, steps: int = 12, models_dir: str | None = None
) -> DataFrame:
    """Forecast ``steps`` months ahead, with 95% intervals, for each store with at least three years of history.

    ``models_dir`` is an output folder of ``store_auto_arima``; if it is omitted, the models are fitted from scratch.
    """
    if models_dir:
        return arima.arima_forecast(
            spark.read.parquet(f"{models_dir}/models"), STORE_KEYS, steps
        )
    return arima.arima_forecast(
        arima.auto_arima(_load_store_arrays(spark, data_dir)), STORE_KEYS, steps
    )


def store_median_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust trend with yearly seasonality to each store with at least two years of history."""
    return fit_median_trend(
        _load_store_arrays(spark, data_dir).filter(col("n_months") >= MIN_TREND_MONTHS),
        STORE_KEYS,
    )
