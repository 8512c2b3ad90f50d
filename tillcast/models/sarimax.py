"""Per-series SARIMAX: regression of sales on monthly features with seasonal ARIMA errors."""

from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillcast.models.arima import FITTED, SHORT
from tillcast.models.kernels.sarimax import forecast
from tillcast.models.per_series import predict_folds
from tillcast.operators.columns import Keys
from tillcast.operators.features import MODEL_FEATURES

FAILED = "failed"

# Differencing drops 14 observations, and the model has 18 parameters.
MIN_MONTHS = 33


def sarimax_forecaster(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Forecast all test months from the end of the training period.

    Return all NaN if the history is too short, the fit fails or the forecast is not finite.
    """
    if len(labels) >= MIN_MONTHS:
        with suppress(np.linalg.LinAlgError), np.errstate(
            over="ignore", invalid="ignore"
        ):
            predictions = forecast(features, labels)
            if np.isfinite(predictions).all():
                return predictions
    return np.full(features.shape[1] - len(labels), np.nan)


def sarimax_backtest(folds_df: DataFrame, keys: Keys) -> DataFrame:
    """Return test-month forecasts from ``sarimax_forecaster`` per series and fold, with each fit's ``status``."""
    status = (
        when(col("n_train") < MIN_MONTHS, SHORT)
        .when(isnull("predicted"), FAILED)
        .otherwise(FITTED)
    )
    return predict_folds(folds_df, keys, MODEL_FEATURES, sarimax_forecaster).withColumn(
        "status", status
    )
