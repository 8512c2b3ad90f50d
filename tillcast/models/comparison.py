"""Compare model families on the same backtest folds of each series."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, row_number, size

from tillcast.models.per_series import predict_folds
from tillcast.models.sarimax import sarimax_forecaster
from tillcast.models.series_boosting import boosted_forecaster, early_stopped_forecaster
from tillcast.models.settings import BoostingSettings, StoppingRule
from tillcast.operators import evaluation
from tillcast.operators.columns import Keys
from tillcast.operators.features import MODEL_FEATURES
from tillcast.workspace import materialize


def compare_families(
    folds: DataFrame,
    keys: Keys,
    boosting: BoostingSettings,
    early_stopping: StoppingRule,
) -> DataFrame:
    """Return one row per series and successfully fitted ``family``, with the unweighted means of its fold metrics.

    ``boosting`` configures absolute-error boosting and ``early_stopping`` configures squared-error boosting. Families
    are compared only on the folds that all of them predicted, and ``is_best`` marks the lowest MAE.
    """
    families = {
        "absolute_error_boosting": boosted_forecaster(boosting),
        "squared_error_boosting": early_stopped_forecaster(early_stopping),
        "seasonal_arima_regression": sarimax_forecaster,
    }
    folds = materialize(folds)
    backtests = [
        predict_folds(folds, keys, MODEL_FEATURES, forecaster).withColumn(
            "family", lit(family)
        )
        for family, forecaster in families.items()
    ]
    group_keys = [*keys, "family"]
    series_window = Window.partitionBy(*keys)
    scores = (
        evaluation.fold_metrics(
            reduce(DataFrame.unionByName, backtests).dropna(subset="predicted"),
            group_keys,
        )
        .withColumn("n_families", count("*").over(Window.partitionBy(*keys, "fold")))
        .withColumn(
            "is_shared",
            col("n_families") == size(collect_set("family").over(series_window)),
        )
    )
    rank = row_number().over(
        series_window.orderBy(F.round("mean_mae", evaluation.TIE_DECIMALS), "family")
    )
    return evaluation.mean_fold_metrics(
        scores.filter("is_shared"), group_keys
    ).withColumn("is_best", rank == 1)
