"""Accuracy metrics for forecasts logged by external planning tools, and naive baselines for comparison.

Only the latest version of each prediction is evaluated, and only if it is finite. The actual value is the area's
sales in the predicted calendar month, or 0 if there were none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, try_divide

from tillcast.functions.dates import months_apart
from tillcast.functions.scores import SCORE_NAMES, error_metrics, residual
from tillcast.operators import evaluation
from tillcast.operators.folds import expanding_folds
from tillcast.plans.inputs import load_feature_table, load_order_totals
from tillcast.sources.stage_files import read_metrics_json, write_metrics_json
from tillcast.sources.tables import AREA_KEYS, read_table
from tillcast.workspace import resolve_job_folder

AREA_MODEL = (*AREA_KEYS, "model_name")


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_forecasts = evaluation.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_log")
    ).dropna(subset="predicted")
    return evaluation.with_actuals(
        latest_forecasts, load_order_totals(spark, data_dir, AREA_KEYS), AREA_KEYS
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actuals and predictions in the last fold of each area and model, for the results chart."""
    last_fold_df = evaluation.last_fold(
        _load_scored_forecasts(spark, data_dir), AREA_MODEL
    )
    return last_fold_df.select(
        *AREA_MODEL,
        "month_end",
        "fold",
        "actual",
        "predicted",
        residual().alias("residual"),
    )


def fold_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE and RMSE per area, model and fold. Months with zero sales are excluded from MAPE only."""
    counts = [
        count("*").alias("n_months"),
        count_if(col("actual") != 0).alias("n_nonzero"),
    ]
    return evaluation.fold_metrics(
        _load_scored_forecasts(spark, data_dir), AREA_MODEL, *counts
    )


def last_fold_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the last fold's metrics per area and model as JSON records, and return the rows read back."""
    path = f"{resolve_job_folder(spark, 'last_fold_metrics', output_dir)}/scores"
    write_metrics_json(
        evaluation.last_fold_metrics(
            _load_scored_forecasts(spark, data_dir), AREA_MODEL
        ),
        path,
    )
    return read_metrics_json(
        spark, path, ["postal_code bigint", "model_name string", "fold int"]
    )


def mean_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation metrics per area and model as unweighted means across folds."""
    return evaluation.mean_fold_metrics(
        evaluation.fold_metrics(_load_scored_forecasts(spark, data_dir), AREA_MODEL),
        AREA_MODEL,
    )


def best_model_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's two most accurate models, compared only on the months that all of its models predicted."""
    return evaluation.best_models(
        _load_scored_forecasts(spark, data_dir), AREA_KEYS, "model_name"
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error metrics per model and forecast horizon (calendar months from issue to target month)."""
    horizon = months_apart("month_end", "issued_at").alias("horizon")
    by_horizon = _load_scored_forecasts(spark, data_dir).groupBy("model_name", horizon)
    return by_horizon.agg(
        count("*").alias("n"), avg(residual()).alias("mean_error"), *error_metrics()
    )


def company_rollup_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area predictions per model, fold and month to show how much of the area-level error cancels out."""
    actual_total = F.sum("exact_actual").cast("double")
    predicted_total = F.sum("predicted")
    total_error = actual_total - predicted_total
    return (
        _load_scored_forecasts(spark, data_dir)
        .groupBy("model_name", "fold", "month_end")
        .agg(
            count("*").alias("n_areas"),
            actual_total.alias("actual_total"),
            predicted_total.alias("predicted_total"),
            total_error.alias("total_error"),
            greatest(F.sum(F.abs(residual())), F.abs(total_error)).alias(
                "area_abs_error"
            ),
            (100 * F.abs(try_divide(total_error, actual_total))).alias("error_pct"),
        )
    )


def forecast_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals of each area and model for autocorrelation, skewness and normality."""
    residuals = _load_scored_forecasts(spark, data_dir).withColumn(
        "residual", residual()
    )
    return evaluation.residual_tests(residuals, AREA_MODEL, ["month_end", "fold"])


def naive_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the previous-month and training-median baselines on each area's six folds."""
    predictions = evaluation.baseline_predictions(
        expanding_folds(load_feature_table(spark, data_dir, AREA_KEYS), AREA_KEYS),
        AREA_KEYS,
    )
    metrics = evaluation.fold_metrics(
        predictions, [*AREA_KEYS, "rule_name", "n_train", "n_test"]
    )
    return metrics.select(
        *AREA_KEYS, "fold", "rule_name", "n_train", "n_test", *SCORE_NAMES
    )
