"""Gradient-boosted tree models pooled across all delivery areas.

All areas use the same calendar-month fold boundaries, so one area's test months cannot leak into another's predictions.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tillcast.functions.scores import mae, rmse
from tillcast.models.early_stopping import early_stopped_backtest
from tillcast.models.pooled import (
    POOLED_SETTINGS,
    feature_medians,
    fit_pooled,
    masking_importance,
    pooled_backtest,
    predict,
    recursive_forecast,
)
from tillcast.models.settings import BoostingSettings, StoppingRule, TreeLimits
from tillcast.operators.evaluation import (
    fold_metrics,
    last_fold_metrics,
    mean_fold_metrics,
)
from tillcast.operators.features import (
    HISTORY_FEATURES,
    N_LAGS,
    next_month_features,
    has_all_lags,
    with_history_features,
)
from tillcast.operators.folds import calendar_folds, holdout_fold
from tillcast.operators.monthly import resample_monthly
from tillcast.operators.quantiles import quantile, summarize
from tillcast.plans.inputs import load_feature_table, load_order_totals
from tillcast.session import map_concurrently, run_concurrently
from tillcast.sources.model_store import load_model, save_model
from tillcast.sources.settings import load_all_settings
from tillcast.sources.stage_files import write_metrics_json
from tillcast.sources.tables import AREA_KEYS, COMPANY_KEYS
from tillcast.workspace import resolve_job_folder, materialize, save_report, save_table

HELD_OUT_MONTHS = 6

_SWEEP_SCHEMA = (
    "settings_name string, is_valid boolean, n_estimators int, learning_rate double, max_depth int, "
    "n_train bigint, n_test bigint, mae double, rmse double, is_best boolean"
)
_IMPORTANCE_SCHEMA = "feature string, n_test bigint, model_mae double, masked_mae double, mae_increase double"
_FORECAST_SCHEMA = "postal_code bigint, horizon int, month_end date, trend bigint, sales_lag_1 double, predicted double"


def _load_area_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the area feature table and checkpoint it, because training scans it many times."""
    return materialize(load_feature_table(spark, data_dir, AREA_KEYS))


def fit_pooled_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: BoostingSettings = POOLED_SETTINGS,
    limits: TreeLimits = TreeLimits(),
    held_out_months: int = 0,
) -> DataFrame:
    """Train and save a pooled model, and return its training MAE per area alongside a global-median baseline.

    The latest ``held_out_months`` are excluded from training so that the saved model can be evaluated on them.
    """
    features_df = _load_area_features(spark, data_dir)
    if held_out_months:
        fold = holdout_fold(features_df, held_out_months)
        features_df = (
            features_df.filter(fold.is_train) if fold else features_df.limit(0)
        )
    model, (median,) = run_concurrently(
        spark,
        lambda: (
            None
            if features_df.isEmpty()
            else fit_pooled(features_df, AREA_KEYS, settings, limits=limits)
        ),
        lambda: summarize(features_df, COMPANY_KEYS, "sales", quantile(0.5)).first(),
    )
    if model:
        save_model(
            spark,
            model,
            settings,
            limits,
            resolve_job_folder(spark, "models", output_dir),
            run_id or uuid.uuid4().hex,
        )
    baseline_mae = avg(F.abs(col("actual") - median))
    by_area = predict(model, features_df).groupBy(*AREA_KEYS)
    return by_area.agg(
        count("*").alias("n_rows"),
        baseline_mae.alias("baseline_mae"),
        mae().alias("train_mae"),
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: BoostingSettings = POOLED_SETTINGS,
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Load the model saved under ``run_id``, score the latest six months, and write ``predictions``.

    Without a run ID, a model is first trained on the earlier months and saved under a new ID. A model trained on
    any of the six holdout months is rejected, since the data leakage would understate its error.
    """
    job_dir = resolve_job_folder(spark, "models", output_dir)
    features_df = _load_area_features(spark, data_dir)
    output_cols = [*AREA_KEYS, "month_end", "actual", "predicted"]
    fold = holdout_fold(features_df, HELD_OUT_MONTHS)
    if fold is None:
        return predict(None, features_df).select(*output_cols)
    if run_id is None:
        run_id = uuid.uuid4().hex
        fitted_model = fit_pooled(
            features_df.filter(fold.is_train), AREA_KEYS, settings, limits=limits
        )
        save_model(spark, fitted_model, settings, limits, job_dir, run_id)
    model = load_model(spark, job_dir, run_id)
    if (
        model.last_training_month is None
        or model.last_training_month >= fold.first_test_month
    ):
        raise ValueError(
            f"Model {run_id!r} was trained up to {model.last_training_month or 'an unknown month'}, "
            f"so it cannot score the months from {fold.first_test_month} on."
        )
    predictions = predict(model, features_df.filter(fold.is_test))
    return save_table(
        predictions.select(*output_cols), f"{job_dir}/{run_id}/predictions"
    )


def pooled_area_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Backtest the pooled model on six expanding-window calendar folds and return all test predictions.

    Writes per-fold metrics to ``fold_scores`` and each area's last-fold metrics to ``area_scores``.
    """
    job_dir = resolve_job_folder(spark, "pooled_backtest", output_dir)
    features_df = _load_area_features(spark, data_dir)
    backtest_df = pooled_backtest(
        features_df, AREA_KEYS, calendar_folds(features_df), settings
    )
    predictions = materialize(
        backtest_df.select(*AREA_KEYS, "month_end", "fold", "actual", "predicted")
    )
    write_metrics_json(
        fold_metrics(predictions, COMPANY_KEYS), f"{job_dir}/fold_scores"
    )
    write_metrics_json(
        last_fold_metrics(predictions, AREA_KEYS), f"{job_dir}/area_scores"
    )
    return predictions


def backtest_without_quantities(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = HISTORY_FEATURES,
    settings: BoostingSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Backtest the last fold using only features known before the month starts: lags, seasonality and trend."""
    features_df = _load_area_features(spark, data_dir)
    predictions = pooled_backtest(
        features_df, AREA_KEYS, calendar_folds(features_df)[-1:], settings, features
    )
    return predictions.select(*AREA_KEYS, "month_end", "actual", "predicted")


def early_stopping_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Backtest squared-error boosting on three calendar folds, with early stopping on each fold's test RMSE.

    Writes per-fold metrics to ``fold_scores`` and their unweighted means to ``mean_scores``.
    """
    job_dir = resolve_job_folder(spark, "early_stopping", output_dir)
    features_df = _load_area_features(spark, data_dir)
    predictions = early_stopped_backtest(
        features_df, AREA_KEYS, calendar_folds(features_df, n_folds=3), rule
    )
    metrics = fold_metrics(
        predictions, COMPANY_KEYS, F.max("best_round").alias("best_round")
    )
    write_metrics_json(metrics, f"{job_dir}/fold_scores")
    save_report(mean_fold_metrics(metrics, COMPANY_KEYS), f"{job_dir}/mean_scores")
    return predictions


def settings_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Backtest each valid settings file on the last fold and flag the one with the lowest MAE.

    The files do not specify bins or leaf sizes, so all runs share the same ``limits``. Invalid files still appear
    in the result, and their validation errors are written to ``rejected_settings``.
    """
    valid_settings, validation_errors = load_all_settings(spark, data_dir)
    rejected_df = spark.createDataFrame(
        list(validation_errors.items()), "settings_name string, reason string"
    )
    save_report(
        rejected_df,
        f"{resolve_job_folder(spark, 'settings_sweep', output_dir)}/rejected_settings",
    )
    features_df = _load_area_features(spark, data_dir)
    n_rows = features_df.count()
    last_fold = calendar_folds(features_df)[-1:]

    def evaluate_settings(settings: BoostingSettings) -> dict[str, object]:
        predictions = pooled_backtest(
            features_df, AREA_KEYS, last_fold, settings, limits=limits
        )
        metrics = predictions.agg(
            count("*").alias("n_test"), mae().alias("mae"), rmse().alias("rmse")
        ).first()
        return {
            **vars(settings),
            "n_train": n_rows - metrics.n_test,
            **metrics.asDict(),
        }

    results = dict(
        zip(
            valid_settings,
            map_concurrently(spark, evaluate_settings, valid_settings.values()),
        )
    )
    best_name = (
        min(results, key=lambda name: (results[name]["mae"], name), default=None)
        if last_fold
        else None
    )
    rows = [
        {
            "settings_name": name,
            "is_valid": name in valid_settings,
            "is_best": name == best_name,
            **results.get(name, {}),
        }
        for name in [*valid_settings, *validation_errors]
    ]
    return spark.createDataFrame(rows, _SWEEP_SCHEMA)


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = POOLED_SETTINGS
) -> DataFrame:
    """Compute feature importance as the increase in last-fold MAE when a feature is replaced by its training median.

    Unused features score exactly 0. The six lags always count as used, whether or not a tree splits on them,
    because the model scales every row by their mean.
    """
    features_df = _load_area_features(spark, data_dir)
    folds = calendar_folds(features_df)
    if not folds:
        return spark.createDataFrame([], _IMPORTANCE_SCHEMA)
    train_df = features_df.filter(folds[-1].is_train)
    test_df = features_df.filter(folds[-1].is_test)
    model, medians = run_concurrently(
        spark,
        lambda: fit_pooled(train_df, AREA_KEYS, settings),
        lambda: feature_medians(train_df),
    )
    return masking_importance(model, test_df, medians)


def recursive_area_forecast(
    spark: SparkSession,
    data_dir: str,
    steps: int = 6,
    settings: BoostingSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Recursively forecast ``steps`` months ahead for each area with at least seven months of history.

    Every series is extended to the latest month in the data, so closed areas show zero sales after their last order.
    """
    totals = materialize(load_order_totals(spark, data_dir, AREA_KEYS).drop("n_lines"))
    (latest_month,) = totals.agg(F.max("month_end")).first()
    padding_df = (
        totals.select(*AREA_KEYS)
        .distinct()
        .withColumn("month_end", lit(latest_month).cast("date"))
    )
    series = resample_monthly(
        totals.unionByName(padding_df, allowMissingColumns=True), AREA_KEYS
    )
    train_df = materialize(
        with_history_features(series, AREA_KEYS).filter(has_all_lags())
    )
    if train_df.isEmpty():
        return spark.createDataFrame([], _FORECAST_SCHEMA)
    next_month_df = (
        next_month_features(series, AREA_KEYS)
        .drop("basis")
        .filter(col("trend") > N_LAGS)
    )
    return recursive_forecast(
        fit_pooled(train_df, AREA_KEYS, settings, HISTORY_FEATURES),
        next_month_df,
        AREA_KEYS,
        steps,
    )
