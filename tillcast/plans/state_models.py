"""Backtests that fit separate models for each state."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.comparison import compare_families
from tillcast.models.sarimax import sarimax_backtest
from tillcast.models.series_boosting import SERIES_SETTINGS, boosted_backtest
from tillcast.models.settings import BoostingSettings, StoppingRule
from tillcast.operators import evaluation
from tillcast.operators.folds import expanding_folds
from tillcast.plans.inputs import load_feature_table
from tillcast.sources.stage_files import write_metrics_json
from tillcast.sources.tables import STATE_KEYS
from tillcast.workspace import resolve_job_folder, materialize, save_report


def per_state_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = SERIES_SETTINGS,
) -> DataFrame:
    """Backtest absolute-error boosted trees on six folds per state and save each state's last-fold ``scores``."""
    folder = resolve_job_folder(spark, "state_backtest", output_dir)
    backtest_df = boosted_backtest(
        expanding_folds(load_feature_table(spark, data_dir, STATE_KEYS), STATE_KEYS),
        STATE_KEYS,
        settings,
    )
    predictions_df = materialize(
        backtest_df.select(*STATE_KEYS, "month_end", "fold", "actual", "predicted")
    )
    write_metrics_json(
        evaluation.last_fold_metrics(predictions_df, STATE_KEYS), f"{folder}/scores"
    )
    return predictions_df


def state_sarimax_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest SARIMAX (a regression on the features with seasonal ARIMA errors) on three folds per state.

    Folds with fewer than 33 training months get the status ``short`` and no predictions. Saves the scores of the
    fitted folds as ``fold_scores`` and their unweighted means per state as ``mean_scores``.
    """
    folder = resolve_job_folder(spark, "state_sarimax", output_dir)
    backtest_df = sarimax_backtest(
        expanding_folds(
            load_feature_table(spark, data_dir, STATE_KEYS), STATE_KEYS, n_folds=3
        ),
        STATE_KEYS,
    )
    predictions_df = materialize(
        backtest_df.select(
            *STATE_KEYS, "month_end", "fold", "n_train", "status", "actual", "predicted"
        )
    )
    scores_df = evaluation.fold_metrics(
        predictions_df.dropna(subset="predicted"), STATE_KEYS
    )
    write_metrics_json(scores_df, f"{folder}/fold_scores")
    save_report(
        evaluation.mean_fold_metrics(scores_df, STATE_KEYS), f"{folder}/mean_scores"
    )
    return predictions_df


def model_family_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Backtest two boosting variants and the seasonal ARIMA regression on three folds per state.

    Returns one row per state and successfully fitted ``family``, with the unweighted means of its fold scores.
    Families are compared only on the folds that all of them predicted, and ``is_best`` marks the lowest MAE.
    By default both boosting variants run at full size: 3,500 trees of depth 19, and up to 2,000 with early stopping.
    """
    folds_df = expanding_folds(
        load_feature_table(spark, data_dir, STATE_KEYS), STATE_KEYS, n_folds=3
    )
    return compare_families(folds_df, STATE_KEYS, settings, rule)
