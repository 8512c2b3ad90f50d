"""Two-stage company-wide forecast pipeline: preprocessing (order lines to features) and modelling (features to scores)."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, avg, col, isnull, lit, when

from tillcast.functions.scores import SCORE_NAMES
from tillcast.models.comparison import compare_families
from tillcast.models.series_boosting import boosted_backtest
from tillcast.models.settings import BoostingSettings, StoppingRule
from tillcast.operators.evaluation import fold_metrics, with_training_median
from tillcast.operators.features import (
    HISTORY_FEATURES,
    SOURCE_COLUMNS,
    has_all_lags,
    monthly_features,
    with_history_features,
)
from tillcast.operators.folds import N_FOLDS, TEST, TRAIN, expanding_folds
from tillcast.plans.inputs import (
    load_company_daily_totals,
    load_feature_table,
    load_monthly_category_pivot,
)
from tillcast.sources.exports import load_exports
from tillcast.sources.settings import load_settings
from tillcast.sources.stage_files import (
    read_features_csv,
    read_metrics_json,
    write_features_csv,
    write_metrics_json,
)
from tillcast.sources.tables import COMPANY_KEYS, read_table
from tillcast.workspace import (
    are_outputs_up_to_date,
    resolve_job_folder,
    materialize,
    save_table,
)

logger = logging.getLogger(__name__)

_CHART_COLUMNS = ("month_end", "n_train", "actual", "predicted")


@dataclass(frozen=True)
class Run:
    """A pipeline run whose outputs are stored under ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def named(
        cls, spark: SparkSession, output_dir: str | None, run_id: str | None
    ) -> "Run":
        """Return the run for ``run_id``, generating a new id if none is given."""
        run = cls(
            spark,
            f"{resolve_job_folder(spark, 'runs', output_dir)}/{run_id or uuid.uuid4().hex}",
        )
        logger.info("The run's outputs are in %s.", run.folder)
        return run

    def has(self, *outputs: str) -> bool:
        """Return whether ``outputs`` were fully written in the given order. An interrupted rerun leaves stale outputs."""
        return are_outputs_up_to_date(
            self.spark, *(f"{self.folder}/{output}" for output in outputs)
        )

    def features(self) -> DataFrame:
        """Read the saved monthly features."""
        return read_features_csv(self.spark, f"{self.folder}/features")

    def predictions(self) -> DataFrame:
        """Read the saved actuals and predictions for the test months."""
        return self.spark.read.parquet(f"{self.folder}/predictions")

    def scores(self) -> DataFrame:
        """Read the saved evaluation metrics."""
        return read_metrics_json(self.spark, f"{self.folder}/scores")

    def last_fold(self) -> DataFrame:
        """Return the last fold of the saved features. Only its scores are saved, so no other fold needs fitting."""
        return expanding_folds(self.features(), COMPANY_KEYS).filter(
            col("fold") == N_FOLDS
        )

    def save_features(self, lines_df: DataFrame) -> None:
        """Compute monthly features from ``lines_df`` and overwrite the saved features."""
        write_features_csv(
            monthly_features(lines_df, COMPANY_KEYS), f"{self.folder}/features"
        )

    def preprocess(self, data_dir: str) -> None:
        """Run the first stage: validate the raw exports and save features built from the accepted records."""
        files_df = read_table(self.spark, data_dir, "export_files")
        self.save_features(
            load_exports(files_df, f"{self.folder}/records", SOURCE_COLUMNS)
        )

    def model(self, data_dir: str) -> None:
        """Run the second stage: backtest on the saved features, then save the chart data followed by the scores."""
        settings = load_settings(self.spark, data_dir)
        predictions_df = boosted_backtest(self.last_fold(), COMPANY_KEYS, settings)
        chart_df = predictions_df.withColumn(
            "chart_name", lit(settings.result_graphname)
        )
        saved_df = save_table(chart_df, f"{self.folder}/predictions")
        write_metrics_json(
            fold_metrics(saved_df, COMPANY_KEYS).drop("fold"), f"{self.folder}/scores"
        )

    def resume(self, data_dir: str, stop_after_features: bool = False) -> None:
        """Run the incomplete stages, leaving the outputs of completed stages unchanged."""
        if not self.has("features"):
            self.preprocess(data_dir)
        if not stop_after_features and not self.has(
            "features", "predictions", "scores"
        ):
            self.model(data_dir)


def _summarize_folds(folds_df: DataFrame) -> DataFrame:
    """Return each company-wide fold's test period, total test sales and training-median baseline MAE."""
    test_df = with_training_median(folds_df, COMPANY_KEYS).filter(col("role") == TEST)
    return test_df.groupBy("fold").agg(
        F.min("month_end").alias("first_test_month"),
        F.max("month_end").alias("last_test_month"),
        F.max("n_train").alias("n_train"),
        F.max("n_test").alias("n_test"),
        F.sum("sales").alias("actual_total"),
        avg(F.abs(col("sales") - col("train_median"))).alias("baseline_mae"),
    )


def preprocess_export_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the company-wide monthly feature file from the raw exports and return the rows read back from it."""
    run = Run(spark, resolve_job_folder(spark, "preprocess", output_dir))
    run.preprocess(data_dir)
    return run.features()


def forecast_from_saved_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save company-wide features from the order lines, run the model stage on them and return the test predictions."""
    run = Run(spark, resolve_job_folder(spark, "forecast", output_dir))
    run.save_features(load_company_daily_totals(spark, data_dir))
    run.model(data_dir)
    return run.predictions().select(*_CHART_COLUMNS)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run both stages, from the raw exports to the saved scores, overwriting any existing outputs of ``run_id``.

    Returns the last fold's saved scores alongside the training-median baseline. The result is empty if there are
    fewer than seven months of features.
    """
    run = Run.named(spark, output_dir, run_id)
    run.preprocess(data_dir)
    run.model(data_dir)
    saved_scores = run.scores().first() or dict.fromkeys(SCORE_NAMES)
    score_columns = {
        name: lit(saved_scores[name]).cast("double") for name in SCORE_NAMES
    }
    return _summarize_folds(run.last_fold()).drop("fold").withColumns(score_columns)


def resume_run_from_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Resume an interrupted run from its saved features and return every month with its role and prediction.

    If the run does not exist yet, it is first run through the preprocessing stage and stopped. Resuming does not
    reread the exports, and resuming a completed run is a no-op.
    """
    interrupted_run = Run.named(spark, output_dir, run_id)
    interrupted_run.resume(data_dir, stop_after_features=True)
    run = Run(spark, interrupted_run.folder)
    run.resume(data_dir)
    role = when(isnull("predicted"), TRAIN).otherwise(TEST)
    monthly_df = run.features().join(
        run.predictions().select("month_end", "predicted"), "month_end", "left"
    )
    return monthly_df.select(
        "month_end", role.alias("role"), col("sales").alias("actual"), "predicted"
    )


def backtest_fixed_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest the full-size model (3,500 trees of depth 19) on six company-wide folds and average the RMSE.

    The last fold's monthly actuals and predictions are saved as ``predictions``.
    """
    folds_df = materialize(
        expanding_folds(load_feature_table(spark, data_dir, COMPANY_KEYS), COMPANY_KEYS)
    )
    predictions_df = materialize(boosted_backtest(folds_df, COMPANY_KEYS, settings))
    chart_df = predictions_df.filter(col("fold") == N_FOLDS).select(*_CHART_COLUMNS)
    save_table(
        chart_df, f"{resolve_job_folder(spark, 'backtest', output_dir)}/predictions"
    )
    summary_df = _summarize_folds(folds_df).select(
        "fold", "n_train", "n_test", "first_test_month", "baseline_mae"
    )
    scores_df = summary_df.join(fold_metrics(predictions_df, COMPANY_KEYS), "fold")
    return scores_df.withColumn("mean_rmse", avg("rmse").over(Window.partitionBy()))


def backtest_all_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest company sales with one quantity feature per sub-category in the data, to support any product catalogue.

    The first stage saves ``features``, the second stage's only source of monthly rows and feature names. Saves the
    last fold's ``scores`` and returns the test predictions of all six folds.
    """
    folder = resolve_job_folder(spark, "category_backtest", output_dir)
    monthly_df = with_history_features(
        load_monthly_category_pivot(spark, data_dir), COMPANY_KEYS
    ).filter(has_all_lags())
    features_df = save_table(monthly_df, f"{folder}/features")
    feature_names = features_df.drop("month_end", "sales").columns
    backtest_df = boosted_backtest(
        expanding_folds(features_df, COMPANY_KEYS),
        COMPANY_KEYS,
        load_settings(spark, data_dir),
        feature_names,
    )
    predictions_df = materialize(backtest_df)
    write_metrics_json(
        fold_metrics(predictions_df.filter(col("fold") == N_FOLDS), COMPANY_KEYS).drop(
            "fold"
        ),
        f"{folder}/scores",
    )
    quantities = array(
        *(name for name in feature_names if name not in HISTORY_FEATURES)
    ).cast("array<bigint>")
    return predictions_df.join(features_df, "month_end").select(
        "month_end",
        "fold",
        "n_train",
        lit(len(feature_names)).alias("n_features"),
        aggregate(
            quantities, lit(0).cast("bigint"), lambda acc, quantity: acc + quantity
        ).alias("quantity"),
        "actual",
        "predicted",
    )


def company_family_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings | None = None,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Compare both boosting variants and the ARIMA regression on three folds of the company-wide series.

    If ``settings`` is omitted, absolute-error boosting uses the same settings as the two-stage pipeline.
    """
    folds_df = expanding_folds(
        load_feature_table(spark, data_dir, COMPANY_KEYS), COMPANY_KEYS, n_folds=3
    )
    return compare_families(
        folds_df, COMPANY_KEYS, settings or load_settings(spark, data_dir), rule
    )
