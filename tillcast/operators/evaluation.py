"""Evaluation of predictions, given as rows of (keys, ``fold``, ``month_end``, ``actual``, ``predicted``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    median,
    when,
)

from tillcast.functions.dates import month_end
from tillcast.functions.numeric import finite_or_null, square
from tillcast.functions.scores import SCORE_NAMES, error_metrics, mae
from tillcast.functions.tails import chi_squared_tail
from tillcast.operators.columns import Keys, melt
from tillcast.operators.folds import TEST, TRAIN
from tillcast.operators.ordering import head_rows, latest_rows

# Deduplication key and version ordering for logged predictions.
FORECAST_KEY = ("postal_code", "model_name", "fold", "month_end")
FORECAST_VERSION = ("issued_at", "forecast_id")

# Errors that are equal when rounded to this many decimals count as a tie.
TIE_DECIMALS = 6


def get_latest_forecasts(forecast_log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each logged prediction.

    Non-finite predictions become null rather than falling back to an older version.
    """
    latest = latest_rows(forecast_log, FORECAST_KEY, FORECAST_VERSION, *aggregates)
    return latest.withColumn("predicted", finite_or_null("predicted"))


def with_actuals(predictions: DataFrame, totals: DataFrame, keys: Keys) -> DataFrame:
    """Add the month's sales (0 if missing) as the decimal ``exact_actual`` and the double ``actual``."""
    actuals = totals.select(
        *keys, col("month_end").alias("_month"), col("sales").alias("exact_actual")
    )
    exact_actual = coalesce("exact_actual", lit(0))
    return (
        predictions.withColumn("_month", month_end("month_end"))
        .join(actuals, [*keys, "_month"], "left")
        .withColumns(
            {"exact_actual": exact_actual, "actual": exact_actual.cast("double")}
        )
        .drop("_month")
    )


def last_fold(scored: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of each series' last fold."""
    fold_rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("fold")))
    return (
        scored.withColumn("_from_last", fold_rank)
        .filter(col("_from_last") == 1)
        .drop("_from_last")
    )


def fold_metrics(scored: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Compute any extra ``aggregates``, followed by ``mae``, ``mape_pct`` and ``rmse``, per series and fold."""
    return scored.groupBy(*keys, "fold").agg(*aggregates, *error_metrics())


def last_fold_metrics(scored: DataFrame, keys: Keys) -> DataFrame:
    """Return the metrics for each series' last fold, the one closest to production use."""
    return last_fold(fold_metrics(scored, keys), keys)


def mean_fold_metrics(metrics: DataFrame, keys: Keys) -> DataFrame:
    """Average each metric across folds, weighting folds equally regardless of size and ignoring nulls."""
    means = [avg(name).alias(f"mean_{name}") for name in SCORE_NAMES]
    return metrics.groupBy(*keys).agg(count("*").alias("n_folds"), *means)


def filter_common_months(scored: DataFrame, keys: Keys, model_col: str) -> DataFrame:
    """Keep the predictions for the (fold, month) pairs that all of a series' ``n_models`` models predicted."""
    period_keys = [*keys, "fold", "month_end"]
    model_counts = scored.groupBy(*keys).agg(
        count_distinct(model_col).alias("n_models")
    )
    coverage = scored.groupBy(*period_keys).agg(count("*").alias("n_models"))
    return scored.join(coverage.join(model_counts, [*keys, "n_models"]), period_keys)


def best_models(scored: DataFrame, keys: Keys, model_col: str) -> DataFrame:
    """Return each series' top two models by MAE on the months all models predicted, breaking ties by name."""
    errors = (
        filter_common_months(scored, keys, model_col)
        .groupBy(*keys, "n_models", model_col)
        .agg(count("*").alias("n_shared"), mae().alias("mae"))
    )
    top_models = head_rows(
        errors, keys, [F.round("mae", TIE_DECIMALS), model_col], 2, "place"
    )
    pivot_cols = [
        F.max(when(col("place") == rank, col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in enumerate(("best", "second"), 1)
        for column, suffix in ((model_col, "model"), ("mae", "mae"))
    ]
    return top_models.groupBy(*keys, "n_models", "n_shared").agg(*pivot_cols)


def with_training_median(folds: DataFrame, keys: Keys) -> DataFrame:
    """Add ``train_median``, the interpolated median sales of the fold's training months."""
    training_sales = when(col("role") == TRAIN, col("sales"))
    return folds.withColumn(
        "train_median", median(training_sales).over(Window.partitionBy(*keys, "fold"))
    )


def baseline_predictions(folds: DataFrame, keys: Keys) -> DataFrame:
    """Predict each test month with the ``last_month`` and ``train_median`` baselines, labelled by ``rule_name``."""
    test_df = (
        with_training_median(folds, keys)
        .filter(col("role") == TEST)
        .withColumnRenamed("sales", "actual")
    )
    rules = {"last_month": col("sales_lag_1"), "train_median": col("train_median")}
    return melt(
        test_df,
        [*keys, "fold", "month_end", "n_train", "n_test", "actual"],
        rules,
        "rule_name",
        "predicted",
    )


def residual_tests(
    residuals: DataFrame, keys: Keys, order_by: Keys, min_range: float = 1e-6
) -> DataFrame:
    """Compute the lag-1 Ljung-Box test, skewness, kurtosis and Jarque-Bera test of ``residual`` per series.

    Series with fewer than three residuals, or a residual range of at most ``min_range``, are omitted.
    """
    centred = col("centred")
    moments = (
        residuals.withColumn(
            "centred", col("residual") - avg("residual").over(Window.partitionBy(*keys))
        )
        .withColumn(
            "previous", lag(centred).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            (F.max("residual") - F.min("residual")).alias("range"),
            (F.sum(centred * col("previous")) / count("*")).alias("neighbours"),
            *(avg(F.pow(centred, power)).alias(f"m{power}") for power in (2, 3, 4)),
        )
    )
    n, m2 = col("n"), col("m2")
    ljung_box = square(col("neighbours") / m2) * n * (n + 2) / (n - 1)
    skewness = col("m3") / F.pow(m2, 1.5)
    kurtosis = col("m4") / square(m2)
    jarque_bera = n / 6 * (square(skewness) + square(kurtosis - 3) / 4)
    return moments.filter((n >= 3) & (col("range") > min_range)).select(
        *keys,
        n,
        ljung_box.alias("ljung_box"),
        chi_squared_tail(ljung_box, 1).alias("ljung_box_p"),
        skewness.alias("skewness"),
        kurtosis.alias("kurtosis"),
        jarque_bera.alias("jarque_bera"),
        chi_squared_tail(jarque_bera, 2).alias("jarque_bera_p"),
    )
