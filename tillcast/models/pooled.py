"""A pooled gradient-boosted tree model for all series, trained with absolute loss using distributed MLlib.

With absolute loss, MLlib changes a prediction by at most the learning rate per tree. That is negligible for
amounts in the thousands, and series differ in scale by a factor of 1,000. Each row is therefore normalized by its
recent sales: the label and quantity features are divided by that scale, which is also the sample weight. The two
cancel out, so the loss is still the absolute error in currency units, and the same trees fit series of any scale.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log2,
    map_from_arrays,
    rint,
    struct,
    when,
)

from tillcast.functions.scores import residual
from tillcast.models.settings import BoostingSettings, TreeLimits
from tillcast.operators.columns import Keys, melt_numbers, require_columns
from tillcast.operators.features import (
    LAG_FEATURES,
    MODEL_FEATURES,
    QUANTITY_FEATURES,
    advance_history_features,
)
from tillcast.operators.folds import CalendarFold
from tillcast.operators.quantiles import quantile, summarize
from tillcast.session import map_concurrently
from tillcast.workspace import ensure_shared_folder

POOLED_SETTINGS = BoostingSettings(n_estimators=10, learning_rate=0.25, max_depth=4)

# Number of trees between MLlib checkpoints, which truncate the lineage of the intermediate predictions.
CHECKPOINT_INTERVAL = 25

# A row's scale is an integer: typical monthly sales add _TYPICAL_SCALE to a minimum that covers inactive series.
_TYPICAL_SCALE = 16
_MIN_SCALE = 4

# Integer weights and labels quantized to binary fractions make sums exact, so task order cannot change a split.
_LABEL_RESOLUTION = 256

_SMALL_PARTITION_ROWS = 15_000
_MAX_SMALL_PARTITIONS = 8
_LARGE_PARTITION_ROWS = 250_000


def _rescale_rows(
    df: DataFrame, features: Sequence[str], typical_sales: float
) -> DataFrame:
    """Add the row scale (``_size``), feature vector (``_features``) and sales per label unit (``_unit``).

    ``_unit`` is half of recent sales, roughly the residual after the first tree. Lag features are not scaled:
    normalized by their own mean, a high-volume series in a seasonal dip would look like one being discontinued.
    """
    lags = [F.abs(name) for name in features if name in LAG_FEATURES]
    recent_sales = sum(lags, lit(0.0)) / max(len(lags), 1)
    scale = col("_size")
    feature_cols = [
        col(name) / (scale if name in QUANTITY_FEATURES else 1) for name in features
    ]
    with_scale_df = df.withColumn(
        "_size", rint(recent_sales / typical_sales * _TYPICAL_SCALE) + _MIN_SCALE
    )
    unit = scale * (typical_sales / _TYPICAL_SCALE / 2)
    return with_scale_df.withColumns(
        {"_features": array_to_vector(array(*feature_cols)), "_unit": unit}
    )


class PooledModel(NamedTuple):
    """A fitted GBT model with its feature names, training-time scaling parameter and last training month."""

    trees: GBTRegressionModel
    features: list[str]
    typical_sales: float
    last_training_month: date

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column in currency units."""
        scored_df = self.trees.transform(
            _rescale_rows(df, self.features, self.typical_sales)
        )
        return scored_df.select(
            *df.columns, (col("_prediction") * col("_unit")).alias("predicted")
        )


def repartition_deterministically(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Hash-partition and sort by ``columns`` so that training is independent of input order and cluster size."""
    n_small_partitions = min(
        math.ceil(n_rows / _SMALL_PARTITION_ROWS), _MAX_SMALL_PARTITIONS
    )
    n_partitions = max(2, n_small_partitions, math.ceil(n_rows / _LARGE_PARTITION_ROWS))
    return df.repartition(n_partitions, *columns).sortWithinPartitions(*columns)


def fit_pooled(
    train_df: DataFrame,
    keys: Keys,
    settings: BoostingSettings,
    features: Sequence[str] = MODEL_FEATURES,
    limits: TreeLimits = TreeLimits(),
) -> PooledModel:
    """Fit a pooled model to predict ``sales``. ``train_df`` must be a non-empty, materialized feature table."""
    require_columns(train_df.drop("sales"), features, "the features")
    ensure_shared_folder(train_df.sparkSession)
    stats_df = train_df.agg(
        count("*"), avg(log2(1 + F.abs("sales"))), F.max("month_end")
    )
    n_rows, mean_log_sales, last_month = stats_df.first()
    typical_sales = 2.0 ** round(mean_log_sales)
    df = _rescale_rows(
        repartition_deterministically(train_df, [*keys, "month_end"], n_rows),
        features,
        typical_sales,
    )
    label = rint(col("sales") / col("_unit") * _LABEL_RESOLUTION) / _LABEL_RESOLUTION
    regressor = GBTRegressor(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_size",
        predictionCol="_prediction",
        lossType="absolute",
        maxIter=settings.n_estimators,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        seed=settings.random_state % 2**63,
        maxBins=limits.max_bins,
        minInstancesPerNode=limits.min_leaf_rows,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )
    return PooledModel(
        regressor.fit(df.withColumn("_label", label)),
        list(features),
        typical_sales,
        last_month,
    )


def predict(model: PooledModel | None, df: DataFrame) -> DataFrame:
    """Rename ``sales`` to ``actual`` and add ``predicted``. Return an empty DataFrame if ``model`` is None."""
    labeled_df = df.withColumnRenamed("sales", "actual")
    return (
        model.transform(labeled_df)
        if model
        else labeled_df.withColumn("predicted", lit(0.0)).limit(0)
    )


def pooled_backtest(
    features_df: DataFrame,
    keys: Keys,
    folds: Sequence[CalendarFold],
    settings: BoostingSettings,
    features: Sequence[str] = MODEL_FEATURES,
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Train one model per fold concurrently and return the scored test rows with their ``fold`` number."""

    def run_fold(fold: CalendarFold) -> DataFrame:
        model = fit_pooled(
            features_df.filter(fold.is_train), keys, settings, features, limits
        )
        return predict(model, features_df.filter(fold.is_test)).withColumn(
            "fold", lit(fold.number)
        )

    empty_df = predict(None, features_df).withColumn("fold", lit(0))
    return reduce(
        DataFrame.unionByName,
        map_concurrently(features_df.sparkSession, run_fold, folds),
        empty_df,
    )


def feature_medians(
    train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> dict[str, float]:
    """Return the exact median of each feature."""
    return dict(
        summarize(
            melt_numbers(train_df, [], features),
            ["column_name"],
            "value",
            quantile(0.5),
        ).collect()
    )


def masking_importance(
    model: PooledModel, test_df: DataFrame, mask_values: dict[str, float]
) -> DataFrame:
    """Compute the change in test MAE when each feature is replaced by its value in ``mask_values``."""
    masked_feature = col("masked")
    variants = ["", *model.features]
    masked_df = test_df.withColumn("masked", explode(lit(variants))).withColumns(
        {
            name: when(masked_feature == name, mask_values[name]).otherwise(col(name))
            for name in model.features
        }
    )
    # A single aggregation sums all errors in the same order, so an unused feature scores exactly 0.
    baseline_mae, *masked_maes = (
        avg(when(masked_feature == name, col("error"))) for name in variants
    )
    return (
        predict(model, masked_df)
        .withColumn("error", F.abs(residual()))
        .agg(
            count_if(masked_feature == "").alias("n_test"),
            baseline_mae.alias("model_mae"),
            map_from_arrays(lit(model.features), array(*masked_maes)).alias("errors"),
        )
        .select(explode("errors").alias("feature", "masked_mae"), "n_test", "model_mae")
        .select("feature", "n_test", "model_mae", "masked_mae")
        .withColumn("mae_increase", col("masked_mae") - col("model_mae"))
    )


def recursive_forecast(
    model: PooledModel, coming: DataFrame, keys: Keys, steps: int
) -> DataFrame:
    """Forecast ``steps`` months ahead, feeding each prediction back as the next step's lag.

    ``coming`` holds the next month's feature row for each series. Each step is stored as a column of that row,
    so the recursion runs in a single pass without a shuffle.
    """
    state_df = coming
    for horizon in range(1, steps + 1):
        step_result = struct(
            lit(horizon).alias("horizon"),
            "month_end",
            "trend",
            "sales_lag_1",
            "predicted",
        )
        updates = {
            f"_step_{horizon}": step_result,
            **advance_history_features(col("predicted")),
        }
        state_df = model.transform(state_df).withColumns(updates).drop("predicted")
    return state_df.select(
        *keys, inline(array(*(f"_step_{horizon}" for horizon in range(1, steps + 1))))
    )
