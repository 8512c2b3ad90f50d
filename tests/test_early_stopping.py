"""Tests that early stopping trains the same trees as MLlib and none beyond the stopping round."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tillcast.models.early_stopping import fit_with_early_stopping
from tillcast.models.settings import StoppingRule
from tillcast.operators.features import MODEL_FEATURES


def make_random_feature_rows(spark, path, n_rows, signal):
    """Generate synthetic feature rows whose sales are noise plus ``signal`` times a function of the features."""
    rng = np.random.default_rng(n_rows)
    pdf = pd.DataFrame(
        rng.lognormal(size=(n_rows, len(MODEL_FEATURES))), columns=MODEL_FEATURES
    )
    pdf = pdf.astype({"qty_chairs": int, "trend": int})
    sales = signal * (pdf.qty_chairs * pdf.sales_lag_1 + pdf.trend) + rng.lognormal(
        size=n_rows
    )
    pdf.assign(sales=sales).to_parquet(path)
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features")
    return assembler.transform(spark.read.parquet(str(path)))


def test_no_tree_is_trained_twice_or_after_stopping(spark, tmp_path):
    train_df, test_df = (
        make_random_feature_rows(spark, tmp_path / str(n_rows), n_rows, signal=0)
        for n_rows in (200, 100)
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        _, loss_curve = fit_with_early_stopping(
            train_df, test_df, StoppingRule(learning_rate=0.5, patience=4)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    n_levels = 3 * len(loss_curve)
    n_jobs = len(sc.statusTracker().getJobIdsForGroup(str(tmp_path)))
    assert n_levels <= n_jobs <= n_levels + 25


# Small inputs often have tied splits. Large inputs use sampled split thresholds and aggregate across many tasks.
@pytest.mark.parametrize("n_training, n_trees", [(40, 22), (20_000, 4)])
def test_trees_match_mllib(spark, tmp_path, monkeypatch, n_training, n_trees):
    for name, value in {
        "_BLOCK_ROWS": 3000,
        "_TASK_ROWS": 4000,
        "_FAN_IN": 3,
        "_UPDATES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(f"tillcast.models.binned_rows.{name}", value)
    train_df, test_df = (
        make_random_feature_rows(spark, tmp_path / str(n_rows), n_rows, signal=1)
        for n_rows in (n_training, 100)
    )
    model, loss_curve = fit_with_early_stopping(
        train_df, test_df, StoppingRule(max_trees=n_trees)
    )

    # Halve the step size because MLlib fits each tree to the gradient, which is twice the residual.
    mllib_params = {
        "stepSize": 0.05 / 2,
        "maxDepth": 3,
        "minInstancesPerNode": 5,
        "maxBins": 128,
        "seed": 42,
    }
    mllib_model = GBTRegressor(labelCol="sales", maxIter=n_trees, **mllib_params).fit(
        train_df
    )
    assert loss_curve == pytest.approx(
        list(mllib_model.evaluateEachIteration(test_df, "squared")), rel=1e-10
    )
    scored_pdf = model.transform(test_df).select("sales", "prediction").toPandas()
    assert np.mean((scored_pdf.sales - scored_pdf.prediction) ** 2) == pytest.approx(
        min(loss_curve), rel=1e-10
    )
