"""Tests for pooled models: holdout accuracy, reproducibility, and no leakage of test months into training."""

from statistics import mean, median

import numpy as np
import pytest

from tests import by_hand
from tests.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_sql,
    read_json_output,
)
from tests.tables import (
    to_decimal,
    nth_month_end,
    make_linear_sales_lines,
    write_tables,
)
from tillcast.models import early_stopping
from tillcast.models.early_stopping import fit_with_early_stopping
from tillcast.models.series_boosting import boosted_forecaster
from tillcast.models.settings import BoostingSettings, StoppingRule, TreeLimits
from tillcast.operators.columns import MissingColumns
from tillcast.operators.features import LAG_FEATURES, MODEL_FEATURES
from tillcast.operators.folds import calendar_folds
from tillcast.plans import area_models, inputs_sql
from tillcast.plans.features_sql import AREA_MONTHLY_FEATURES
from tillcast.plans.inputs import load_feature_table
from tillcast.sources.model_store import load_model
from tillcast.sources.tables import AREA_KEYS
from tillcast.workspace import materialize

SMALL_MODEL_SETTINGS = BoostingSettings(n_estimators=3, learning_rate=0.2, max_depth=3)


@pytest.fixture(scope="module")
def table(sample_dir):
    return run_sql(AREA_MONTHLY_FEATURES, sample_dir).to_pylist()


def split(rows, fold=6, n_folds=6, size=None):
    """Return the training and test rows of a calendar fold."""
    months = sorted({row["month_end"] for row in rows})
    size = size or len(months) // (n_folds + 1)
    test_months = months[len(months) - (n_folds + 1 - fold) * size :][:size]
    return [row for row in rows if row["month_end"] < test_months[0]], [
        row for row in rows if row["month_end"] in test_months
    ]


def get_baseline_predictions(predictions, train_rows, test_rows, centre=median):
    """Assert that ``predictions`` covers exactly the test rows, then return constant baseline predictions."""
    assert sorted(
        (row["postal_code"], row["month_end"], row["actual"]) for row in predictions
    ) == sorted(
        (row["postal_code"], row["month_end"], row["sales"]) for row in test_rows
    )
    baseline = centre(row["sales"] for row in train_rows)
    return [{"actual": row["sales"], "predicted": baseline} for row in test_rows]


def mae(rows):
    return by_hand.scores(rows)["MAE"]


def perturb_month(lines, month_index):
    month_end = nth_month_end(month_index)
    overrides = {"sales": to_decimal(99_999), "quantity": 999}
    return [
        (
            {**row, **overrides}
            if row["order_date"]
            == f"{month_end.month}/{month_end.day}/{month_end.year}"
            else row
        )
        for row in lines
    ]


def test_pooled_model_beats_baseline_and_saves_settings(
    spark, sample_dir, table, tmp_path
):
    actual = collect_rows(
        area_models.fit_pooled_boosted_model(spark, sample_dir, str(tmp_path), "first")
    )
    median_sales = median(row["sales"] for row in table)
    expected = [
        {
            "postal_code": area,
            "n_rows": len(rows),
            "baseline_mae": mean(abs(row["sales"] - median_sales) for row in rows),
        }
        for area, rows in group_rows(table, "postal_code").items()
    ]
    total_abs_error = sum(row["n_rows"] * row.pop("train_mae") for row in actual)
    assert_same_rows(actual, expected)
    assert total_abs_error < 0.5 * sum(
        row["n_rows"] * row["baseline_mae"] for row in actual
    )
    (manifest,) = read_json_output(tmp_path / "first" / "manifest")
    assert (manifest["features"], manifest["random_state"]) == (
        list(MODEL_FEATURES),
        42,
    )


def test_saved_model_scores_without_retraining(
    spark, sample_dir, table, tmp_path, monkeypatch
):
    predictions = collect_rows(
        area_models.score_with_saved_model(spark, sample_dir, str(tmp_path))
    )
    assert mae(predictions) < 0.7 * mae(
        get_baseline_predictions(predictions, *split(table, size=6))
    )
    monkeypatch.delattr(area_models, "fit_pooled")
    (run_dir,) = tmp_path.iterdir()
    assert_same_rows(
        area_models.score_with_saved_model(
            spark, sample_dir, str(tmp_path), run_dir.name
        ),
        predictions,
    )
    with pytest.raises(FileNotFoundError, match="unknown"):
        load_model(spark, str(tmp_path), "unknown")


def test_saved_model_rejects_scoring_training_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", order_lines=make_linear_sales_lines(range(1, 4), 30)
    )
    model_dir = str(tmp_path)
    for run_id, holdout_months in {"overlapping": 5, "fair": 6}.items():
        area_models.fit_pooled_boosted_model(
            spark,
            data_dir,
            model_dir,
            run_id,
            SMALL_MODEL_SETTINGS,
            TreeLimits(16, 2),
            holdout_months,
        )
    with pytest.raises(ValueError, match=f"trained up to {nth_month_end(24)}"):
        area_models.score_with_saved_model(spark, data_dir, model_dir, "overlapping")
    assert (
        area_models.score_with_saved_model(spark, data_dir, model_dir, "fair").count()
        == 18
    )
    (manifest,), model = (
        read_json_output(tmp_path / "fair" / "manifest"),
        load_model(spark, model_dir, "fair").trees,
    )
    assert (
        manifest.items()
        >= {
            "last_training_month": str(nth_month_end(23)),
            "max_bins": 16,
            "min_leaf_rows": 2,
        }.items()
    )
    assert (model.getMaxBins(), model.getMinInstancesPerNode()) == (16, 2)


def test_pooled_backtest(spark, sample_dir, table, tmp_path):
    predictions = collect_rows(
        area_models.pooled_area_backtest(spark, sample_dir, str(tmp_path))
    )
    folds = group_rows(predictions, "fold")
    baseline_rows = [
        row
        for fold in range(1, 7)
        for row in get_baseline_predictions(folds[fold], *split(table, fold))
    ]
    assert mae(predictions) < 0.7 * mae(baseline_rows)
    expected_scores = [
        {"fold": fold, **by_hand.scores(rows)} for fold, rows in folds.items()
    ]
    assert_same_rows(read_json_output(tmp_path / "fold_scores"), expected_scores)
    assert len(read_json_output(tmp_path / "area_scores")) == len(
        group_rows(predictions, "postal_code")
    )


def test_backtest_without_quantities(spark, sample_dir, table):
    predictions = collect_rows(
        area_models.backtest_without_quantities(spark, sample_dir)
    )
    assert mae(predictions) < mae(get_baseline_predictions(predictions, *split(table)))


def test_rejects_label_as_feature(spark, awkward_dir):
    with pytest.raises(MissingColumns, match="features: sales"):
        area_models.backtest_without_quantities(spark, awkward_dir, ["trend", "sales"])


def test_predictions_ignore_input_order_and_target_month_data(spark, tmp_path):
    def run_backtest(name, lines):
        data_dir = write_tables(tmp_path / name, order_lines=lines)
        return collect_rows(
            area_models.backtest_without_quantities(
                spark, data_dir, settings=SMALL_MODEL_SETTINGS
            ).drop("actual")
        )

    lines = make_linear_sales_lines(range(1, 6), 34)
    assert_same_rows(
        run_backtest("plain", lines),
        run_backtest("altered", perturb_month(lines, 33)[::-1]),
        0,
    )


def test_early_stopping_beats_training_mean_in_every_fold(
    spark, sample_dir, table, tmp_path
):
    folds = group_rows(
        collect_rows(
            area_models.early_stopping_backtest(spark, sample_dir, str(tmp_path))
        ),
        "fold",
    )
    for fold in (1, 2, 3):
        baseline_rows = get_baseline_predictions(
            folds[fold], *split(table, fold, n_folds=3), centre=mean
        )
        assert (
            by_hand.scores(folds[fold])["rmse"]
            < 0.7 * by_hand.scores(baseline_rows)["rmse"]
        )
        (n_trees,) = {row["best_round"] for row in folds[fold]}
        assert 1 <= n_trees <= 2000
    (mean_scores,) = read_json_output(tmp_path / "mean_scores")
    assert mean_scores["mean_rmse"] == pytest.approx(
        mean(by_hand.scores(rows)["rmse"] for rows in folds.values())
    )


def split_last_third(spark, data_dir):
    features_df = materialize(load_feature_table(spark, data_dir, AREA_KEYS))
    fold = calendar_folds(features_df, n_folds=3)[-1]
    return features_df.filter(fold.is_train), features_df.filter(fold.is_test)


def test_early_stopping_accuracy_is_independent_of_partition_count(
    spark, sample_dir, table
):
    settings, (train_df, test_df) = StoppingRule(
        learning_rate=0.2, max_trees=25
    ), split_last_third(spark, sample_dir)
    mse_2_parts, mse_16_parts = (
        fit_with_early_stopping(train_df.repartition(n), test_df, settings).test_errors
        for n in (2, 16)
    )
    assert np.sqrt(mse_16_parts) == pytest.approx(np.sqrt(mse_2_parts), rel=0.01)

    train_rows, test_rows = split(table, 3, n_folds=3)
    features = np.array(
        [[row[name] for row in train_rows + test_rows] for name in MODEL_FEATURES]
    )
    local_forecaster = boosted_forecaster(
        BoostingSettings(25, settings.learning_rate, 3), "squared"
    )
    errors = local_forecaster(
        features, np.array([row["sales"] for row in train_rows])
    ) - [row["sales"] for row in test_rows]
    assert np.sqrt(min(mse_16_parts)) < 1.1 * np.sqrt(np.mean(errors**2))


def test_best_round_minimizes_loss_and_is_used_for_predictions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(early_stopping, "_FIRST_PATIENCES", 1)
    data_dir = write_tables(
        tmp_path, order_lines=make_linear_sales_lines(range(1, 9), 30)
    )
    settings = StoppingRule(learning_rate=0.6, patience=3)
    model, loss_curve = fit_with_early_stopping(
        *split_last_third(spark, data_dir), settings
    )
    assert (
        model.getNumTrees
        == np.argmin(loss_curve) + 1
        == len(loss_curve) - settings.patience
    )
    assert max(tree.numNodes for tree in model.trees) < 2 * settings.max_leaves

    predictions = collect_rows(
        area_models.early_stopping_backtest(spark, data_dir, rule=settings).filter(
            "fold = 3"
        )
    )
    assert {row["best_round"] for row in predictions} == {model.getNumTrees}
    assert by_hand.scores(predictions)["rmse"] == pytest.approx(
        np.sqrt(min(loss_curve))
    )


def test_ties_count_against_patience_and_later_rounds_are_ignored():
    assert StoppingRule(patience=2).follow([5, 3, 4, 2, 2, 6, 1]) == (
        4,
        [5, 3, 4, 2, 2, 6],
    )
    assert StoppingRule(max_trees=2).follow([5, 3, 1]) == (2, [5, 3])


def test_early_stopping_does_not_leak_test_rows_into_trees(
    spark, tmp_path, monkeypatch
):
    # Test rows can change the stopping round, so pin it to the last round.
    monkeypatch.setattr(
        StoppingRule, "follow", lambda self, errors: (self.max_trees, errors)
    )

    def run_backtest(name, lines):
        data_dir = write_tables(tmp_path / name, order_lines=lines)
        predictions_df = area_models.early_stopping_backtest(
            spark, data_dir, rule=StoppingRule(max_trees=10)
        )
        return collect_rows(
            predictions_df.filter(predictions_df.month_end < nth_month_end(29))
        )

    lines = make_linear_sales_lines(range(1, 9), 30)
    assert_same_rows(
        run_backtest("plain", lines),
        run_backtest("altered", perturb_month(lines, 29)[::-1]),
    )


def test_settings_sweep(spark, awkward_dir, tmp_path):
    duplicate, default, invalid = sorted(
        area_models.settings_sweep(spark, awkward_dir, str(tmp_path)).collect()
    )
    train_rows, test_rows = split(
        run_sql(AREA_MONTHLY_FEATURES, awkward_dir).to_pylist()
    )
    assert tuple(default[:7]) == (
        "default",
        True,
        4,
        0.5,
        2,
        len(train_rows),
        len(test_rows),
    )
    assert 0 < duplicate.mae == default.mae <= default.rmse and (
        duplicate.is_best,
        default.is_best,
    ) == (True, False)
    assert tuple(invalid) == ("list", False, *[None] * 7, False)
    assert read_json_output(tmp_path / "rejected_settings") == [
        {"settings_name": "list", "reason": "not a JSON object"}
    ]


def test_settings_sweep_marks_lowest_mae_as_best(spark, sample_dir):
    results = area_models.settings_sweep(spark, sample_dir).collect()
    distinct_maes = {row.mae for row in results if row.is_valid}
    assert len(results) == 9 and len(distinct_maes) > 1
    assert [row.mae for row in results if row.is_best] == [min(distinct_maes)]


def test_most_important_feature_is_a_quantity(spark, sample_dir, table):
    importances = area_models.boosted_feature_importance(spark, sample_dir).collect()
    assert sorted(row.feature for row in importances) == sorted(MODEL_FEATURES)
    assert {(row.n_test, row.model_mae) for row in importances} == {
        (len(split(table)[1]), importances[0].model_mae)
    }
    top = max(importances, key=lambda row: row.mae_increase)
    assert top.feature.startswith("qty_") and top.mae_increase > 0


def test_masking_unused_feature_leaves_mae_unchanged(spark, awkward_dir):
    stump_settings = BoostingSettings(n_estimators=1, max_depth=1)
    importances = area_models.boosted_feature_importance(
        spark, awkward_dir, stump_settings
    ).collect()
    used_features = {row.feature for row in importances if row.mae_increase != 0}
    # The lag features determine each row's scale, and the stump splits on a single feature.
    assert (
        used_features >= set(LAG_FEATURES)
        and len(used_features - set(LAG_FEATURES)) <= 1
    )


def test_recursive_forecast_uses_previous_predictions_as_lags(spark, sample_dir):
    history = group_rows(
        run_sql(f"FROM {inputs_sql.totals('postal_code')}", sample_dir).to_pylist(),
        "postal_code",
    )
    calendar = [nth_month_end(index) for index in range(240)]
    latest_index = calendar.index(
        max(row["month_end"] for rows in history.values() for row in rows)
    )
    forecasts = group_rows(
        collect_rows(
            area_models.recursive_area_forecast(spark, sample_dir).orderBy("horizon")
        ),
        "postal_code",
    )
    predicted_total = prior_year_total = 0
    for area, rows in history.items():
        sales = {calendar.index(row["month_end"]): float(row["sales"]) for row in rows}
        n_months, steps = latest_index - min(sales) + 1, forecasts.pop(area, [])
        assert len(steps) == (6 if n_months >= 7 else 0)
        lags = [sales.get(latest_index, 0), *(step["predicted"] for step in steps)]
        for horizon, (step, lag) in enumerate(zip(steps, lags), 1):
            assert (step["month_end"], step["trend"]) == (
                calendar[latest_index + horizon],
                n_months + horizon - 1,
            )
            assert step["sales_lag_1"] == lag and np.isfinite(step["predicted"])
            predicted_total = predicted_total + step["predicted"]
            prior_year_total = prior_year_total + sales.get(
                latest_index + horizon - 12, 0
            )
    assert 0.5 < predicted_total / prior_year_total < 2
