"""Tests for per-series gradient boosting and seasonal ARIMA regression (SARIMAX)."""

from statistics import median

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import by_hand
from tests.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_sql,
    read_json_output,
)
from tests.tables import to_decimal, make_linear_sales_lines, write_tables
from tillcast.models.kernels import sarimax, trees
from tillcast.models.series_boosting import boosted_forecaster, early_stopped_forecaster
from tillcast.models.settings import BoostingSettings, StoppingRule
from tillcast.plans import inputs_sql, stages, state_models


def test_decision_stump_selects_best_split():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (4, 40)).astype(float)
    target = rng.normal(size=40)

    def score_split(mask):
        return sum(
            target[side].sum() ** 2 / (side.sum() + trees.LEAF_PENALTY)
            for side in (mask, ~mask)
        )

    splits = trees.grow_tree(
        trees.bin_features(features), target, max_depth=1, max_leaves=40
    )
    best_score = max(
        score_split(feature > threshold)
        for feature in features
        for threshold in range(5)
    )
    assert len(splits) == 1 and score_split(
        trees.assign_leaves(splits, features) == 1
    ) == pytest.approx(best_score)


def test_tree_respects_max_leaves_and_min_leaf_size():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(3, 300))
    target = rng.normal(size=300)
    splits = trees.grow_tree(
        trees.bin_features(features), target, max_depth=20, max_leaves=12, min_leaf=10
    )
    leaf_sizes = np.bincount(trees.assign_leaves(splits, features))
    assert len(leaf_sizes) == 12 and leaf_sizes.min() >= 10


@given(st.lists(st.tuples(st.integers(0, 4), st.floats(-1e6, 1e6)), min_size=1))
def test_leaf_medians_match_reference(samples):
    leaves, values = map(np.array, zip(*samples))
    expected = [
        median(values[leaves == leaf]) if leaf in leaves else 0 for leaf in range(5)
    ]
    assert trees.leaf_medians(leaves, values, 5) == pytest.approx(expected)


@pytest.mark.parametrize("loss", ["absolute", "squared"])
def test_more_trees_reduce_holdout_error(loss):
    features = np.random.default_rng(3).uniform(0, 10, (3, 100))
    sales = 10_000 + 900 * features[0] + 300 * features[1]

    def compute_mae(n_trees):
        predicted = boosted_forecaster(BoostingSettings(n_trees, 0.1, 3), loss)(
            features, sales[:80]
        )
        return np.abs(predicted - sales[80:]).mean()

    assert compute_mae(100) < 0.5 * compute_mae(10) < 0.5 * compute_mae(1)


def test_per_state_backtest_beats_median_baseline(spark, sample_dir, tmp_path):
    feature_rows = run_sql(
        f"{inputs_sql.features('state')} ORDER BY month_end", sample_dir
    ).to_pylist()
    baseline = []
    for state, rows in group_rows(feature_rows, "state").items():
        n_test = len(rows) // 7
        for fold in range(1, 7):
            n_train = len(rows) - (7 - fold) * n_test
            for row in rows[n_train : n_train + n_test]:
                test_row = {
                    "state": state,
                    "month_end": row["month_end"],
                    "fold": fold,
                    "actual": row["sales"],
                }
                baseline.append(
                    {
                        **test_row,
                        "predicted": median(
                            train_row["sales"] for train_row in rows[:n_train]
                        ),
                    }
                )
    predictions = collect_rows(
        state_models.per_state_backtest(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(
        [{**row, "predicted": 0} for row in predictions],
        [{**row, "predicted": 0} for row in baseline],
    )
    assert by_hand.scores(predictions)["MAE"] < 0.9 * by_hand.scores(baseline)["MAE"]
    last_fold_by_state = group_rows(
        [row for row in predictions if row["fold"] == 6], "state"
    )
    expected_scores = [
        {"state": state, "fold": 6, **by_hand.scores(rows)}
        for state, rows in last_fold_by_state.items()
    ]
    assert_same_rows(read_json_output(tmp_path / "scores"), expected_scores)


@pytest.mark.parametrize(
    "job", [state_models.per_state_backtest, state_models.state_sarimax_backtest]
)
def test_no_leakage_from_other_states_or_holdout_sales(spark, tmp_path, job):
    def get_predictions(dir_name, lines):
        predictions_df = job(
            spark, write_tables(tmp_path / dir_name, order_lines=lines)
        )
        return collect_rows(predictions_df.filter("state = 'State 1'").drop("actual"))

    lines = make_linear_sales_lines(range(1, 2), 60)
    altered_lines = [
        *lines[:-1],
        {**lines[-1], "sales": to_decimal(1e6)},
        *make_linear_sales_lines(range(2, 4), 70),
    ]
    assert_same_rows(
        get_predictions("alone", lines), get_predictions("altered", altered_lines)
    )


def test_sarimax_forecast_is_exact_when_sales_are_linear_in_quantities(spark, tmp_path):
    chair_lines = [
        row
        for row in make_linear_sales_lines(range(3, 4), 72)
        if row["sub_category"] == "Chairs"
    ]
    lines = [
        *make_linear_sales_lines(range(1, 2), 72),
        *make_linear_sales_lines(range(2, 3), 50),
        *chair_lines,
    ]
    data_dir = write_tables(tmp_path / "tables", order_lines=lines)
    predictions = state_models.state_sarimax_backtest(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert {row.n_train for row in predictions} == {18, 34, 50, 11, 22, 33}
    for row in predictions:
        expected = (
            ("short", None)
            if row.n_train < 33
            else ("fitted", pytest.approx(row.actual, rel=1e-6))
        )
        assert (row.status, row.predicted) == expected
    assert (
        len(read_json_output(tmp_path / "fold_scores")) == 5
        and len(read_json_output(tmp_path / "mean_scores")) == 3
    )


def test_sarimax_recovers_regression_and_arma_coefficients():
    rng = np.random.default_rng(4)
    arma_params = {
        "ar": {1: 0.5, 12: 0.3, 13: -0.15, 24: -0.2, 25: 0.1},
        "ma": {1: 0.4},
    }
    regressors = rng.normal(size=(2, 900))
    shocks = rng.normal(size=900)
    fit = sarimax.fit(
        np.vstack(
            [regressors, [3, -2] @ regressors + by_hand.simulate(shocks, **arma_params)]
        )
    )
    assert fit.values[fit.is_estimated] == pytest.approx(
        [0.5, 0.4, 0.3, -0.2, 3, -2], abs=0.08
    )
    assert fit.errors[-1] == pytest.approx(shocks[-1], abs=0.2)


def test_sarimax_forecasts_do_not_diverge_on_short_folds(spark, sample_dir):
    predictions = collect_rows(
        state_models.state_sarimax_backtest(spark, sample_dir).filter("n_train >= 33")
    )
    assert {row["status"] for row in predictions} == {"fitted"}
    for rows in group_rows(predictions, "state", "fold").values():
        assert by_hand.scores(rows)["MAE"] < 10 * max(row["actual"] for row in rows)


def test_sarimax_beats_median_baseline_on_last_fold(spark, sample_dir):
    predictions = collect_rows(
        state_models.state_sarimax_backtest(spark, sample_dir).filter(
            "fold = 3 AND status = 'fitted'"
        )
    )
    rows_by_state = group_rows(
        run_sql(
            f"{inputs_sql.features('state')} ORDER BY month_end", sample_dir
        ).to_pylist(),
        "state",
    )
    baseline = [
        {
            **row,
            "predicted": median(
                train_row["sales"]
                for train_row in rows_by_state[row["state"]][: row["n_train"]]
            ),
        }
        for row in predictions
    ]
    assert by_hand.scores(predictions)["MAE"] < by_hand.scores(baseline)["MAE"]


def test_early_stopping_fits_signal_without_overfitting_noise():
    rng = np.random.default_rng(6)
    features = rng.uniform(0, 10, (3, 100))
    forecast = early_stopped_forecaster(StoppingRule())
    noise = rng.normal(size=80)
    signal = 900 * features[0]
    assert forecast(features, noise).std() < 0.3 * noise.std()
    assert (
        np.abs(forecast(features, signal[:80]) - signal[80:]).mean()
        < 0.1 * signal.std()
    )
    assert forecast(features[:, :2], np.array([7.0])) == [7.0]


@pytest.mark.parametrize(
    "job", [state_models.model_family_comparison, stages.company_family_comparison]
)
def test_each_model_family_uses_its_own_settings(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, order_lines=make_linear_sales_lines(range(2, 3), 60)
    )

    def compute_maes(n_estimators, max_trees):
        comparison_df = job(
            spark,
            data_dir,
            BoostingSettings(n_estimators, 0.1, 3),
            StoppingRule(max_trees=max_trees),
        )
        return [
            row.mean_mae
            for row in comparison_df.filter("family LIKE '%boosting'")
            .orderBy("family")
            .collect()
        ]

    (l1_ensemble_mae, l2_one_tree_mae), (l1_one_tree_mae, l2_ensemble_mae) = (
        compute_maes(100, 1),
        compute_maes(1, 2000),
    )
    assert (
        l1_ensemble_mae < 0.8 * l1_one_tree_mae
        and l2_ensemble_mae < 0.8 * l2_one_tree_mae
    )


def test_company_and_state_family_comparisons_match_for_single_state(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_lines=make_linear_sales_lines(range(2, 3), 60)
    )
    expected = collect_rows(
        state_models.model_family_comparison(spark, data_dir).drop("state")
    )
    assert len(expected) == 3
    assert_same_rows(stages.company_family_comparison(spark, data_dir), expected)


def test_model_families_are_compared_on_common_folds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_lines=make_linear_sales_lines(range(1, 2), 72)
        + make_linear_sales_lines(range(2, 3), 30),
    )
    rows_by_state = group_rows(
        collect_rows(
            state_models.model_family_comparison(spark, data_dir).orderBy("mean_mae")
        ),
        "state",
    )
    assert rows_by_state["State 1"][0]["family"] == "seasonal_arima_regression"
    assert [(row["n_folds"], row["is_best"]) for row in rows_by_state["State 1"]] == [
        (2, True),
        (2, False),
        (2, False),
    ]
    assert [(row["n_folds"], row["is_best"]) for row in rows_by_state["State 2"]] == [
        (3, True),
        (3, False),
    ]
