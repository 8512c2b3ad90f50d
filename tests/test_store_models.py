"""Tests that per-store models recover the data-generating process and forecast holdout months accurately."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests import by_hand
from tests.by_hand import simulate
from tests.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    get_monthly_store_sales,
)
from tests.tables import make_ledger, write_tables
from tillcast.models.kernels.regressions import fit_lad_regression, ocsb_statistic
from tillcast.plans import store_models


def gaussian_noise(seed, n=120):
    return np.random.default_rng(seed).normal(0, 50, n)


def test_ocsb_has_near_nominal_size_and_high_power():
    def compute_rejection_rate(ar):
        return np.mean(
            [
                ocsb_statistic(simulate(gaussian_noise(seed), ar))[0] < -1.803
                for seed in range(300)
            ]
        )

    assert 0.01 < compute_rejection_rate({1: 1, 12: 1, 13: -1}) < 0.12
    assert (
        compute_rejection_rate({1: 0.5}) > 0.95
        and compute_rejection_rate({1: 1}) > 0.95
    )


def test_seasonal_differencing_order(spark, tmp_path):
    seasonality = np.tile(gaussian_noise(3, 12) * 40, 10)
    sales_by_store = {
        1: seasonality + simulate(gaussian_noise(4), {12: 1}),
        2: gaussian_noise(5),
        3: seasonality,
        4: [5] * 60,
        5: gaussian_noise(6, 35),
    }
    result_df = store_models.store_seasonal_differencing_order(
        spark, write_tables(tmp_path, store_ledger=make_ledger(sales_by_store))
    )
    results = [
        (row.status, row.seasonal_d) for row in result_df.orderBy("store_id").collect()
    ]
    assert results == [
        ("tested", 1),
        ("tested", 0),
        ("tested", 1),
        ("constant", 0),
        ("short", 0),
    ]


def test_auto_arima_model_selection_and_summaries(spark, data_dir):
    sales_by_store = get_monthly_store_sales(data_dir)
    models = store_models.store_auto_arima(spark, data_dir).collect()
    summaries = group_rows(
        collect_rows(store_models.store_arima_summary(spark, data_dir)), "store_id"
    )
    assert sorted(model.store_id for model in models) == sorted(sales_by_store)
    has_seasonal_order = []
    for model in models:
        sales = sales_by_store[model.store_id]
        expected_status = (
            "short"
            if len(sales) < 36
            else "constant" if len(set(sales)) == 1 else "fitted"
        )
        assert (model.n_months, model.status) == (len(sales), expected_status)
        if expected_status != "fitted":
            assert set(model[3:]) == {None} and model.store_id not in summaries
            continue
        assert math.isfinite(model.aic) and model.aic <= model.null_aic
        terms = {row["term"]: row["estimate"] for row in summaries[model.store_id]}
        summary = summaries[model.store_id][0]
        lag_orders = {
            "ar": model.p,
            "ma": model.q,
            "seasonal_ar": model.seasonal_p,
            "seasonal_ma": model.seasonal_q,
        }
        expected_terms = {
            f"{component}_{lag + 1}"
            for component, order in lag_orders.items()
            for lag in range(order)
        }
        assert set(terms) - {"intercept"} == expected_terms | {"sigma2"} and all(
            map(math.isfinite, terms.values())
        )
        assert (
            summary["aic"]
            == model.aic
            == pytest.approx(2 * len(terms) - 2 * summary["log_likelihood"])
        )
        assert summary["bic"] == pytest.approx(
            len(terms) * math.log(summary["n_used"]) - 2 * summary["log_likelihood"]
        )
        acf = by_hand.autocorrelations(sales)
        if expected_terms == {"ar_1"} and model.d == model.seasonal_d == 0:
            assert terms["ar_1"] == pytest.approx(acf[1], abs=0.15)
        if acf[12] - acf[9] > 0.3:
            has_seasonal_order.append(
                model.seasonal_p + model.seasonal_d + model.seasonal_q > 0
            )
    assert np.mean(has_seasonal_order) > 0.8


def test_forecasts_beat_naive_baseline_with_adequate_interval_coverage(spark, data_dir):
    sales_by_store = {
        store_id: list(map(float, sales))
        for store_id, sales in get_monthly_store_sales(data_dir).items()
        if len(sales) >= 48
    }
    predictions = collect_rows(
        store_models.store_arima_forecast(spark, data_dir).orderBy("horizon")
    )
    assert set(group_rows(predictions, "store_id")) == set(sales_by_store)
    for store_id, rows in group_rows(predictions, "store_id").items():
        assert [row["actual"] for row in rows] == sales_by_store[store_id][-12:]
        assert (
            np.diff([row["upper_95"] - row["lower_95"] for row in rows]).min() > -1e-6
        )
        if len(set(sales_by_store[store_id][:-12])) == 1:
            assert {
                row[name]
                for row in rows
                for name in ("lower_95", "predicted", "upper_95")
            } == {sales_by_store[store_id][0]}
    baseline = [
        {**row, "predicted": sales_by_store[row["store_id"]][-13]}
        for row in predictions
    ]
    assert by_hand.scores(predictions)["MAE"] < by_hand.scores(baseline)["MAE"]
    assert (
        np.mean(
            [row["lower_95"] <= row["actual"] <= row["upper_95"] for row in predictions]
        )
        >= 0.7
    )


def test_no_leakage_from_other_stores_or_holdout_sales(spark, tmp_path):
    def get_predictions(dir_name, sales_by_store):
        predictions_df = store_models.store_arima_forecast(
            spark,
            write_tables(tmp_path / dir_name, store_ledger=make_ledger(sales_by_store)),
        )
        return collect_rows(predictions_df.filter("store_id = 1").drop("actual"))

    sales = list(900 + simulate(gaussian_noise(7), {1: 0.7}))
    assert_same_rows(
        get_predictions("alone", {1: sales}),
        get_predictions("other", {1: sales[:-12] + [0] * 12, 2: gaussian_noise(8)}),
    )


def test_outlook_from_saved_models_matches_holdout_forecast(spark, tmp_path):
    sales_by_store = {
        1: list(900 + simulate(gaussian_noise(9), {1: 0.7})),
        2: [5] * 60,
        3: list(gaussian_noise(10, 47)),
    }
    train_dir = write_tables(
        tmp_path / "known",
        store_ledger=make_ledger(
            {store_id: sales[:-12] for store_id, sales in sales_by_store.items()}
        ),
    )
    store_models.store_auto_arima(spark, train_dir, str(tmp_path))
    full_history_dir = write_tables(
        tmp_path / "later", store_ledger=make_ledger(sales_by_store)
    )
    expected = collect_rows(
        store_models.store_arima_forecast(spark, full_history_dir).drop("actual")
    )
    assert len(expected) == 24
    assert_same_rows(store_models.store_sales_outlook(spark, train_dir), expected)
    assert_same_rows(
        store_models.store_sales_outlook(spark, "unused", models_dir=str(tmp_path)),
        expected,
    )


def test_term_significance_and_residual_diagnostics_match_saved_models(
    spark, data_dir, tmp_path
):
    store_models.store_auto_arima(spark, data_dir, str(tmp_path))
    models = (
        spark.read.parquet(f"{tmp_path}/models").filter("status = 'fitted'").collect()
    )
    terms = store_models.store_arima_term_tests(spark, data_dir).collect()
    estimates = [
        (model.store_id, *term) for model in models for term in model.terms.items()
    ]
    assert sorted(row[:3] for row in terms) == sorted(estimates)
    for row in (row for row in terms if row.std_error):
        assert row.p_value == pytest.approx(
            math.erfc(abs(row.estimate / row.std_error) / math.sqrt(2)), abs=1e-9
        )
        assert (row.p_value < 0.05) == (row.lower_95 * row.upper_95 > 0)

    expected = []
    for model in (model for model in models if np.ptp(model.errors) > 1e-6):
        squared_errors = np.square(model.errors)
        segment_size = round(len(model.errors) / 3)
        ratio = (
            squared_errors[-segment_size:].sum() / squared_errors[:segment_size].sum()
            if squared_errors[:segment_size].any()
            else None
        )
        tail_prob = (
            None if ratio is None else by_hand.f_tail(ratio, segment_size, segment_size)
        )
        variance_stats = {
            "variance_ratio": ratio,
            "variance_ratio_p": (
                None if ratio is None else 2 * min(tail_prob, 1 - tail_prob)
            ),
        }
        expected.append(
            {
                "store_id": model.store_id,
                **by_hand.residual_diagnostics(model.errors),
                **variance_stats,
            }
        )
    assert_same_rows(
        store_models.store_arima_residual_diagnostics(spark, data_dir), expected
    )


@pytest.mark.parametrize("seed", range(12))
def test_lad_regression_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    t = np.arange(24)
    design = np.column_stack(
        [np.ones(24), t, np.sin(t * np.pi / 6), np.cos(t * np.pi / 6)]
    )
    noise_samples = [
        rng.standard_cauchy(24) * 100,
        rng.integers(0, 3, 24),
        (rng.random(24) < 0.3) * 1e6,
    ]
    target = noise_samples[seed % 3] + seed // 6 * design @ [5000, 3, 40, -20]
    subsets = np.array(list(combinations(t, 4)))
    candidates = (np.linalg.pinv(design[subsets]) @ target[subsets][..., None])[..., 0]
    min_mae = np.abs(target - candidates @ design.T).mean(axis=1).min()
    assert np.abs(
        target - design @ fit_lad_regression(design, target)
    ).mean() == pytest.approx(min_mae, rel=1e-4)


def test_median_trend_ignores_outliers(spark, tmp_path):
    angles = [(t + 1) * math.pi / 6 for t in range(48)]
    clean_sales = [
        500 + 4 * t + 80 * math.sin(angle) - 30 * math.cos(angle)
        for t, angle in enumerate(angles)
    ]
    sales_with_outliers = [
        value + 9000 * (t in (5, 30, 41)) for t, value in enumerate(clean_sales)
    ]
    data_dir = write_tables(
        tmp_path,
        store_ledger=make_ledger(
            {1: sales_with_outliers, 2: [3] * 24, 3: [None] * 30, 4: clean_sales[:23]}
        ),
    )
    fits = (
        store_models.store_median_trend_fit(spark, data_dir)
        .orderBy("store_id")
        .collect()
    )
    baseline_mae = np.abs(sales_with_outliers - np.median(sales_with_outliers)).mean()
    assert tuple(fits[0]) == pytest.approx(
        (1, 48, 500, 4, 80, -30, 27_000 / 48, baseline_mae), abs=0.01
    )
    assert [tuple(fit) for fit in fits[1:]] == [
        (2, 24, 3, 0, 0, 0, 0, 0),
        (3, 30, 0, 0, 0, 0, 0, 0),
    ]
