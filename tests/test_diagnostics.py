"""Tests for time-series diagnostics against NumPy reference implementations and known values."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import by_hand
from tests.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_sql,
    read_json_output,
    get_monthly_store_sales,
)
from tests.tables import make_ledger, make_order_line, nth_month_end, write_tables
from tillcast.operators import diagnostics
from tillcast.plans import inputs_sql, series, store_models
from tillcast.plans.inputs import load_store_series


def test_known_autocorrelations(spark, tmp_path):
    series_df = load_store_series(
        spark, write_tables(tmp_path, store_ledger=make_ledger({1: [1, 2, 3, 4, 5]}))
    )
    acf = diagnostics.acf(series_df, []).orderBy("lag_months").collect()
    pacf = diagnostics.pacf(series_df, []).orderBy("lag_months").collect()
    assert [row.r for row in acf] == pytest.approx([1, 0.4, -0.1, -0.4, -0.4])
    assert [row.pacf for row in pacf] == pytest.approx([1, 0.4, -0.309524], abs=1e-6)


def test_store_pacf(spark, data_dir):
    expected = [
        {
            "store_id": store_id,
            "lag_months": lag,
            "pacf": value,
            "band": 1.959964 / math.sqrt(len(sales)) * (lag > 0),
        }
        for store_id, sales in get_monthly_store_sales(data_dir).items()
        if len(set(sales)) > 1
        for lag, value in enumerate(by_hand.partial_autocorrelations(sales))
    ]
    assert_same_rows(series.store_pacf(spark, data_dir), expected)


def test_store_differencing_order(spark, data_dir):
    expected = []
    for store_id, sales in get_monthly_store_sales(data_dir).items():
        if len(sales) >= 12:
            kpss_stats = [by_hand.kpss(list(np.diff(sales, d))) for d in range(3)]
            d = next((d for d in (0, 1) if (kpss_stats[d] or 0) <= 0.463), 2)
            result = {"d": d, "kpss_raw": kpss_stats[0], "kpss_final": kpss_stats[d]}
            expected.append({"store_id": store_id, "n_months": len(sales), **result})
    assert_same_rows(series.store_differencing_order(spark, data_dir), expected)


def test_explore_monthly_series(spark, data_dir, tmp_path):
    def query_company_series(lines_sql):
        series_sql = inputs_sql.monthly_series_sql(
            "company", f"(SELECT *, 0 AS company FROM {lines_sql})"
        )
        return (
            run_sql(
                f"SELECT month_end, sales::DOUBLE FROM {series_sql} ORDER BY t",
                data_dir,
            )
            .to_pydict()
            .values()
        )

    def make_measure_rows(name, values, months=None, first_step=0):
        return [
            {
                "measure": name,
                "step": step,
                "month_end": months and months[step],
                "value": value,
            }
            for step, value in enumerate(values, first_step)
        ]

    all_months, totals = query_company_series(inputs_sql.dated_lines_sql())
    months, x = query_company_series(inputs_sql.TARGET_CATEGORY_LINES)
    r, n = by_hand.autocorrelations(x), len(x)
    bands = [
        1.959964 * math.sqrt((1 + 2 * np.sum(r[1:lag] ** 2)) / n)
        for lag in range(1, min(40, n - 1) + 1)
    ]
    expected = [
        *make_measure_rows("total", totals, all_months),
        *make_measure_rows("subset", x, months),
        *make_measure_rows(
            "rolling_mean",
            np.convolve(x, np.ones(12) / 12, "valid"),
            months,
            first_step=11,
        ),
        *make_measure_rows("autocorrelation", r),
        *make_measure_rows("acf_band", bands, first_step=1),
        *make_measure_rows("pacf", by_hand.partial_autocorrelations(x)),
    ]
    assert_same_rows(
        series.explore_monthly_series(spark, data_dir, str(tmp_path)), expected
    )
    assert "sigma2" in {
        row["term"] for row in read_json_output(tmp_path / "arima_summary")
    }


# Number of months from January 2019 through a sentinel date in December 9999.
MONTHS_TO_9999 = 12 * (9999 - 2018)


def sparse_series_autocorrelations():
    """Compute the ACF of the monthly sales series ``[5, 9, 0, ..., 0, 7]`` using an FFT."""
    x = np.array([5, 9, *[0] * (MONTHS_TO_9999 - 3), 7])
    lag_product_sums = np.fft.irfft(np.abs(np.fft.rfft(x - x.mean(), 2 * len(x))) ** 2)[
        : len(x)
    ]
    return lag_product_sums / lag_product_sums[0]


def test_single_store_lags_span_partitions_with_far_future_date(spark, tmp_path):
    first, second, last = make_ledger({1: [5, 9, 7]})
    data_dir = write_tables(
        tmp_path,
        store_ledger=[first, second, {**last, "month_end": date(9999, 12, 31)}],
    )
    profile_df = series.store_autocorrelation_profile(spark, data_dir).withColumn(
        "task", spark_partition_id()
    )
    profile_pdf = profile_df.toArrow().to_pandas().sort_values("lag_months")
    assert (
        list(profile_pdf.lag_months) == list(range(1, MONTHS_TO_9999 + 1))
        and profile_pdf.task.nunique() > 4
    )
    np.testing.assert_allclose(
        profile_pdf.r, [*sparse_series_autocorrelations()[1:], 0], atol=1e-9
    )


def test_explore_monthly_series_keeps_all_lags_with_far_future_date(spark, tmp_path):
    lines = [
        make_order_line(1, 0, 5),
        make_order_line(2, 1, 9),
        make_order_line(3, 0, 7, order_date="12/31/9999"),
    ]
    result_df = series.explore_monthly_series(
        spark, write_tables(tmp_path, order_lines=lines), str(tmp_path / "study")
    )
    assert "sigma2" in {
        row["term"] for row in read_json_output(tmp_path / "study" / "arima_summary")
    }
    result_pdf = (
        result_df.withColumn("task", spark_partition_id())
        .toArrow()
        .drop("month_end")
        .to_pandas()
        .sort_values("step")
    )
    acf_pdf = result_pdf[result_pdf.measure == "autocorrelation"]
    assert (
        list(acf_pdf.step) == list(range(MONTHS_TO_9999)) and acf_pdf.task.nunique() > 4
    )
    np.testing.assert_allclose(
        acf_pdf.value, sparse_series_autocorrelations(), atol=1e-9
    )


def test_company_arima_summary_matches_store_model(spark, tmp_path):
    sales = (
        500 + by_hand.simulate(np.random.default_rng(3).normal(0, 20, 90), ar={1: 0.5})
    ).round(2)
    lines = [
        *(make_order_line(0, month, value) for month, value in enumerate(sales)),
        make_order_line(0, 95, 1, sub_category="Tables"),
    ]
    data_dir = write_tables(
        tmp_path, order_lines=lines, store_ledger=make_ledger({1: list(sales)})
    )
    sections = group_rows(
        collect_rows(series.company_arima_summary(spark, data_dir)), "section"
    )
    checks, residuals, model, terms = (
        {row["item"]: row for row in rows} for _, rows in sorted(sections.items())
    )
    store_summary = collect_rows(store_models.store_arima_summary(spark, data_dir))
    n = store_summary[0]["n_used"]
    log_likelihood = store_summary[0]["log_likelihood"]

    assert {name: row["value"] for name, row in terms.items()} == {
        row["term"]: row["estimate"] for row in store_summary
    }
    assert all(
        model[name]["value"] == store_summary[0][name]
        for name in ("n_used", "log_likelihood", "aic", "bic")
    )
    assert model["hqic"]["value"] == pytest.approx(
        2 * len(store_summary) * math.log(math.log(n)) - 2 * log_likelihood
    )
    assert set(terms) == {"ar_1", "intercept", "sigma2"}
    variance = terms["sigma2"]["value"]
    design = np.column_stack([sales[:-1], np.ones(n - 1)])
    ols_std_errors = [
        *np.sqrt(variance * np.linalg.inv(design.T @ design).diagonal()),
        variance * math.sqrt(2 / n),
    ]
    assert [terms[name]["std_error"] for name in sorted(terms)] == pytest.approx(
        ols_std_errors, rel=0.02
    )

    assert [
        residuals[str(nth_month_end(month))]["actual"] for month in range(n)
    ] == list(sales)
    std_residuals = np.array([residuals[month]["value"] for month in sorted(residuals)])
    one_step_forecasts = design @ [terms["ar_1"]["value"], terms["intercept"]["value"]]
    assert std_residuals[1:] == pytest.approx(
        (sales[1:] - one_step_forecasts) / math.sqrt(variance)
    )
    variance_ratio = np.sum(std_residuals[-30:] ** 2) / np.sum(std_residuals[:30] ** 2)
    tail_prob = by_hand.f_tail(variance_ratio, 30, 30)
    heteroskedasticity = {
        "variance_ratio": variance_ratio,
        "variance_ratio_p": 2 * min(tail_prob, 1 - tail_prob),
    }
    expected = {
        **by_hand.residual_diagnostics(list(std_residuals)),
        **heteroskedasticity,
    }
    assert len(checks) == 5
    for name, row in checks.items():
        assert (row["value"], row["p_value"]) == pytest.approx(
            (expected[name], expected.get(f"{name}_p"))
        )


def test_every_term_in_sample_summary_has_standard_error(spark, sample_dir):
    terms = (
        series.company_arima_summary(spark, sample_dir)
        .where("section = 'term'")
        .collect()
    )
    assert terms and all(
        0 < row.std_error < math.inf and row.lower_95 < row.value < row.upper_95
        for row in terms
    )
