"""Validate the significance tests against exact-arithmetic reference implementations and known values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.comparing import assert_same_rows, group_rows, run_sql
from tests.tables import read_rows
from tillcast.functions.tails import chi_squared_tail, f_tail
from tillcast.operators.correlation import pearson_test, spearman_test
from tillcast.plans import accuracy
from tillcast.plans.inputs_sql import SCORED_FORECASTS


def read_non_null_lines(data_dir, *columns):
    return [
        row
        for row in read_rows(data_dir, "order_lines")
        if all(row[name] is not None for name in columns)
    ]


def group_sales_by(lines, factor):
    return [
        [row["sales"] for row in rows] for rows in group_rows(lines, factor).values()
    ]


def correlate_sales_with_quantity(lines, transform=list):
    return by_hand.correlation_test(
        *(transform([row[name] for row in lines]) for name in ("sales", "quantity"))
    )


def test_correlations_match_known_values(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (2, 2), (4, 4)], "x int, y int")
    assert tuple(pearson_test(df, [], "x", "y").first()) == pytest.approx(
        (4, 0.923381, 0.076619), abs=1e-6
    )
    assert tuple(spearman_test(df, [], "x", "y").first()) == pytest.approx(
        (4, 0.948683, 0.051317), abs=1e-6
    )


def test_tail_probabilities_match_closed_forms_up_to_a_trillion_rows(spark):
    cases = [
        (x, df2)
        for x in (0.0, 1e-9, 0.5, 1.0, 3.0, 40.0)
        for df2 in (1.0, 7.5, 1e4, 1e8, 1e12)
    ]
    x = col("x")
    tail_cols = [
        f_tail(x, lit(2), col("df2")).alias("f"),
        chi_squared_tail(x, 1).alias("chi"),
    ]
    for row in (
        spark.createDataFrame(cases, "x double, df2 double")
        .select("*", *tail_cols)
        .collect()
    ):
        assert row.f == pytest.approx(
            math.exp(-row.df2 / 2 * math.log1p(2 * row.x / row.df2)), rel=1e-6
        )
        assert row.chi == pytest.approx(math.erfc(math.sqrt(row.x / 2)), rel=1e-9)


def test_forecast_residual_checks_match_reference(spark, data_dir):
    scored_forecasts = run_sql(
        f"FROM {SCORED_FORECASTS} ORDER BY month_end, fold", data_dir
    ).to_pylist()
    expected = []
    for (postal_code, model_name), rows in group_rows(
        scored_forecasts, "postal_code", "model_name"
    ).items():
        residuals = [row["actual"] - row["predicted"] for row in rows]
        if len(residuals) >= 3 and np.ptp(residuals) > 1e-6:
            expected.append(
                {
                    "postal_code": postal_code,
                    "model_name": model_name,
                    **by_hand.residual_diagnostics(residuals),
                }
            )
    assert_same_rows(accuracy.forecast_residual_checks(spark, data_dir), expected)
