"""Tests that approximate jobs match the exact results within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tests import by_hand
from tests.comparing import assert_same_rows, group_rows, collect_rows
from tests.tables import read_rows
from tillcast.operators.correlation import approx_spearman_matrix
from tillcast.operators.profiling import stratified_sample
from tillcast.operators.sketches import approx_cardinalities, frequent_values
from tillcast.plans import charts, profiles
from tillcast.sources.tables import MEASURE_COLUMNS, NUMERIC_COLUMNS, ORDER_LINE_COLUMNS


def is_finite(value):
    return value is not None and math.isfinite(value)


def finite_values(data_dir, columns):
    """Return the finite values keyed by (sub-category, column), omitting empty groups."""
    values_by_key = {
        (category, column): np.array(
            [float(row[column]) for row in rows if is_finite(row[column])]
        )
        for category, rows in group_rows(
            read_rows(data_dir, "order_lines"), "sub_category"
        ).items()
        for column in columns
    }
    return {key: values for key, values in values_by_key.items() if len(values)}


def test_quartiles(spark, data_dir):
    values_by_key = finite_values(data_dir, MEASURE_COLUMNS)
    actual = profiles.approx_numeric_quartiles(spark, data_dir).collect()
    assert sorted((row.sub_category, row.column_name) for row in actual) == sorted(
        values_by_key
    )
    for row in actual:
        values = values_by_key[row.sub_category, row.column_name]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert np.sum(values < estimate) <= (p + 0.001) * row.n + 1
            assert np.sum(values <= estimate) >= (p - 0.001) * row.n - 1


def test_distinct_values(spark, data_dir):
    lines = read_rows(data_dir, "order_lines")
    actual = profiles.approx_distinct_values(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(ORDER_LINE_COLUMNS)
    for row in actual:
        values = [
            value
            for line in lines
            if (value := line[row.column_name]) is not None and value == value
        ]
        assert (row.n_values, row.is_constant) == (len(values), len(set(values)) <= 1)
        assert row.approx_distinct == pytest.approx(
            len(set(values)), rel=0.05, abs=1 if values else 0
        )


def test_duplicate_rows_do_not_change_distinct_estimate(spark):
    df = spark.range(50_000)
    baseline = approx_cardinalities(df).first()
    duplicated = approx_cardinalities(df.union(df).repartition(5)).first()
    assert (duplicated.n_values, duplicated.approx_distinct) == (
        2 * baseline.n_values,
        baseline.approx_distinct,
    )


def test_frequent_products(spark, data_dir):
    counts = Counter(row["product_name"] for row in read_rows(data_dir, "order_lines"))
    del counts[None]
    total = counts.total()
    actual = profiles.approx_frequent_products(spark, data_dir).collect()
    assert {row.product_name for row in actual} >= {
        name for name, n in counts.items() if n >= 0.005 * total
    }
    for row in actual:
        assert row.n_total == total and counts[row.product_name] >= 0.004 * total
        assert abs(row.approx_lines - counts[row.product_name]) <= 0.001 * total


def test_detects_heavy_hitter_among_many_rare_values(spark):
    name_col = (
        when(col("id") < 1000, "early")
        .when(col("id") % 253 == 0, "too rare")
        .otherwise(F.hex("id"))
    )
    df = spark.range(200_000, numPartitions=3).select(name_col.alias("name"))
    (actual,) = frequent_values(df, "name", 0.005, 0.001).collect()
    assert actual.name == "early" and abs(actual.approx_lines - 1000) <= 200


def assert_close_to_spearman(matrix, rows):
    for column_a, column_b, n, rho in matrix:
        pairs = [
            row for row in rows if is_finite(row[column_a]) and is_finite(row[column_b])
        ]
        exact_rho, _ = by_hand.correlation_test(
            *(
                by_hand.average_ranks([row[column] for row in pairs])
                for column in (column_a, column_b)
            )
        )
        assert n == len(pairs)
        assert rho == pytest.approx(exact_rho, abs=0.005)


def test_spearman_matrix_with_heavy_ties_constants_and_little_overlap(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "if(id < 4990, 0, id) AS mostly_zero",
        "if(id < 20, -id, NULL) AS rare",
        "1 AS flat",
        "int(NULL) AS none",
    )
    assert_close_to_spearman(
        approx_spearman_matrix(df, df.columns).collect(), collect_rows(df)
    )


def test_pair_plot_densities(spark, data_dir):
    values_by_key = {
        key: values
        for key, values in finite_values(data_dir, NUMERIC_COLUMNS).items()
        if np.ptp(values)
    }
    result_df = charts.approx_pairplot_densities(spark, data_dir).orderBy("grid_no")
    curves = group_rows(collect_rows(result_df), "sub_category", "column_name")
    assert set(curves) == set(values_by_key)
    for key, values in values_by_key.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        density = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        )
        density /= bandwidth * math.sqrt(2 * math.pi)
        assert (curves[key][0]["n"], curves[key][0]["bandwidth"]) == pytest.approx(
            (len(values), bandwidth)
        )
        assert [row["x"] for row in curves[key]] == pytest.approx(grid)
        assert [row["density"] for row in curves[key]] == pytest.approx(
            density, abs=0.002 * density.max()
        )


def test_pair_plot_sample(spark, data_dir):
    lines_by_id = {row["row_id"]: row for row in read_rows(data_dir, "order_lines")}
    samples_by_category = group_rows(
        collect_rows(charts.pairplot_sample(spark, data_dir)), "sub_category"
    )
    for category, rows in group_rows(
        list(lines_by_id.values()), "sub_category"
    ).items():
        sample = samples_by_category.pop(category)
        assert (
            len({row["row_id"] for row in sample})
            == len(sample)
            == min(1000, len(rows))
        )
        group_stats = {"n_group": len(rows), "weight": len(rows) / len(sample)}
        assert_same_rows(
            sample,
            [
                {
                    column: {**lines_by_id[row["row_id"]], **group_stats}[column]
                    for column in row
                }
                for row in sample
            ],
        )
        all_ids, sampled_ids = (
            np.sort([row["row_id"] for row in group]) for group in (rows, sample)
        )
        ecdfs = [
            np.searchsorted(ids, all_ids, side="right") / len(ids)
            for ids in (all_ids, sampled_ids)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.08
    assert not samples_by_category


def test_stratified_sample_is_independent_of_input_order(spark):
    df = spark.range(3000).selectExpr("id", "id % 2 AS kind")
    shuffled_df = df.orderBy(desc("id")).union(df).repartition(7)
    assert_same_rows(
        stratified_sample(shuffled_df, ["kind"], "id", 50, 1),
        collect_rows(stratified_sample(df, ["kind"], "id", 50, 1)),
    )
