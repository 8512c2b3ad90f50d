"""Tests for physical plan structure, which determines how the jobs scale beyond the small test datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillcast.operators.lookup import attach_group_stats, broadcast_if_small
from tillcast.plans import accuracy, charts, features, profiles, series
from tillcast.sources.arrivals import split_by_arrival
from tillcast.sources.exports import build_validation_report
from tillcast.sources.keyed_table import KeyedTable, partition_by_id
from tillcast.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "n_columns", "n_shuffles"),
    [
        (features.company_monthly_features, 4, 3),
        (features.area_features_gap_filled, 5, 2),
        (features.feature_label_correlations, 5, 2),
        (features.product_lag_features, 3, 2),
        (accuracy.naive_baseline_backtest, 4, 2),
        (series.area_acf, 4, 2),
        (series.product_seasonality_screen, 3, 2),
        (series.store_pacf, 3, 2),
        (series.store_seasonal_decomposition, 3, 2),
        (profiles.approx_numeric_quartiles, 5, 1),
    ],
)
def test_single_pruned_scan_is_aggregated_before_shuffle(
    spark, sample_dir, plan_of, job, n_columns, n_shuffles
):
    plan = plan_of(job(spark, sample_dir))
    (schema,), operators = re.findall("ReadSchema: (.*)", plan), steps(plan)
    assert (schema.count(":"), operators.count("Exchange")) == (n_columns, n_shuffles)
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Join|Cartesian", operator)
    ]


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [(charts.sales_histograms, 1)],
)
def test_order_lines_scan_count_across_checkpoints(
    spark, sample_dir, plan_of, monkeypatch, job, n_scans
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(job(spark, sample_dir)))
    assert len(re.findall(r"Location: .*order_lines", "".join(plans))) == n_scans


def test_exports_are_read_and_split_once(spark, sample_dir, plan_of):
    plan = plan_of(
        build_validation_report(read_table(spark, sample_dir, "export_files"))
    )
    assert (
        steps(plan).count("Scan") == 1
        and plan.count("regexp_extract_all(concat(line") == 1
    )


def test_first_order_lines_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    operators = steps(plan_of(profiles.first_order_lines(spark, sample_dir)))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_backlog_batch_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    _, middle_batch_df, _ = split_by_arrival(
        read_table(spark, sample_dir, "forecast_log"), "forecast_id"
    ).values()
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan_of(middle_batch_df))
    assert (
        "GreaterThanOrEqual(forecast_id" in pushed_filters
        and "LessThan(forecast_id" in pushed_filters
    )


@pytest.mark.parametrize(
    ("allowed_bytes", "is_broadcast"), [(1000, False), (10_000, True)]
)
def test_join_side_is_broadcast_only_within_threshold(
    spark, many_partitions, plan_of, allowed_bytes, is_broadcast
):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), allowed_bytes), "id"
    )
    assert ("BroadcastHashJoin" in steps(plan_of(joined_df))) == is_broadcast


@pytest.mark.parametrize(
    "value",
    ["text", "binary(text)", "struct(1, text)", "array(null, struct(array(text)))"],
)
def test_broadcast_size_estimate_counts_large_values_at_any_nesting_depth(spark, value):
    df = (
        spark.range(10)
        .selectExpr("repeat('x', 1000) AS text")
        .selectExpr(f"{value} AS value")
    )
    assert (
        broadcast_if_small(df, 10_000) is df
        and broadcast_if_small(df, 12_000) is not df
    )


def test_hot_key_selection_avoids_single_partition(spark, many_partitions, plan_of):
    df = spark.range(900).selectExpr("if(id < 300, 0, id % 100) AS key")
    plan = plan_of(
        attach_group_stats(df, df.groupBy("key").count(), ["key"], "count", 500)
    )
    assert {"BroadcastHashJoin", "SortMergeJoin"} <= set(steps(plan))
    assert not re.search("TakeOrdered|SinglePartition", plan)


def test_single_row_upsert_reads_and_shuffles_one_table_partition(
    spark, many_partitions, plan_of, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_by_id("id", 100))
    table.load(
        "start", spark.range(1000).union(spark.range(50)).withColumn("value", lit(0))
    )
    table.upsert("one", spark.range(250, 251).withColumn("value", lit(1)))
    assert table.read().agg(count("*"), F.sum("value")).first() == (1000, 1)

    plan = plan_of(table.read())
    unchanged_filter, merged_filter = re.findall("PartitionFilters: (.*)", plan)
    assert (
        re.search(r"NOT \(key_range#\w+ = 2\)", unchanged_filter)
        and "NOT" not in merged_filter
        and "= 2" in merged_filter
    )
    operators = steps(plan)
    assert "Exchange" not in operators[: operators.index("Scan", 1)]

    # Deliberately corrupt the other partitions so the test fails if any of them is read.
    for file in tmp_path.glob("*/key_range=[!2]/part-*"):
        file.write_bytes(b"not Parquet")
    lookup_df = table.lookup(spark.range(249, 251))
    assert (
        len(re.findall(r"PartitionFilters: .*key_range#\w+ = 2", plan_of(lookup_df)))
        == 2
    )
    assert sorted(lookup_df.collect()) == [(249, 0), (250, 1)]
