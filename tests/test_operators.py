"""Unit tests for operators, covering small hand-computed examples and guarantees for skewed data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.comparing import assert_same_rows, collect_rows, read_json_output
from tests.tables import INVALID_DATES, make_order_line, write_tables
from tillcast.functions.dates import parse_date
from tillcast.operators.columns import MissingColumns, drop_columns
from tillcast.operators.features import with_history_features
from tillcast.operators.folds import calendar_folds, expanding_folds
from tillcast.operators.lookup import attach_group_stats
from tillcast.operators.monthly import fill_gaps, monthly_totals, with_order_month
from tillcast.operators.ordering import head_rows, with_global_row_number
from tillcast.plans import features, profiles, stages
from tillcast.sources.tables import read_order_lines
from tillcast.workspace import ensure_shared_folder


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_date_accepts_only_valid_month_first_dates(spark, configure, policy):
    configure(
        {
            "spark.sql.legacy.timeParserPolicy": policy,
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    valid = {
        "2/29/2020": date(2020, 2, 29),
        "01/02/2021": date(2021, 1, 2),
        "12/30/2011": date(2011, 12, 30),
    }
    expected = {
        **valid,
        **dict.fromkeys(
            [
                *INVALID_DATES,
                "2/29/2100",
                "1/1/0000",
                "١/٢/٢٠٢٠",
                "001/2/2020",
                "1/2/20201",
            ]
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_date("text")).collect()) == expected


def test_lag_skips_missing_month_unless_gaps_are_filled(spark):
    rows = [
        ("1/15/2020", 10),
        ("1/31/2020", 5),
        ("12/31/2019", 7),
        ("2/29/2020", 20),
        ("4/1/2020", 40),
    ]
    totals_df = monthly_totals(
        with_order_month(spark.createDataFrame(rows, "order_date string, sales int")),
        [],
    )
    observed, filled = (
        sorted(with_history_features(df, []).collect())
        for df in (totals_df, fill_gaps(totals_df, []))
    )
    assert [(row.month_end.day, row.sales) for row in filled] == [
        (31, 7),
        (31, 15),
        (29, 20),
        (31, 0),
        (30, 40),
    ]
    assert [
        (months[-1].sales_lag_1, months[-1].trend) for months in (observed, filled)
    ] == [(20, 3), (0, 4)]


@pytest.mark.parametrize(
    ("n_months", "training_sizes"), [(6, []), (7, range(1, 7)), (74, range(14, 74, 10))]
)
def test_folds_assign_remainder_to_first_training_set(spark, n_months, training_sizes):
    months_df = spark.range(n_months).selectExpr(
        "last_day(add_months(DATE '2019-01-01', int(id))) AS month_end"
    )
    sizes = (
        expanding_folds(months_df, [])
        .filter("role = 'train'")
        .groupBy("fold")
        .count()
        .sort("fold")
        .collect()
    )
    assert [row["count"] for row in sizes] == list(training_sizes)
    assert [
        months_df.filter(fold.is_train).count() for fold in calendar_folds(months_df)
    ] == list(training_sizes)


def test_global_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    numbered_df = with_global_row_number(spark.range(5000).repartition(3), [desc("id")])
    assert numbered_df.filter("seq_no = 5000 - id").count() == 5000


@pytest.mark.parametrize("n", [3, 1500])
def test_head_rows_below_and_above_limit_pushdown_threshold(spark, n):
    df = spark.range(20_000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    expected = [
        (key, 2 * index + key, index + 1) for key in (0, 1) for index in range(n)
    ]
    assert sorted(head_rows(df, ["key"], ["id"], n).collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [1, 500, 10**6])
def test_group_stats_join_to_every_row_at_any_broadcast_threshold(
    spark, many_partitions, broadcast_bytes
):
    df = spark.range(900).selectExpr("id", "string(if(id < 300, 0, id % 100)) AS key")
    stats_df = df.groupBy("key").count()
    expected = collect_rows(df.join(stats_df, "key"))
    assert_same_rows(
        attach_group_stats(df, stats_df, ["key"], "count", broadcast_bytes), expected
    )


def test_dropping_unknown_column_fails(spark):
    with pytest.raises(MissingColumns, match="row_id"):
        drop_columns(spark.range(1), ["id", "row_id"])


@pytest.mark.parametrize(
    "job",
    [
        features.area_monthly_features,
        features.line_calendar_features,
        profiles.explore_table_profile,
        stages.backtest_fixed_settings,
    ],
)
def test_jobs_report_missing_input_column(spark, empty_dir, tmp_path, job):
    read_order_lines(spark, empty_dir).drop("quantity").write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )
    with pytest.raises(MissingColumns, match="order_lines: quantity"):
        job(spark, str(tmp_path))


def test_feature_jobs_report_dropped_line_counts(spark, tmp_path):
    lines = [
        make_order_line(1, 0, 5),
        make_order_line(2, 0, None, postal_code=None),
        make_order_line(3, 0, None, order_date="tbd"),
    ]
    data_dir = write_tables(tmp_path / "tables", order_lines=lines)
    features.area_monthly_features(spark, data_dir, str(tmp_path))
    features.line_calendar_features(spark, data_dir, str(tmp_path))
    assert read_json_output(tmp_path / "unused_lines") == [
        {"n_lines": 3, "n_without_area": 1, "n_without_valid_date": 1}
    ]
    assert read_json_output(tmp_path / "dropped_lines") == [
        {"n_lines": 3, "n_dropped_for_date": 1, "n_dropped_for_nulls": 1}
    ]


def test_pivot_creates_one_column_per_category_spelling(spark, tmp_path, configure):
    lines = [
        make_order_line(1, 0, 5, sub_category=name)
        for name in ("chairs", "Chairs", "a.b", None)
    ]
    data_dir = write_tables(tmp_path / "tables", order_lines=lines)
    features.pivot_all_categories(spark, data_dir, str(tmp_path))
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    assert wide_df.columns == [
        "month_end",
        "qty_1_chairs",
        "qty_2_a_b",
        "qty_3_chairs",
        "sales",
    ]
    configure({"spark.sql.pivotMaxValues": "2"})
    with pytest.raises(ValueError, match="pivotMaxValues"):
        features.pivot_all_categories(spark, data_dir)


class StubSessionWithoutCheckpointDir:
    """Stub for a SparkSession, its SparkContext and its conf, with no checkpoint directory configured."""

    def __init__(self, master):
        self.master, self.sparkContext, self.conf, self.folder = master, self, {}, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_checkpoint_dir_is_optional_only_in_local_mode(spark):
    assert ensure_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    local_session = StubSessionWithoutCheckpointDir("local[2]")
    assert (
        ensure_shared_folder(local_session)
        == ensure_shared_folder(local_session)
        == local_session.folder
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(StubSessionWithoutCheckpointDir("yarn"))
