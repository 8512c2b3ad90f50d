"""Loaders for the time series and feature tables shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_end
from tillcast.functions.numeric import sum_or_zero
from tillcast.operators.columns import Keys, filter_categories
from tillcast.operators.features import SOURCE_COLUMNS, monthly_features
from tillcast.operators.monthly import (
    monthly_totals,
    resample_monthly,
    with_order_month,
)
from tillcast.operators.pivot import pivot_categories
from tillcast.sources.tables import (
    COMPANY_KEYS,
    STORE_KEYS,
    read_order_lines,
    read_table,
)
from tillcast.workspace import materialize

# Sub-categories whose combined sales are used in the trend and autocorrelation analyses.
TARGET_CATEGORIES = ("Chairs", "Bookcases")


def load_order_totals(spark: SparkSession, data_dir: str, keys: Keys) -> DataFrame:
    """Return exact sales totals and line counts per series key and observed month."""
    return monthly_totals(
        with_order_month(
            read_order_lines(spark, data_dir, *keys, "order_date", "sales")
        ),
        keys,
    )


def load_company_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate order lines by date string and sub-category, so thousands of dates are parsed, not billions."""
    grouped = read_order_lines(spark, data_dir, *SOURCE_COLUMNS).groupBy(
        "order_date", "sub_category"
    )
    return grouped.agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")
    )


def load_feature_table(spark: SparkSession, data_dir: str, keys: Keys) -> DataFrame:
    """Build the monthly feature table per series key from the order lines."""
    lines = (
        read_order_lines(spark, data_dir, *keys, *SOURCE_COLUMNS)
        if keys
        else load_company_daily_totals(spark, data_dir)
    )
    return monthly_features(lines, keys)


def load_monthly_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide monthly sales with a pivoted quantity column for each sub-category in the data."""
    lines = with_order_month(load_company_daily_totals(spark, data_dir))
    agg_exprs = [sum_or_zero(name).alias(name) for name in ("quantity", "sales")]
    category_totals = materialize(
        lines.groupBy("month_end", "sub_category").agg(*agg_exprs)
    ).dropna(subset="month_end")
    return pivot_categories(category_totals, COMPANY_KEYS)


def load_target_category_series(
    spark: SparkSession, data_dir: str, keys: Keys
) -> DataFrame:
    """Return gap-filled monthly sales of chairs and bookcases."""
    lines = read_order_lines(
        spark, data_dir, *keys, "order_date", "sub_category", "sales"
    )
    return resample_monthly(
        with_order_month(filter_categories(lines, "sub_category", TARGET_CATEGORIES)),
        keys,
    )


def load_store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales for each franchise store, from its first ledger entry to its last."""
    entries = read_table(
        spark, data_dir, "store_ledger", *STORE_KEYS, "month_end", "sales"
    )
    return resample_monthly(
        entries.withColumn("month_end", month_end("month_end")), STORE_KEYS
    )
