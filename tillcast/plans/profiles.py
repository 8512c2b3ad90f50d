"""Exploratory analysis of order lines: profiles, rankings, summary statistics and low-cost approximations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    desc_nulls_last,
    spark_partition_id,
)

from tillcast.functions.dates import parse_date
from tillcast.operators import profiling, sketches
from tillcast.operators.columns import cast_to_double, drop_columns, drop_incomplete
from tillcast.operators.ordering import head_rows, with_global_row_number
from tillcast.sources.tables import (
    AREA_KEYS,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    STATE_KEYS,
    read_order_lines,
)


def explore_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all non-ID columns: table shape, missing values and summary statistics with exact quartiles."""
    return profiling.table_profile(
        drop_columns(read_order_lines(spark, data_dir), ID_COLUMNS)
    )


def screen_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column to detect constant and identifier-like columns."""
    return profiling.column_cardinalities(read_order_lines(spark, data_dir))


def describe_sales_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of line-level sales per area.

    Statistics are null for an area with no sales values.
    """
    return profiling.describe(
        read_order_lines(spark, data_dir, *AREA_KEYS, "sales"), AREA_KEYS, "sales"
    )


def sales_skew_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of line-level sales per sub-category and count outliers outside Tukey's fences."""
    lines = read_order_lines(spark, data_dir, "sub_category", "sales")
    return profiling.skew_and_outliers(lines, ["sub_category"], "sales")


def first_order_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each area's first ``n`` order lines with a valid date, ordered by date and then ``row_id``."""
    output_columns = ["row_id", "order_date", "sub_category", "sales", "quantity"]
    lines = read_order_lines(spark, data_dir, *AREA_KEYS, *output_columns).withColumn(
        "order_date", parse_date("order_date")
    )
    first_lines = head_rows(
        drop_incomplete(lines, AREA_KEYS),
        AREA_KEYS,
        [asc_nulls_last("order_date"), "row_id"],
        n,
    )
    return drop_incomplete(first_lines, ["order_date"]).select(
        *AREA_KEYS, "seq_no", *output_columns
    )


def sales_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level sales numbered by date and then ``row_id``; lines without a valid date sort last."""
    lines = read_order_lines(spark, data_dir, "row_id", "order_date", "sales")
    # Duplicates are interchangeable. Breaking ties by input partition lets a skewed key span several range partitions.
    parsed_lines = lines.withColumns(
        {"order_date": parse_date("order_date"), "split": spark_partition_id()}
    )
    return with_global_row_number(
        parsed_lines, [asc_nulls_last("order_date"), "row_id", "split"]
    ).select("seq_no", *lines.columns)


def product_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product names by descending order-line count, breaking ties by name."""
    counts = profiling.value_counts(
        read_order_lines(spark, data_dir, "product_name"), "product_name", "n_lines"
    )
    return with_global_row_number(counts, [desc("n_lines"), "product_name"])


def top_states_by_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` states by number of order lines with non-null sales, breaking ties by name."""
    state_stats = profiling.group_mean_count(
        read_order_lines(spark, data_dir, *STATE_KEYS, "sales"), STATE_KEYS, "sales"
    )
    return head_rows(
        state_stats.drop("mean_sales"), [], [desc("n_sales"), *STATE_KEYS], n
    )


def state_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by descending mean sales per line, including the sample size of each mean."""
    state_stats = profiling.group_mean_count(
        read_order_lines(spark, data_dir, *STATE_KEYS, "sales"), STATE_KEYS, "sales"
    )
    return cast_to_double(
        with_global_row_number(
            state_stats, [desc_nulls_last("mean_sales"), *STATE_KEYS]
        ),
        "mean_sales",
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each measure per sub-category in one pass, with at most 0.1% rank error."""
    lines = read_order_lines(spark, data_dir, "sub_category", *MEASURE_COLUMNS)
    return sketches.approx_quartiles(lines, ["sub_category"], MEASURE_COLUMNS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column as a low-cost check for constant and identifier-like columns."""
    return sketches.approx_cardinalities(read_order_lines(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the product names that appear in at least ``share`` of the order lines.

    Counts are accurate to within ``error`` times the total number of lines.
    """
    return sketches.frequent_values(
        read_order_lines(spark, data_dir, "product_name"), "product_name", share, error
    )
