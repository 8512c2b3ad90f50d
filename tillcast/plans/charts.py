"""Jobs that prepare data for the distribution charts: histograms, density curves and the pair plot."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import distributions
from tillcast.operators.columns import melt_factors, melt_numbers
from tillcast.operators.profiling import stratified_sample
from tillcast.sources.tables import NUMERIC_COLUMNS, read_order_lines

# Categorical columns used to group order line sales.
CHART_FACTORS = ("sub_category", "ship_mode", "segment")


def _load_sales_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_factors(
        read_order_lines(spark, data_dir, *CHART_FACTORS, "sales"),
        CHART_FACTORS,
        "sales",
    )


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line sales histograms by sub-category, ship mode and segment, with shared bins per factor."""
    return distributions.grouped_histogram(
        _load_sales_by_factor(spark, data_dir), ["factor"], "group_value", "sales"
    )


def sales_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KDE curves of order line sales on a 200-point grid, to overlay on the histograms.

    Multiply a density by its ``n`` and the factor's bin width to scale it to the histogram counts.
    """
    return distributions.grouped_kde(
        _load_sales_by_factor(spark, data_dir), ["factor"], "group_value", "sales"
    )


def pairwise_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines on a 20x20 grid per numeric column pair and sub-category, in place of scatter plots."""
    order_lines = read_order_lines(spark, data_dir, "sub_category", *NUMERIC_COLUMNS)
    return distributions.pairwise_bins(order_lines, "sub_category", NUMERIC_COLUMNS)


def approx_pairplot_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate KDE curves to within 1% per numeric column and sub-category, for the pair plot diagonal."""
    order_lines = read_order_lines(spark, data_dir, "sub_category", *NUMERIC_COLUMNS)
    curve_keys = ["sub_category", "column_name"]
    curves = distributions.binned_kde(
        melt_numbers(order_lines, ["sub_category"], NUMERIC_COLUMNS),
        curve_keys,
        "value",
    )
    return curves.select(*curve_keys, "grid_no", "n", "bandwidth", "x", "density")


def pairplot_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Draw a deterministic uniform sample of up to ``size`` order lines per sub-category for the pair plot scatter panels."""
    order_lines = read_order_lines(
        spark, data_dir, "row_id", "sub_category", *NUMERIC_COLUMNS
    )
    return stratified_sample(order_lines, ["sub_category"], "row_id", size, seed)
