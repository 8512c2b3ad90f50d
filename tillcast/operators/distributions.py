"""Aggregations for distribution charts: histograms, kernel density estimates and two-dimensional bins."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    rint,
    sequence,
    stack,
    stddev_samp,
    try_divide,
    when,
)

from tillcast.functions.numeric import finite_or_null, square, is_non_constant
from tillcast.operators.columns import Keys, drop_incomplete
from tillcast.operators.lookup import attach_group_stats
from tillcast.operators.ordering import partition_by_range
from tillcast.operators.quantiles import quantile, with_ranks
from tillcast.workspace import materialize

GRID_POINTS = 200

# Beyond this many bandwidths a Gaussian kernel is under 2e-22 of its peak, far below double precision.
KERNEL_CUTOFF = 10

# At this resolution, replacing values with their bin mean changes a kernel by under 0.7% within nine bandwidths.
BINS_PER_BANDWIDTH = 40

# Per-curve grids extend this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 3


def _bin_count() -> Column:
    """Return an aggregate over ranked counts: the larger of the Sturges and Freedman-Diaconis bin counts."""
    n = F.sum("weight")
    span = (F.max("value") - F.min("value")).cast("double")
    iqr = (quantile(0.75) - quantile(0.25)).cast("double")
    # The bit length of n - 1 equals ceil(log2(n)) and avoids floating point error at powers of two.
    sturges = length(F.bin(n - 1)) + 1
    freedman_diaconis = ceil(try_divide(span, 2 * iqr * F.pow(n, -1 / 3)))
    return when(
        is_non_constant("value"), greatest(sturges, freedman_diaconis)
    ).otherwise(1)


def grouped_histogram(df: DataFrame, keys: Keys, group: str, value: str) -> DataFrame:
    """Count rows per group and non-empty bin of a decimal ``value``; all groups of a key share equal-width bins.

    Value counts are computed once and used for both the bin edges and the frequencies. Bins are assigned with exact
    arithmetic, and the last bin includes the maximum.
    """
    grouped = drop_incomplete(df, [*keys, group, value]).groupBy(
        *keys, group, col(value).alias("value")
    )
    counts = partition_by_range(
        grouped.agg(count("*").alias("weight")), [*keys, "value"]
    )
    aggregates = [
        F.sum("weight").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    bins = materialize(
        with_ranks(counts, keys)
        .groupBy(*keys)
        .agg(*aggregates, _bin_count().alias("n_bins"))
    )
    n_bins = col("n_bins")
    low = col("low")
    span = col("high") - col("low")
    # Decimal division is slow, so find the nearest edge in floating point, then pick the bin by decimal comparison.
    offset = col("value") - low
    nearest_edge = rint(offset.cast("double") * n_bins / span.cast("double")).cast(
        "bigint"
    )
    exact_bin = col("edge_no") - (offset * n_bins < span * col("edge_no")).cast("int")

    def bin_edge(index: Column) -> Column:
        return (low * n_bins + span * index).cast("double") / n_bins

    return (
        attach_group_stats(counts, bins, keys, "n")
        .withColumn("edge_no", when(n_bins > 1, nearest_edge).otherwise(0))
        .withColumn("bin_no", least(exact_bin, n_bins - 1))
        .groupBy(*keys, group, "bin_no", "n_bins", "low", "high")
        .agg(F.sum("weight").alias("n_lines"))
        .withColumns(
            {
                "bin_low": bin_edge(col("bin_no")),
                "bin_high": bin_edge(col("bin_no") + 1),
            }
        )
        .select(*keys, group, "bin_no", "n_bins", "bin_low", "bin_high", "n_lines")
    )


def _curve_stats(df: DataFrame, curve_keys: Keys) -> DataFrame:
    """Compute ``n``, the min and max, and Scott's ``bandwidth`` (null for constant values) per curve."""
    n = count("*")
    return df.groupBy(*curve_keys).agg(
        n.alias("n"),
        when(is_non_constant("value"), stddev_samp("value") * F.pow(n, -0.2)).alias(
            "bandwidth"
        ),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _density_on_grid(
    points: DataFrame, curves: DataFrame, curve_keys: Keys
) -> DataFrame:
    """Sum Gaussian kernels of weighted ``points`` on each curve's grid from ``low`` to ``high``.

    Each kernel is evaluated only at grid points within ``KERNEL_CUTOFF`` bandwidths. Bandwidths shrink as the
    data grows, so larger inputs need fewer evaluations per point.
    """
    low = col("low")
    bandwidth = col("bandwidth")
    value = col("value")
    step = (col("high") - low) / (GRID_POINTS - 1)
    x = when(col("grid_no") < GRID_POINTS - 1, low + col("grid_no") * step).otherwise(
        col("high")
    )
    first = greatest(
        ceil((value - KERNEL_CUTOFF * bandwidth - low) / step), lit(0)
    ).cast("int")
    last = least(
        floor((value + KERNEL_CUTOFF * bandwidth - low) / step), lit(GRID_POINTS - 1)
    ).cast("int")
    kernel_sums = (
        points.withColumn(
            "grid_no", explode(when(first <= last, sequence(first, last)))
        )
        .groupBy(*curve_keys, "grid_no")
        .agg(
            F.sum(col("weight") * exp(-0.5 * square((x - value) / bandwidth))).alias(
                "kernels"
            )
        )
    )
    density = coalesce("kernels", lit(0.0)) / (
        col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        curves.withColumn("grid_no", explode(sequence(lit(0), lit(GRID_POINTS - 1))))
        .join(kernel_sums, [*curve_keys, "grid_no"], "left")
        .select(
            *curve_keys,
            "grid_no",
            x.alias("x"),
            "n",
            "bandwidth",
            density.alias("density")
        )
    )


def grouped_kde(df: DataFrame, keys: Keys, group: str, value: str) -> DataFrame:
    """Compute the exact Gaussian KDE of each group, on a grid shared by all groups of a key."""
    curve_keys = [*keys, group]
    valid_df = drop_incomplete(df, [*curve_keys, value]).select(
        *curve_keys, col(value).cast("double").alias("value")
    )
    stats = materialize(_curve_stats(valid_df, curve_keys))
    grid_bounds = stats.groupBy(*keys).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    curves = materialize(
        stats.filter(col("bandwidth") > 0)
        .drop("low", "high")
        .join(grid_bounds, list(keys))
    )
    counts = valid_df.groupBy(*curve_keys, "value").agg(count("*").alias("weight"))
    return _density_on_grid(
        attach_group_stats(counts, curves, curve_keys, "n"), curves, curve_keys
    )


def binned_kde(df: DataFrame, curve_keys: Keys, value: str) -> DataFrame:
    """Approximate each curve's KDE on its own grid, to within 1% of the exact density.

    Values are pre-aggregated into narrow bins on the map side, so kernel cost is independent of the row count.
    """
    valid_df = drop_incomplete(df, [*curve_keys, value]).select(
        *curve_keys, col(value).cast("double").alias("value")
    )
    bandwidth = col("bandwidth")
    grid_bounds = {
        "low": col("low") - GRID_MARGIN * bandwidth,
        "high": col("high") + GRID_MARGIN * bandwidth,
    }
    curves = materialize(
        _curve_stats(valid_df, curve_keys)
        .filter(bandwidth > 0)
        .withColumns(grid_bounds)
    )
    points = (
        attach_group_stats(valid_df, curves, curve_keys, "n")
        .groupBy(
            *curves.columns,
            floor((col("value") - col("low")) / bandwidth * BINS_PER_BANDWIDTH)
        )
        .agg(count("*").alias("weight"), avg("value").alias("value"))
    )
    return _density_on_grid(points, curves, curve_keys)


def _equal_width_bin(
    value: Column, low: float | None, high: float | None, n_bins: int
) -> Column:
    if low == high:
        return when(value.isNotNull(), 0)
    bin_index = least(floor((value - low) / (high - low) * n_bins), lit(n_bins - 1))
    return when(value.isNotNull(), bin_index.cast("int"))


def pairwise_bins(
    df: DataFrame, group: str, columns: Sequence[str], n_bins: int = 20
) -> DataFrame:
    """Count rows per column pair, group and two-dimensional bin, using rows where both values are finite."""
    finite_df = drop_incomplete(df, [group]).select(
        group, *(finite_or_null(name).alias(name) for name in columns)
    )
    bounds = finite_df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    bins = [
        _equal_width_bin(col(name), *bounds[name], n_bins).alias(name)
        for name in columns
    ]
    stack_args = [
        arg for x, y in combinations(columns, 2) for arg in (lit(x), lit(y), x, y)
    ]
    stacked = stack(lit(math.comb(len(columns), 2)), *stack_args).alias(
        "column_x", "column_y", "bin_x", "bin_y"
    )
    return (
        finite_df.groupBy(group, *bins)
        .count()
        .select(group, "count", stacked)
        .dropna()
        .groupBy("column_x", "column_y", group, "bin_x", "bin_y")
        .agg(F.sum("count").alias("n_lines"))
    )
