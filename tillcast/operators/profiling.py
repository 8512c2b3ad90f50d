"""Data profiling: table shape, missing values, summary statistics and value frequencies."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillcast.functions.numeric import square, sum_or_zero, is_non_constant
from tillcast.operators.columns import (
    Keys,
    drop_incomplete,
    melt,
    melt_numbers,
    normalized_columns,
    fill_missing_labels,
)
from tillcast.operators.ordering import head_rows
from tillcast.operators.quantiles import counts_with_summary, quantile, summarize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = Decimal("1.5")


def missing_values(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column in one scan, along with the table shape and a table-wide ``any_missing`` flag."""
    columns = normalized_columns(df)
    missing_counts = array(*(count("*") - count(column) for column in columns.values()))
    totals = df.agg(count("*").alias("n_rows"), missing_counts.alias("missing"))
    per_column = explode(map_from_arrays(lit(list(columns)), "missing")).alias(
        "column_name", "n_missing"
    )
    return totals.select("*", per_column).select(
        "column_name",
        "n_rows",
        lit(len(columns)).alias("n_columns"),
        "n_missing",
        (array_max("missing") > 0).alias("any_missing"),
    )


def describe(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Compute the count ``n``, mean, sample standard deviation, min, max and exact quartiles per group."""
    n = F.sum("weight")
    sum_of_squares = when(
        is_non_constant("value"),
        F.sum(col("weight") * square(col("value") - col("mean"))),
    ).otherwise(0.0)
    return summarize(
        df,
        keys,
        value_col,
        sum_or_zero("weight").alias("n"),
        F.max("mean").alias(f"mean_{value_col}"),
        when(n > 1, sqrt(sum_of_squares / (n - 1))).alias(f"std_{value_col}"),
        F.min("value").cast("double").alias(f"min_{value_col}"),
        *(quantile(p).cast("double").alias(name) for name, p in QUARTILES.items()),
        F.max("value").cast("double").alias(f"max_{value_col}"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with missing counts and, for numeric columns, statistics of the finite values."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    summary = describe(melt_numbers(df, [], numeric_cols), ["column_name"], "value")
    n_values = when(col("column_name").isin(numeric_cols), coalesce("n", lit(0)))
    profile = missing_values(df).join(summary, "column_name", "left")
    return profile.withColumn("n", n_values).withColumnRenamed("n", "n_values")


def skew_and_outliers(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Compute skewness, Tukey's fences, outlier counts and the sum of high outliers per group.

    Values exactly on a fence are not outliers.
    """
    q1, q3 = quantile(0.25), quantile(0.75)
    fence_offset = (q3 - q1) * lit(IQR_MULTIPLIER)
    counts = counts_with_summary(
        df,
        keys,
        value_col,
        F.max("mean").alias("mean"),
        (q1 - fence_offset).alias("low"),
        (q3 + fence_offset).alias("high"),
    )
    value, weight = col("value"), col("weight")
    m2, m3 = (
        F.sum(weight * F.pow(value - col("mean"), power)) / F.sum(weight)
        for power in (2, 3)
    )
    return counts.groupBy(*keys).agg(
        F.sum(weight).alias("n"),
        when(is_non_constant(value), try_divide(m3, F.pow(m2, 1.5))).alias("skewness"),
        F.max(col("low").cast("double")).alias("low_fence"),
        F.max(col("high").cast("double")).alias("high_fence"),
        sum_or_zero(when(value < col("low"), weight)).alias("n_low"),
        sum_or_zero(when(value > col("high"), weight)).alias("n_high"),
        sum_or_zero(when(value > col("high"), weight * value))
        .cast("double")
        .alias(f"high_{value_col}"),
    )


def value_counts(df: DataFrame, column: str, output_col: str = "n") -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return (
        drop_incomplete(df, [column]).groupBy(column).agg(count("*").alias(output_col))
    )


def group_mean_count(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Compute the mean and count of non-null values per group. Decimal means retain enough precision for ranking."""
    mean = try_divide(F.sum(value_col), count(value_col))
    grouped = drop_incomplete(df, keys).groupBy(*keys)
    return grouped.agg(
        mean.alias(f"mean_{value_col}"), count(value_col).alias(f"n_{value_col}")
    )


def column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute the exact non-null count, distinct count and mode frequency of each column."""
    string_cols = {
        name: column.cast("string") for name, column in normalized_columns(df).items()
    }
    counts = (
        melt(df, [], string_cols, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("count").alias("n_values"),
        count("*").alias("n_distinct"),
        F.max("count").alias("top_count"),
    )
    column_labels = [{"column_name": name} for name in df.columns]
    return fill_missing_labels(summary, column_labels, summary.columns[1:]).withColumns(
        {
            "distinct_share": try_divide("n_distinct", "n_values"),
            "is_constant": col("n_distinct") <= 1,
        }
    )


def stratified_sample(
    df: DataFrame, keys: Keys, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct rows per group, adding the group size ``n_group`` and the sampling ``weight``.

    Rows with the same ``id_col`` are assumed to be duplicates. The rows with the smallest ID hashes are selected,
    so the sample does not depend on the order or partitioning of the input.
    """
    deduplicated_df = drop_incomplete(df, keys).distinct()
    group_sizes = deduplicated_df.groupBy(*keys).agg(count("*").alias("n_group"))
    sampled_df = head_rows(
        deduplicated_df, keys, [xxhash64(id_col, lit(seed)), id_col], size
    )
    weight = col("n_group") / least("n_group", lit(size))
    return sampled_df.join(group_sizes, list(keys)).select(
        *df.columns, "n_group", weight.alias("weight")
    )
