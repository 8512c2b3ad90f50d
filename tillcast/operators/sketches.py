"""Single-pass approximate aggregations with bounded error. Only fixed-size sketches are shuffled, never raw values."""

import math
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillcast.functions.numeric import finite_or_null, sum_or_zero
from tillcast.operators.columns import Keys, drop_incomplete, normalized_columns
from tillcast.operators.profiling import QUARTILES
from tillcast.workspace import materialize

MERGE_GROUPS = 1024

# A theta sketch with 2 ** 14 entries is exact up to that many distinct values, with a 0.8% standard error above that.
THETA_LG_NOM_ENTRIES = 14


def _group_partitions_for_merge(df: DataFrame) -> GroupedData:
    """Group input partitions for a two-stage merge, so no single task has to merge every partition's sketch."""
    return df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge_group"
    )


def approx_quartiles(
    df: DataFrame, keys: Keys, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles to within ``rank_error`` * n ranks per group and column, with exact count, min and max."""

    def summarize_column(name: str) -> Column:
        quartiles = percentile_approx(
            name, list(QUARTILES.values()), math.ceil(1 / rank_error)
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            F.min(name).alias("min_value"),
            *(quartiles[index].alias(label) for index, label in enumerate(QUARTILES)),
            F.max(name).alias("max_value"),
        )

    finite_df = drop_incomplete(df, keys).select(
        *keys, *(finite_or_null(name).alias(name) for name in columns)
    )
    summaries = finite_df.groupBy(*keys).agg(
        array(*map(summarize_column, columns)).alias("summaries")
    )
    return summaries.select(*keys, inline("summaries")).filter(col("n") > 0)


def _find_constant_columns(df: DataFrame, candidate_cols: Sequence[str]) -> list[str]:
    """Return the candidate columns that have at most one distinct non-null value."""
    constant_checks = [F.min(name).eqNullSafe(F.max(name)) for name in candidate_cols]
    return (
        list(compress(candidate_cols, df.agg(*constant_checks).first()))
        if candidate_cols
        else []
    )


def approx_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column, with an exact non-null count and an exact ``is_constant`` flag.

    The estimate uses the column's smallest hashes, so duplicates and row order do not affect it. Only columns with
    at most one distinct hash, which take up very little space, are rescanned to confirm that they are constant.
    """

    def build_sketch(name: str) -> Column:
        return struct(
            count(name).alias("n"),
            theta_sketch_agg(name, THETA_LG_NOM_ENTRIES).alias("sketch"),
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        estimate = theta_sketch_estimate(
            theta_union_agg(col(name)["sketch"], THETA_LG_NOM_ENTRIES)
        )
        return struct(lit(name), sum_or_zero(col(name)["n"]), estimate)

    normalized_df = df.withColumns(normalized_columns(df))
    hashed_df = normalized_df.withColumns(
        {name: when(isnotnull(name), xxhash64(name)) for name in df.columns}
    )
    sketches = _group_partitions_for_merge(hashed_df).agg(
        *map(build_sketch, df.columns)
    )
    per_column = inline("summaries").alias("column_name", "n_values", "approx_distinct")
    estimates = materialize(
        sketches.agg(array(*map(merge_sketches, df.columns)).alias("summaries")).select(
            per_column
        )
    )
    candidate_cols = [
        row.column_name
        for row in estimates.filter(col("approx_distinct") <= 1).collect()
    ]
    return estimates.withColumn(
        "is_constant",
        col("column_name").isin(_find_constant_columns(normalized_df, candidate_cols)),
    )


def frequent_values(
    df: DataFrame, column: str, min_support: float, max_error: float
) -> DataFrame:
    """Find values with a frequency of at least ``min_support``, with counts accurate to within ``max_error``.

    Both are fractions of the non-null row count. Values rarer than ``min_support - max_error`` are never returned.
    The sketch's error is at most 3.5 / tracked items; it is sized to use half of ``max_error`` on each side of the
    threshold.
    """
    k = lit(math.ceil(1 / (min_support - max_error)))
    max_items_tracked = lit(math.ceil(7 / max_error))
    sketches = _group_partitions_for_merge(drop_incomplete(df, [column])).agg(
        call_function("approx_top_k_accumulate", col(column), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n"),
    )
    # Group by a constant: a global aggregate would combine zero sketches on empty partitions, which Spark cannot do.
    merged_df = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    candidates = merged_df.select(
        inline(top_k).alias(column, "approx_lines"), "n_total"
    )
    return candidates.filter(
        col("approx_lines") >= (min_support - max_error / 2) * col("n_total")
    )
