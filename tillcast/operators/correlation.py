"""Pearson and Spearman correlation, with significance tests."""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from tillcast.functions.numeric import (
    correlation_from_moments,
    finite_or_null,
    pearson,
    square,
    sum_or_zero,
    is_non_constant,
)
from tillcast.functions.tails import correlation_p_value
from tillcast.operators.columns import Keys, drop_incomplete, melt, fill_missing_labels
from tillcast.operators.ordering import partition_by_range
from tillcast.operators.quantiles import with_ranks

# Sines of different months can differ only by floating point noise, so smaller ranges are treated as constant.
NEGLIGIBLE_RANGE = 1e-9


def _select_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(finite_or_null(name).alias(name) for name in columns))


def _stack_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot column pairs into rows of (``pair`` index, ``a``, ``b``), dropping rows with a missing value."""
    stack_args = [
        arg for pair_id, pair in enumerate(pairs) for arg in (lit(pair_id), *pair)
    ]
    return df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b")
    ).dropna()


def _name_pairs(summary: DataFrame, pair_ids: dict[tuple[str, str], int]) -> DataFrame:
    """Replace the ``pair`` index with ``column_a`` and ``column_b``. Pairs with no rows get ``n`` = 0."""
    labels = [
        {"pair": pair_id, "column_a": a, "column_b": b}
        for (a, b), pair_id in pair_ids.items()
    ]
    return fill_missing_labels(summary, labels, ["n"]).drop("pair")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` and the row count ``n`` per ordered column pair, using rows where both are finite."""

    def pair_stats(a: str, b: str) -> Column:
        x, y = (when(isnotnull(other), col(name)) for name, other in ((a, b), (b, a)))
        r = when(is_non_constant(a), 1.0) if a == b else pearson(x, y)
        return struct(count(x).alias("n"), r.alias("r"))

    aliases = {
        pair: f"cell_{index}"
        for index, pair in enumerate(combinations_with_replacement(sorted(columns), 2))
    }
    triangle = _select_finite(df, columns).agg(
        *(pair_stats(*pair).alias(name) for pair, name in aliases.items())
    )
    cells = [
        arg
        for a, b in product(columns, columns)
        for arg in (lit(a), lit(b), aliases[min(a, b), max(a, b)])
    ]
    matrix = triangle.select(
        stack(lit(len(columns) ** 2), *cells).alias("column_a", "column_b", "cell")
    )
    return matrix.select("column_a", "column_b", "cell.*")


def label_correlations(
    df: DataFrame, keys: Keys, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the row count ``n`` and Pearson's ``r`` with the label for each group and ``feature``."""
    long_df = melt(
        df,
        [*keys, label],
        {name: col(name).cast("double") for name in features},
        "feature",
        "value",
    )
    min_range = least(F.max("value") - F.min("value"), F.max(label) - F.min(label))
    r = when(min_range >= NEGLIGIBLE_RANGE, pearson(col("value"), col(label)))
    return long_df.groupBy(*keys, "feature").agg(count("*").alias("n"), r.alias("r"))


def pearson_test(df: DataFrame, keys: Keys, x: str, y: str) -> DataFrame:
    """Compute ``n``, Pearson's ``r`` and the two-sided ``p_value`` for zero correlation in each group."""
    grouped = drop_incomplete(df, [*keys, x, y]).groupBy(*keys)
    correlations = grouped.agg(
        count("*").alias("n"), pearson(col(x), col(y)).alias("r")
    )
    return correlations.withColumn("p_value", correlation_p_value(col("r"), col("n")))


def _with_centred_rank(counts: DataFrame, keys: Keys, column: str) -> DataFrame:
    """Add ``rank``, the rank by ``column`` (ties averaged) minus the group's mean rank.

    Also add ``deviation``, the value minus the group mean.
    """
    partitioned = partition_by_range(
        counts.withColumnRenamed(column, "value"), [*keys, "value"]
    )
    centred = {
        "rank": col("mid_rank") - (col("n") + 1) / 2,
        "deviation": col("value") - col("mean"),
    }
    return with_ranks(partitioned, keys).withColumns(centred)


def linear_and_rank_correlation(df: DataFrame, keys: Keys, x: str, y: str) -> DataFrame:
    """Compute ``n``, Pearson's ``r`` and the exact Spearman ``rho`` (ties averaged) per group in a single scan.

    Distinct (x, y) pairs are ranked by x, their ranks are summed per y, and those sums are ranked by y, so
    ranks are never joined back to rows. Pass the higher-cardinality column as ``x``.
    """
    weight = col("weight")
    scores = ("deviation", "rank")
    pair_counts = (
        drop_incomplete(df, [*keys, x, y])
        .groupBy(*keys, x, y)
        .agg(count("*").alias("weight"))
    )
    sums_by_y = (
        _with_centred_rank(pair_counts, keys, x)
        .groupBy(*keys, y)
        .agg(
            F.sum(weight).alias("weight"),
            *(F.sum(weight * col(score)).alias(f"{score}_sum") for score in scores),
            *(
                F.sum(weight * square(col(score))).alias(f"{score}_squares")
                for score in scores
            ),
        )
    )

    def correlation(score: str) -> Column:
        products = F.sum(col(score) * col(f"{score}_sum"))
        return correlation_from_moments(
            products, F.sum(f"{score}_squares"), F.sum(weight * square(col(score)))
        )

    r, rho = map(correlation, scores)
    # Use ranks to detect constant columns exactly, since non-zero deviations may be rounding noise.
    aggregates = [
        sum_or_zero(weight).alias("n"),
        when(rho.isNotNull(), r).alias("r"),
        rho.alias("rho"),
    ]
    return _with_centred_rank(sums_by_y, keys, y).groupBy(*keys).agg(*aggregates)


def spearman_test(df: DataFrame, keys: Keys, x: str, y: str) -> DataFrame:
    """Compute ``n``, the exact Spearman ``rho`` (ties averaged) and its two-sided ``p_value`` per group."""
    correlations = linear_and_rank_correlation(df, keys, x, y).drop("r")
    return correlations.withColumn("p_value", correlation_p_value(col("rho"), col("n")))


def _bucket_edges(quantiles: Sequence[float]) -> list[float]:
    """Return splits that give each quantile its own bucket, so a heavily tied value never shares a bucket."""
    points = quantiles or [0.0]
    return sorted(
        {
            -math.inf,
            *points,
            *(math.nextafter(point, math.inf) for point in points),
            math.inf,
        }
    )


def _bucketize_by_quantile(df: DataFrame, n_cuts: int) -> DataFrame:
    """Replace each value with its bucket index, splitting each column at ``n_cuts`` approximate quantiles."""
    quantiles = df.approxQuantile(
        df.columns, [cut / n_cuts for cut in range(n_cuts + 1)], 0.25 / n_cuts
    )
    out_cols = [f"cell_{name}" for name in df.columns]
    bucketizer = Bucketizer(
        splitsArray=list(map(_bucket_edges, quantiles)),
        inputCols=df.columns,
        outputCols=out_cols,
    )
    return bucketizer.transform(df).select(*out_cols).toDF(*df.columns)


def approx_spearman_matrix(
    df: DataFrame, columns: Sequence[str], n_cuts: int = 64
) -> DataFrame:
    """Compute an approximate Spearman ``rho`` and the exact ``n`` for every pair of columns.

    Ranking quantile buckets instead of values takes two scans and no sort, and each pair's contingency table has
    at most (2 * n_cuts + 3) ** 2 rows. Buckets are computed per pair, from the rows where both values are finite.
    """
    pairs = list(combinations(columns, 2))
    masked_cols = [
        when(isnotnull(other), col(name) + 0.0).alias(f"{name}_with_{other}")
        for pair in pairs
        for name, other in (pair, pair[::-1])
    ]
    bucketized = _bucketize_by_quantile(
        _select_finite(df, columns).select(*masked_cols), n_cuts
    )
    stacked = _stack_pairs(
        bucketized, [(f"{a}_with_{b}", f"{b}_with_{a}") for a, b in pairs]
    )
    bucket_counts = stacked.groupBy("pair", "a", "b").count()

    def centred_rank(column: str) -> Column:
        n_rows = F.sum("count")
        pair_window = Window.partitionBy("pair")
        return (
            n_rows.over(pair_window.orderBy(column))
            - n_rows.over(pair_window.orderBy(desc(column)))
        ) / 2

    a = col("a")
    b = col("b")
    weight = col("count")
    rho = correlation_from_moments(
        F.sum(weight * a * b), F.sum(weight * a * a), F.sum(weight * b * b)
    )
    ranked = bucket_counts.withColumns({"a": centred_rank("a"), "b": centred_rank("b")})
    correlations = ranked.groupBy("pair").agg(
        F.sum(weight).alias("n"), rho.alias("rho")
    )
    return _name_pairs(
        correlations, {pair: pair_id for pair_id, pair in enumerate(pairs)}
    )
