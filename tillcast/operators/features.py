"""The monthly feature table used to train the forecasting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_filter,
    map_from_entries,
    row_number,
    struct,
    when,
)

from tillcast.functions.dates import cyclic_encode, months_apart, shift_month
from tillcast.functions.numeric import sum_or_zero
from tillcast.operators.columns import Keys, cast_to_double
from tillcast.operators.monthly import month_window, monthly_totals, with_order_month

# Maps each monthly quantity feature column to its sub-category.
QUANTITY_FEATURES = {
    "qty_bookcases": "Bookcases",
    "qty_chairs": "Chairs",
    "qty_furnishings": "Furnishings",
    "qty_tables": "Tables",
}

N_LAGS = 6
LAG_FEATURES = tuple(f"sales_lag_{lag}" for lag in range(1, N_LAGS + 1))

# Features that are available before the month begins.
HISTORY_FEATURES = ("month_sin", "month_cos", *LAG_FEATURES, "trend")
MODEL_FEATURES = (*QUANTITY_FEATURES, *HISTORY_FEATURES)

FEATURE_TABLE_COLUMNS = {
    "month_end": "date",
    **dict.fromkeys(QUANTITY_FEATURES, "bigint"),
    **dict.fromkeys(("sales", "month_sin", "month_cos", *LAG_FEATURES), "double"),
    "trend": "bigint",
}

# The order-line columns required to build the features, in addition to the series key.
SOURCE_COLUMNS = ("order_date", "sub_category", "sales", "quantity")


def category_quantities() -> list[Column]:
    """Return aggregate expressions for the units sold in each modelled sub-category."""
    return [
        sum_or_zero(when(col("sub_category") == category, col("quantity"))).alias(name)
        for name, category in QUANTITY_FEATURES.items()
    ]


def category_totals(order_lines: DataFrame, keys: Keys) -> DataFrame:
    """Compute monthly totals with the quantity columns and ``n_categorized``, the count of lines with a sub-category.

    Conditional sums produce the pivot and the total in one aggregation, which avoids a join.
    """
    n_categorized = count("sub_category").alias("n_categorized")
    return monthly_totals(
        with_order_month(order_lines), keys, n_categorized, *category_quantities()
    )


def with_history_features(totals: DataFrame, keys: Keys) -> DataFrame:
    """Add the cyclic month encoding, six row-based sales lags (null if unavailable) and the 0-based ``trend``."""
    window = month_window(keys)
    return cast_to_double(totals, "sales").select(
        "*",
        *cyclic_encode("month_end"),
        *(
            F.lag("sales", lag).over(window).alias(name)
            for lag, name in enumerate(LAG_FEATURES, 1)
        ),
        (row_number().over(window) - 1).cast("bigint").alias("trend"),
    )


def has_all_lags() -> Column:
    """Return whether a row is past its series' warm-up period, so that all lags are available."""
    return col("trend") >= N_LAGS


def features_from_totals(totals: DataFrame, keys: Keys) -> DataFrame:
    """Build the feature table from the output of ``category_totals``."""
    categorized = totals.filter(col("n_categorized") > 0)
    return (
        with_history_features(categorized, keys)
        .filter(has_all_lags())
        .select(*keys, *FEATURE_TABLE_COLUMNS)
    )


def monthly_features(order_lines: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate order lines to one row per series and month: quantities, sales, month encoding, six lags and trend.

    Months without a categorized line are excluded, so lags skip them. The six warm-up rows are dropped.
    """
    return features_from_totals(category_totals(order_lines, keys), keys)


def advance_history_features(sales: Column) -> dict[str, Column]:
    """Return the column updates that advance the history features by one month, given the current month's sales."""
    month = shift_month("month_end", 1)
    month_sin, month_cos = cyclic_encode(month)
    lags = dict(zip(LAG_FEATURES, [sales, *map(col, LAG_FEATURES[:-1])]))
    return {
        "month_end": month,
        "month_sin": month_sin,
        "month_cos": month_cos,
        **lags,
        "trend": col("trend") + 1,
    }


def next_month_features(totals: DataFrame, keys: Keys) -> DataFrame:
    """Build one row of history features per series for the month after its last; missing months count as 0.

    ``basis`` maps the months the row depends on (the first and the last six) to their exact sales. Combining those
    totals with any new sales is enough to update the row incrementally.
    """
    start = col("first_month")
    month = col("month_end")
    basis = col("basis")

    def lagged_sales(lag: int) -> Column:
        lag_month = shift_month(month, -lag)
        return when(
            lag_month >= start, coalesce(basis[lag_month].cast("double"), lit(0.0))
        )

    series = totals.groupBy(*keys).agg(
        F.min("month_end").alias("first_month"),
        shift_month(F.max("month_end"), 1).alias("month_end"),
        map_from_entries(collect_list(struct("month_end", "sales"))).alias("basis"),
    )
    return series.select(
        *keys,
        month,
        *cyclic_encode(month),
        *(lagged_sales(lag).alias(name) for lag, name in enumerate(LAG_FEATURES, 1)),
        months_apart(month, start).cast("bigint").alias("trend"),
        map_filter(
            basis, lambda key, _: (key == start) | (months_apart(month, key) <= N_LAGS)
        ).alias("basis"),
    )
