"""Jobs that build feature tables and regularly spaced time series from order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, isnull, when

from tillcast.functions.csv_text import is_latin1_encodable
from tillcast.functions.dates import (
    DEFAULT_DATE_FORMAT,
    calendar_parts,
    cyclic_encode,
    parse_date,
)
from tillcast.functions.numeric import sum_or_zero
from tillcast.operators.columns import cast_to_double, drop_incomplete
from tillcast.operators.correlation import label_correlations
from tillcast.operators.features import (
    FEATURE_TABLE_COLUMNS,
    LAG_FEATURES,
    MODEL_FEATURES,
    SOURCE_COLUMNS,
    category_totals,
    has_all_lags,
    monthly_features,
    with_history_features,
)
from tillcast.operators.folds import expanding_folds
from tillcast.operators.monthly import (
    fill_gaps,
    monthly_totals,
    with_order_month,
    with_parsed_dates,
)
from tillcast.operators.pivot import unpivot_categories
from tillcast.operators.profiling import value_counts
from tillcast.plans.inputs import (
    load_company_daily_totals,
    load_feature_table,
    load_order_totals,
    load_monthly_category_pivot,
)
from tillcast.sources.stage_files import read_features_csv, write_features_csv
from tillcast.sources.tables import (
    AREA_KEYS,
    COMPANY_KEYS,
    PRODUCT_KEYS,
    STATE_KEYS,
    read_order_lines,
)
from tillcast.workspace import resolve_job_folder, save_report, save_table


def _count_lines(
    order_lines: DataFrame, lacks_value: Column, **conditions: str
) -> DataFrame:
    """Return one row with the total ``n_lines`` and a count per SQL condition on ``lacks_value`` and ``lacks_date``.

    Order lines are pre-aggregated by date string to avoid parsing the date on every row.
    """
    date_counts = order_lines.groupBy(
        "order_date", lacks_value.alias("lacks_value")
    ).count()
    count_exprs = [
        sum_or_zero(when(expr(condition), col("count"))).alias(name)
        for name, condition in conditions.items()
    ]
    flagged_df = date_counts.withColumn("lacks_date", parse_date("order_date").isNull())
    return flagged_df.agg(sum_or_zero("count").alias("n_lines"), *count_exprs)


def company_monthly_features(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = (DEFAULT_DATE_FORMAT,),
) -> DataFrame:
    """Build company-wide monthly features: quantities by sub-category, sales, seasonality, six lags and trend."""
    return monthly_features(
        with_parsed_dates(load_company_daily_totals(spark, data_dir), date_formats),
        COMPANY_KEYS,
    )


def area_monthly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the monthly feature table for all delivery areas.

    Writes ``features``, plus an ``unused_lines`` report counting order lines with no area or no valid date.
    """
    job_dir = resolve_job_folder(spark, "area_features", output_dir)
    order_lines = read_order_lines(spark, data_dir, *AREA_KEYS, *SOURCE_COLUMNS)
    unused_counts = _count_lines(
        order_lines,
        isnull(*AREA_KEYS),
        n_without_area="lacks_value",
        n_without_valid_date="lacks_date",
    )
    save_report(unused_counts, f"{job_dir}/unused_lines")
    return save_table(monthly_features(order_lines, AREA_KEYS), f"{job_dir}/features")


def area_features_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-area features on a gap-filled series, so lags are in calendar months even when a month has no orders."""
    totals = category_totals(
        read_order_lines(spark, data_dir, *AREA_KEYS, *SOURCE_COLUMNS), AREA_KEYS
    )
    features_df = with_history_features(fill_gaps(totals, AREA_KEYS), AREA_KEYS)
    return features_df.filter(has_all_lags()).select(
        *AREA_KEYS, *FEATURE_TABLE_COLUMNS, "n_lines"
    )


def state_feature_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-state features as Latin-1 CSV and return the rows read back.

    State names not encodable in Latin-1 would be corrupted, so they are excluded and listed in ``unwritable_states``.
    """
    job_dir = resolve_job_folder(spark, "state_features", output_dir)
    order_lines = read_order_lines(spark, data_dir, *STATE_KEYS, *SOURCE_COLUMNS)
    is_encodable = is_latin1_encodable(col("state"))
    save_report(
        value_counts(order_lines.filter(~is_encodable), "state", "n_lines"),
        f"{job_dir}/unwritable_states",
    )
    write_features_csv(
        monthly_features(
            order_lines.filter(is_encodable & (col("state") != "")), STATE_KEYS
        ),
        f"{job_dir}/features",
    )
    return read_features_csv(spark, f"{job_dir}/features", ["state string"])


def line_calendar_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return complete order lines with their modelling columns, parsed date, date parts and seasonality features.

    ``dropped_lines`` reports how many lines had no valid date, and how many of the rest had a null required column.
    """
    required_cols = ["state", "sub_category", "sales", "quantity"]
    order_lines = read_order_lines(
        spark, data_dir, "row_id", "order_date", *required_cols
    )
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
    dropped_counts = _count_lines(
        order_lines,
        has_null,
        n_dropped_for_date="lacks_date",
        n_dropped_for_nulls="lacks_value AND NOT lacks_date",
    )
    save_report(
        dropped_counts,
        f"{resolve_job_folder(spark, 'calendar_features', output_dir)}/dropped_lines",
    )
    # The explode blocks predicate pushdown, so each date is parsed only once.
    parsed_df = order_lines.withColumn(
        "order_date", explode(array(parse_date("order_date")))
    )
    valid_df = with_order_month(
        drop_incomplete(parsed_df, ["order_date", *required_cols])
    )
    return valid_df.select(
        "*", *calendar_parts("order_date"), *cyclic_encode("order_date")
    )


def monthly_category_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and order line counts for each observed combination of area, month and sub-category."""
    order_lines = with_order_month(
        read_order_lines(spark, data_dir, *AREA_KEYS, *SOURCE_COLUMNS)
    )
    totals = monthly_totals(
        order_lines,
        [*AREA_KEYS, "sub_category"],
        sum_or_zero("quantity").alias("quantity"),
    )
    return totals.select(*AREA_KEYS, "month_end", "sub_category", "quantity", "n_lines")


def pivot_all_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``wide`` monthly table with one quantity column per sub-category, and return it in long format."""
    wide_df = save_table(
        load_monthly_category_pivot(spark, data_dir),
        f"{resolve_job_folder(spark, 'pivot', output_dir)}/wide",
    )
    return unpivot_categories(wide_df, COMPANY_KEYS)


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and order line counts per product, zero-filling gaps between its first and last month."""
    return cast_to_double(
        fill_gaps(load_order_totals(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS),
        "sales",
    )


def product_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six lags and trend over each product's observed months; ``is_complete`` is false on warm-up rows."""
    features_df = with_history_features(
        load_order_totals(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
    )
    return features_df.select(
        *PRODUCT_KEYS,
        "month_end",
        "sales",
        *LAG_FEATURES,
        "trend",
        has_all_lags().alias("is_complete"),
    )


def area_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each area's monthly feature rows to six expanding-window train/test splits."""
    return expanding_folds(
        load_feature_table(spark, data_dir, AREA_KEYS), AREA_KEYS
    ).select(*AREA_KEYS, "fold", "month_end", "role")


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each of the 13 features with monthly sales, per area."""
    correlations = label_correlations(
        load_feature_table(spark, data_dir, AREA_KEYS),
        AREA_KEYS,
        MODEL_FEATURES,
        "sales",
    )
    return correlations.withColumnRenamed("n", "n_months")
