"""Time-series analysis jobs: trend, growth, seasonality, autocorrelation and stationarity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, row_number

from tillcast.models.arima import ORDER_COLUMNS, arima_summary, auto_arima
from tillcast.models.arima_report import full_summary
from tillcast.operators import diagnostics
from tillcast.operators.columns import cast_to_double, filter_categories, melt
from tillcast.operators.monthly import (
    collect_series_arrays,
    daily_totals,
    fill_gaps,
    month_window,
    monthly_totals,
    resample_monthly,
    with_order_month,
    yearly_growth,
)
from tillcast.operators.ordering import tail_rows
from tillcast.plans.inputs import (
    TARGET_CATEGORIES,
    load_company_daily_totals,
    load_order_totals,
    load_store_series,
    load_target_category_series,
)
from tillcast.sources.tables import (
    AREA_KEYS,
    COMPANY_KEYS,
    PRODUCT_KEYS,
    STORE_KEYS,
    read_order_lines,
)
from tillcast.workspace import resolve_job_folder, materialize, save_report

MAX_BAND_LAG = 40


def _melt_measures(
    rows: DataFrame, id_columns: dict[str, Column], **measures: Column
) -> DataFrame:
    """Unpivot ``measures`` to long format keyed by ``id_columns`` (``step``, ``month_end``), dropping missing values."""
    values = {name: value.cast("double") for name, value in measures.items()}
    melted = melt(
        rows.withColumns(id_columns), list(id_columns), values, "measure", "value"
    )
    return melted.dropna(subset="value").select("measure", *id_columns, "value")


def explore_monthly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyze company-wide monthly sales and return rows of (``measure``, ``step``, ``month_end``, ``value``).

    Monthly measures are the ``total``, the chair and bookcase ``subset`` and its ``rolling_mean``. Per-lag measures
    are the subset's ``autocorrelation``, ``acf_band`` and ``pacf``. Also selects a seasonal ARIMA model for the
    subset and writes its terms to ``arima_summary``.
    """
    lines = with_order_month(load_company_daily_totals(spark, data_dir))
    is_target_category = col("sub_category").isin(*TARGET_CATEGORIES).eqNullSafe(True)
    subtotals = materialize(
        monthly_totals(
            lines.withColumn("is_studied", is_target_category), ["is_studied"]
        )
    )
    target_series = resample_monthly(subtotals.filter("is_studied"), COMPANY_KEYS)
    model = auto_arima(collect_series_arrays(target_series, COMPANY_KEYS))
    save_report(
        arima_summary(model, ORDER_COLUMNS),
        f"{resolve_job_folder(spark, 'series_study', output_dir)}/arima_summary",
    )

    sales, lag = col("sales"), col("lag_months")
    month_id_columns = {
        "step": row_number().over(month_window(COMPANY_KEYS)) - 1,
        "month_end": col("month_end"),
    }
    lag_id_columns = {"step": lag, "month_end": lit(None).cast("date")}
    smoothed = diagnostics.rolling_mean(target_series, COMPANY_KEYS)
    correlations = diagnostics.all_autocorrelations(target_series, COMPANY_KEYS).filter(
        lag < col("n_months")
    )
    measures = [
        _melt_measures(
            resample_monthly(subtotals, COMPANY_KEYS), month_id_columns, total=sales
        ),
        _melt_measures(
            smoothed, month_id_columns, subset=sales, rolling_mean=col("rolling_mean")
        ),
        _melt_measures(correlations, lag_id_columns, autocorrelation=col("r")),
        _melt_measures(
            diagnostics.acf(target_series, COMPANY_KEYS, MAX_BAND_LAG).filter(lag > 0),
            lag_id_columns,
            acf_band=col("band"),
        ),
        _melt_measures(
            diagnostics.pacf(target_series, COMPANY_KEYS),
            lag_id_columns,
            pacf=col("pacf"),
        ),
    ]
    return reduce(DataFrame.unionByName, measures)


def company_arima_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and fit a seasonal ARIMA model for company-wide chair and bookcase sales, and return its full summary.

    The ``section`` column is ``model`` for orders and goodness-of-fit metrics, ``term`` for parameter estimates and
    their tests, ``error`` for monthly standardized one-step residuals, and ``check`` for residual diagnostics.
    Returns no rows if the series is constant or shorter than three years.
    """
    lines = filter_categories(
        load_company_daily_totals(spark, data_dir), "sub_category", TARGET_CATEGORIES
    )
    target_series = resample_monthly(with_order_month(lines), COMPANY_KEYS)
    return full_summary(
        materialize(auto_arima(collect_series_arrays(target_series, COMPANY_KEYS))),
        COMPANY_KEYS,
    )


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total, min and max sales for each calendar day from the first order to the last."""
    daily_sales = daily_totals(
        read_order_lines(spark, data_dir, "order_date", "sales"), COMPANY_KEYS
    )
    return cast_to_double(daily_sales, "sales", "min_sales", "max_sales")


def latest_months_by_area(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the latest ``n`` observed months per area; ``recency`` is 1 for the area's latest month, however old."""
    latest_months = tail_rows(
        load_order_totals(spark, data_dir, AREA_KEYS), AREA_KEYS, ["month_end"], n
    )
    return cast_to_double(
        latest_months.select(*AREA_KEYS, "month_end", "recency", "sales"), "sales"
    )


def area_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-year sales and year-over-year growth per area; partial years are not annualized."""
    return cast_to_double(
        yearly_growth(load_order_totals(spark, data_dir, AREA_KEYS), AREA_KEYS),
        "sales",
        "previous_sales",
    )


def area_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's monthly chair and bookcase sales with their trailing twelve-month mean."""
    smoothed = diagnostics.rolling_mean(
        load_target_category_series(spark, data_dir, AREA_KEYS), AREA_KEYS
    )
    return cast_to_double(smoothed.drop("n_lines"), "sales")


def area_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each area's chair and bookcase sales up to lag 40, with Bartlett bands."""
    return diagnostics.acf(
        load_target_category_series(spark, data_dir, AREA_KEYS), AREA_KEYS, MAX_BAND_LAG
    )


def product_seasonality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test products with at least two years of history for annual seasonality and report their peak months."""
    return diagnostics.seasonality_screen(
        fill_gaps(load_order_totals(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS),
        PRODUCT_KEYS,
    )


def store_autocorrelation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly sales autocorrelation at all lags, with constant 95% and 99% confidence bands."""
    return diagnostics.autocorrelation_profile(
        load_store_series(spark, data_dir), STORE_KEYS
    )


def store_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each store's monthly sales up to lag 22, to guide AR order selection."""
    return diagnostics.pacf(load_store_series(spark, data_dir), STORE_KEYS)


def store_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's monthly sales into trend, seasonal and remainder components.

    Only stores with at least two years of history are included.
    """
    return diagnostics.seasonal_decomposition(
        load_store_series(spark, data_dir), STORE_KEYS
    )


def store_differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the differencing order needed to pass the KPSS test for each store with at least a year of history."""
    return diagnostics.differencing_order(
        load_store_series(spark, data_dir), STORE_KEYS
    )
