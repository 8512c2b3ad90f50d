"""Trend, seasonality and stationarity checks on gap-free monthly series of (keys, ``month_end``, ``sales``).

Except for the all-lags autocorrelation, these run entirely in the JVM and reuse the partitioning by series from
the gap-filling step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    max_by,
    month,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.functions.numeric import square, is_non_constant
from tillcast.functions.series import (
    autocorrelation_block,
    autocorrelations,
    demean,
    difference,
    is_constant,
    kpss_statistic,
    partial_autocorrelations,
)
from tillcast.functions.tails import Z_95, Z_99
from tillcast.operators.columns import Keys
from tillcast.operators.monthly import collect_series_arrays, month_window
from tillcast.session import get_parallelism

LAGS_PER_BLOCK = 2048

# The 5% critical value of the KPSS level test.
KPSS_CRITICAL_VALUE = 0.463


def _lags(first: int, last: Column) -> Column:
    return sequence(lit(first), last.cast("int"))


def rolling_mean(
    series: DataFrame, keys: Keys, n_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Add ``rolling_mean``, the trailing mean over ``n_months`` months; null until the window is full."""
    window = month_window(keys).rowsBetween(1 - n_months, Window.currentRow)
    mean = F.sum("sales").over(window).cast("double") / n_months
    return series.withColumn(
        "rolling_mean", when(count("*").over(window) == n_months, mean)
    )


def all_autocorrelations(
    series: DataFrame, keys: Keys, lags_per_block: int = LAGS_PER_BLOCK
) -> DataFrame:
    """Compute ``n_months`` and the autocorrelation ``r`` at lags 0 to n; ``r`` is null for a constant series.

    The cost is quadratic in n, and one outlier date can extend a series to nearly 100,000 months, so the lags are
    split into blocks and distributed across tasks.
    """
    values = col("values")
    n = col("n_months").cast("int")
    # Pad with 0 to include lag n. A constant series is padded with a placeholder 1, and its result is nulled below.
    centred = array_append(demean(values), is_constant(values).cast("double"))
    blocks = (
        collect_series_arrays(series, keys)
        .filter(n > 0)
        .select(
            *keys,
            "n_months",
            is_constant(values).alias("is_constant"),
            centred.alias("centred"),
        )
        .withColumn("first_lag", explode(sequence(lit(0), n, lit(lags_per_block))))
        .repartition(get_parallelism(series.sparkSession), *keys, "first_lag")
    )
    correlations = autocorrelation_block(
        col("centred"), col("first_lag"), lags_per_block
    )
    return blocks.select("*", posexplode(correlations).alias("step", "r")).select(
        *keys,
        "n_months",
        (col("first_lag") + col("step")).alias("lag_months"),
        when(~col("is_constant"), col("r")).alias("r"),
    )


def autocorrelation_profile(series: DataFrame, keys: Keys) -> DataFrame:
    """Compute autocorrelation ``r`` (null for a constant series) at lags 1 to n, with fixed 95% and 99% bands."""
    bands = {"band_95": Z_95 / sqrt("n_months"), "band_99": Z_99 / sqrt("n_months")}
    return (
        all_autocorrelations(series, keys)
        .filter("lag_months > 0")
        .withColumns(bands)
        .drop("n_months")
    )


def acf(series: DataFrame, keys: Keys, max_lag: int = 40) -> DataFrame:
    """Compute the autocorrelation ``r`` at lags 0 to ``max_lag``, with Bartlett's 95% confidence ``band``.

    Constant series are omitted.
    """
    n, lag = col("n_months"), col("lag_months")
    correlations = autocorrelations(col("values"), _lags(0, least(n - 1, lit(max_lag))))
    preceding_lags = (
        Window.partitionBy(*keys)
        .orderBy(lag)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Lag 0 contributes r = 1, so 2 * sum - 1 equals Bartlett's 1 + 2 * (r1^2 + r2^2 + ...).
    band = Z_95 * sqrt((2 * F.sum(square(col("r"))).over(preceding_lags) - 1) / n)
    return (
        collect_series_arrays(series, keys)
        .select(*keys, n, posexplode(correlations).alias("lag_months", "r"))
        .select(*keys, lag, "r", coalesce(band, lit(0.0)).alias("band"))
    )


def pacf(series: DataFrame, keys: Keys, max_lag: int = 22) -> DataFrame:
    """Compute the Yule-Walker partial autocorrelation, with a fixed 95% confidence band.

    Lags run from 0 to ``max_lag``, capped at half the series length. Constant series are omitted.
    """
    n = col("n_months")
    correlations = autocorrelations(
        col("values"), _lags(1, least(floor(n / 2), lit(max_lag)))
    )
    band = when(col("lag_months") > 0, Z_95 / sqrt(n)).otherwise(0.0)
    return (
        collect_series_arrays(series, keys)
        .select(
            *keys,
            n,
            posexplode(partial_autocorrelations(correlations)).alias(
                "lag_months", "pacf"
            ),
        )
        .select(*keys, "lag_months", "pacf", band.alias("band"))
    )


def seasonality_screen(
    series: DataFrame, keys: Keys, min_months: int = 24
) -> DataFrame:
    """Compute each series' lag-12 autocorrelation, whether it exceeds the 95% band, and the peak month.

    Series shorter than ``min_months`` are omitted.
    """
    series_window = Window.partitionBy(*keys)
    mean = F.sum("sales").over(series_window).cast("double") / count("*").over(
        series_window
    )
    deviation = col("deviation")
    by_month_of_year = (
        series.withColumns(
            {"deviation": col("sales") - mean, "month": month("month_end")}
        )
        .withColumn(
            "product",
            deviation * F.lag(deviation, MONTHS_PER_YEAR).over(month_window(keys)),
        )
        .groupBy(*keys, "month")
        .agg(
            count("*").alias("n"),
            (F.sum("sales").cast("decimal(28,4)") / count("*")).alias("mean"),
            F.sum("product").alias("products"),
            F.sum(square(deviation)).alias("squares"),
            is_non_constant("sales").alias("varies"),
        )
    )
    has_variance = bool_or("varies") | is_non_constant("mean")
    r_12 = when(has_variance, try_divide(F.sum("products"), F.sum("squares")))
    band = Z_95 / sqrt(F.sum("n"))
    summary = by_month_of_year.groupBy(*keys).agg(
        F.sum("n").alias("n_months"),
        r_12.alias("r_12"),
        band.alias("band_95"),
        coalesce(r_12 > band, lit(False)).alias("is_seasonal"),
        max_by("month", struct("mean", -col("month"))).alias("peak_month"),
    )
    return summary.filter(col("n_months") >= min_months)


def seasonal_decomposition(series: DataFrame, keys: Keys) -> DataFrame:
    """Compute the classical additive decomposition into ``trend_level``, ``seasonal`` and ``remainder``.

    The trend is the centred 2x12 moving average, so it is null for the first and last six months. Series shorter
    than two years are omitted.
    """
    window = month_window(keys)
    half_year = MONTHS_PER_YEAR // 2
    total_weight = 2 * MONTHS_PER_YEAR
    sales = col("sales")
    endpoint_sum = F.lag(sales, half_year).over(window) + lead(sales, half_year).over(
        window
    )
    weighted_sum = endpoint_sum + 2 * F.sum(sales).over(
        window.rowsBetween(1 - half_year, half_year - 1)
    )
    month_effect = avg("detrended").over(Window.partitionBy(*keys, month("month_end")))
    # The first twelve rows contain each calendar month exactly once.
    in_first_year = col("position") <= MONTHS_PER_YEAR
    mean_effect = avg(when(in_first_year, col("effect"))).over(
        Window.partitionBy(*keys)
    )
    return (
        series.withColumn("n_months", count("*").over(Window.partitionBy(*keys)))
        .filter(col("n_months") >= 2 * MONTHS_PER_YEAR)
        .select(
            *keys,
            "month_end",
            sales.cast("double").alias("sales"),
            (weighted_sum.cast("double") / total_weight).alias("trend_level"),
            ((total_weight * sales - weighted_sum).cast("double") / total_weight).alias(
                "detrended"
            ),
            row_number().over(window).alias("position"),
        )
        .withColumn("effect", month_effect)
        .withColumn("seasonal", col("effect") - mean_effect)
        .withColumn("remainder", col("detrended") - col("seasonal"))
        .drop("detrended", "position", "effect")
    )


def with_differencing_order(series_arrays: DataFrame, values: Column) -> DataFrame:
    """Add ``d``, the differencing order (0 to 2) that makes ``values`` constant or stationary by the KPSS test.

    ``kpss_raw`` and ``kpss_final`` are the test statistics before and after differencing.
    """
    statistics = transform(
        array("_raw", "_once", difference(col("_once"))), kpss_statistic
    )
    kpss = col("_kpss")
    d = when(
        kpss[0] > KPSS_CRITICAL_VALUE,
        when(kpss[1] > KPSS_CRITICAL_VALUE, 2).otherwise(1),
    ).otherwise(0)
    return (
        series_arrays.withColumn("_raw", values)
        .withColumn("_once", difference(col("_raw")))
        .withColumn("_kpss", statistics)
        .withColumns({"d": d, "kpss_raw": kpss[0], "kpss_final": kpss[d]})
        .drop("_raw", "_once", "_kpss")
    )


def differencing_order(
    series: DataFrame, keys: Keys, min_months: int = 12
) -> DataFrame:
    """Return ``n_months`` and the ``with_differencing_order`` columns for series of at least ``min_months``."""
    series_arrays = collect_series_arrays(series, keys).filter(
        col("n_months") >= min_months
    )
    return with_differencing_order(series_arrays, col("values")).drop(
        "first_month", "values"
    )
