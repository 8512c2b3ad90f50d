"""Resampling of order lines into regular time series.

Lines are pre-aggregated on the map side before any shuffle. Each series then has at most one row per calendar
period regardless of its line count, which bounds the size of every per-series window and array.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillcast.functions.dates import (
    parse_first_matching_format,
    month_end,
    months_apart,
    parse_date,
    shift_month,
)
from tillcast.functions.numeric import sum_or_zero
from tillcast.operators.columns import Keys, drop_incomplete


class Period(NamedTuple):
    """A calendar granularity: its column name and functions to subtract two periods and to advance by n periods."""

    column: str
    distance: Callable[[Column, Column], Column]
    advance: Callable[[Column, Column], Column]


DAY = Period("order_date", datediff, date_add)
MONTH = Period("month_end", months_apart, shift_month)
YEAR = Period(
    "order_year", lambda end, start: end - start, lambda year, steps: year + steps
)


def month_window(keys: Keys) -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_end")


def with_parsed_dates(order_lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse ``order_date`` with the first matching format in ``formats``; null if none matches."""
    parsed_date, _ = parse_first_matching_format("order_date", formats)
    return order_lines.withColumn("order_date", parsed_date)


def with_order_month(order_lines: DataFrame) -> DataFrame:
    """Add ``month_end`` from ``order_date``, which is a date or an M/d/yyyy string; null if it is invalid."""
    is_string = dict(order_lines.dtypes)["order_date"] == "string"
    return order_lines.withColumn(
        "month_end", month_end(parse_date("order_date") if is_string else "order_date")
    )


def monthly_totals(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Compute exact ``sales``, ``n_lines`` and any extra ``aggregates`` per series and observed ``month_end``.

    Rows with a null month are filtered out after the aggregation, because filtering first would parse every date
    twice.
    """
    totals = (
        drop_incomplete(df, keys)
        .groupBy(*keys, "month_end")
        .agg(
            sum_or_zero("sales").alias("sales"),
            count("month_end").alias("n_lines"),
            *aggregates
        )
    )
    return totals.filter(col("n_lines") > 0)


def fill_gaps(
    totals: DataFrame, keys: Keys, period: Period = MONTH, keep_null: Sequence[str] = ()
) -> DataFrame:
    """Add the missing periods within each series' range, zero-filling all measures except ``keep_null``.

    Each row is exploded to cover the gap after it, which avoids joining a calendar table.
    """
    current_period = col(period.column)
    step = col("_step")
    next_period = lead(current_period).over(
        Window.partitionBy(*keys).orderBy(current_period)
    )
    measures = {
        name: when(step == 0, col(name)).otherwise(None if name in keep_null else 0)
        for name in totals.columns
        if name not in (*keys, period.column)
    }
    return (
        totals.withColumn(
            "_span", coalesce(period.distance(next_period, current_period), lit(1))
        )
        .withColumn("_step", explode(sequence(lit(0), col("_span") - 1)))
        .withColumns({period.column: period.advance(current_period, step), **measures})
        .select(*totals.columns)
    )


def resample_monthly(df: DataFrame, keys: Keys) -> DataFrame:
    """Compute ``sales`` and ``n_lines`` for every month in each series' range, zero-filling missing months."""
    return fill_gaps(monthly_totals(df, keys), keys)


def collect_series_arrays(series: DataFrame, keys: Keys) -> DataFrame:
    """Collect each gap-free series into one row: ``first_month``, ``n_months`` and ``values`` (sales by month)."""
    return series.groupBy(*keys).agg(
        F.min("month_end").alias("first_month"),
        count("*").alias("n_months"),
        sort_array(collect_list(struct("month_end", "sales")))["sales"].alias("values"),
    )


def daily_totals(order_lines: DataFrame, keys: Keys) -> DataFrame:
    """Compute the line count and the total, min and max sales for every day in each series' range.

    Lines are pre-aggregated by raw date string, so each string is parsed once per series.
    """
    daily_df = (
        drop_incomplete(order_lines, keys)
        .groupBy(*keys, "order_date")
        .agg(
            count("*").alias("n_lines"),
            F.sum("sales").alias("sales"),
            F.min("sales").alias("min_sales"),
            F.max("sales").alias("max_sales"),
        )
        .withColumn("order_date", parse_date("order_date"))
        .groupBy(*keys, "order_date")
        .agg(
            F.sum(when(isnotnull("order_date"), col("n_lines"))).alias("n_lines"),
            sum_or_zero("sales").alias("sales"),
            F.min("min_sales").alias("min_sales"),
            F.max("max_sales").alias("max_sales"),
        )
    )
    return fill_gaps(
        daily_df.filter(col("n_lines") > 0),
        keys,
        DAY,
        keep_null=["min_sales", "max_sales"],
    )


def yearly_growth(totals: DataFrame, keys: Keys) -> DataFrame:
    """Compute calendar-year sales and year-over-year growth from monthly totals."""
    yearly_df = (
        totals.withColumn("order_year", F.year("month_end"))
        .groupBy(*keys, "order_year")
        .agg(
            count("*").cast("int").alias("active_months"), F.sum("sales").alias("sales")
        )
    )
    prev_sales = col("previous_sales")
    growth_pct = 100 * try_divide(
        (col("sales") - prev_sales).cast("double"), F.abs(prev_sales).cast("double")
    )
    return (
        fill_gaps(yearly_df, keys, YEAR)
        .withColumn(
            "previous_sales",
            lag("sales").over(Window.partitionBy(*keys).orderBy("order_year")),
        )
        .withColumn("growth_pct", growth_pct)
    )
