"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from tillcast.plans.inputs_sql import (
    MERGED_LINES,
    ORDER_DAY,
    QUANTITIES,
    SCORED_FORECASTS,
    SCORES,
    SEASON,
    STORE_SERIES,
    dated_lines_sql,
    totals,
)

STREAM_MONTHLY_SALES = f"""
SELECT postal_code, month_end, count(*) AS n_lines, {QUANTITIES}, coalesce(sum(sales), 0)::DOUBLE AS sales
FROM {dated_lines_sql()} WHERE postal_code NOTNULL GROUP BY ALL
"""

STREAM_CORRECTED_TOTALS = f"""
SELECT postal_code, month_end, n_lines, sales::DOUBLE AS sales FROM {totals("postal_code", dated_lines_sql(MERGED_LINES))}
"""

STREAM_LATE_CHANGES = f"""
SELECT changed_at::DATE AS change_date, count(*) AS n_changes, count(*) FILTER (is_deleted) AS n_deleted,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
    floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds,
    count(*) FILTER (NOT is_deleted AND {ORDER_DAY} < date_trunc('month', received_at)) AS n_reopening
FROM (SELECT DISTINCT * FROM order_line_changes) GROUP BY ALL
"""

_LATEST_SALES = ", ".join(
    f"max(sales::DOUBLE) FILTER (t = n + 1 - {lag}) AS sales_lag_{lag}"
    for lag in range(1, 7)
)

STREAM_STORE_LAGS = f"""
SELECT store_id, month_end, {SEASON}, * EXCLUDE (store_id, month_end)
FROM (SELECT store_id, last_day(max(month_end) + 1) AS month_end, {_LATEST_SALES}, count(*) AS trend
    FROM {STORE_SERIES} GROUP BY store_id)
"""

STREAM_FORECAST_ERRORS = f"SELECT model_name, month_end, count(*) AS n, {SCORES} FROM {SCORED_FORECASTS} GROUP BY ALL"
