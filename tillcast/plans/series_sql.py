"""DuckDB reference queries for the ``series`` jobs."""

from tillcast.plans.inputs_sql import (
    STORE_SERIES,
    TARGET_CATEGORY_LINES,
    dated_lines_sql,
    monthly_series_sql,
    totals,
)

DAILY_SALES_SERIES = f"""
SELECT day AS order_date, count(row_id) AS n_lines, coalesce(sum(sales), 0)::DOUBLE AS sales,
    min(sales)::DOUBLE AS min_sales, max(sales)::DOUBLE AS max_sales
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM {dated_lines_sql()})
    LEFT JOIN {dated_lines_sql()} USING (day)
GROUP BY day
"""

LATEST_MONTHS_BY_AREA = f"""
SELECT postal_code, month_end, (row_number() OVER (PARTITION BY postal_code ORDER BY month_end DESC))::INT AS recency,
    sales::DOUBLE AS sales
FROM {totals("postal_code")} QUALIFY recency <= 6
"""

AREA_YEARLY_GROWTH = f"""
SELECT postal_code, order_year, active_months, sales::DOUBLE AS sales, previous::DOUBLE AS previous_sales,
    100 * (sales - previous) / abs(nullif(previous, 0)) AS growth_pct
FROM (
    SELECT postal_code, year(month_end)::INT AS order_year, (count(*) FILTER (n_lines > 0))::INT AS active_months,
        sum(sales) AS sales, lag(sum(sales)) OVER (PARTITION BY postal_code ORDER BY order_year) AS previous
    FROM {monthly_series_sql("postal_code")} GROUP BY postal_code, order_year)
"""

AREA_ROLLING_MEAN = f"""
SELECT postal_code, month_end, sales::DOUBLE AS sales,
    if(t >= 12, avg(sales) OVER (PARTITION BY postal_code ORDER BY t ROWS 11 PRECEDING), NULL) AS rolling_mean
FROM {monthly_series_sql("postal_code", TARGET_CATEGORY_LINES)}
"""


def _autocorrelation_sql(key: str, series_query: str, lags_expr: str) -> str:
    return f"""(WITH months AS {series_query}
        SELECT a.{key}, a.n, h::INT AS lag_months,
            if(a.varies, sum(a.e * coalesce(b.e, 0)) / sum(a.e * a.e), NULL) AS r
        FROM (SELECT *, unnest({lags_expr}) AS h FROM months) a LEFT JOIN months b ON b.{key} = a.{key} AND b.t = a.t + h
        GROUP BY a.{key}, a.n, a.varies, h)"""


AREA_ACF = f"""
SELECT postal_code, lag_months, r,
    if(lag_months = 0, 0, 1.959964 * sqrt((1 + 2 * (sum(r * r) OVER lags - 1 - r * r)) / n)) AS band
FROM {_autocorrelation_sql("postal_code", monthly_series_sql("postal_code", TARGET_CATEGORY_LINES), "generate_series(0, least(40, n - 1))")}
WHERE r NOTNULL WINDOW lags AS (PARTITION BY postal_code ORDER BY lag_months)
"""

STORE_AUTOCORRELATION_PROFILE = f"""
SELECT store_id, lag_months, r, 1.959964 / sqrt(n) AS band_95, 2.575829 / sqrt(n) AS band_99
FROM {_autocorrelation_sql("store_id", STORE_SERIES, "generate_series(1, n)")}
"""

PRODUCT_SEASONALITY_SCREEN = f"""
SELECT product_id, n AS n_months, r AS r_12, 1.959964 / sqrt(n) AS band_95,
    coalesce(r > band_95, false) AS is_seasonal, peak_month
FROM {_autocorrelation_sql("product_id", monthly_series_sql("product_id"), "[12]")}
JOIN (
    SELECT product_id, month(month_end)::INT AS peak_month FROM {monthly_series_sql("product_id")} GROUP BY product_id, peak_month
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY avg(sales) DESC, peak_month) = 1) USING (product_id)
WHERE n >= 24
"""

STORE_SEASONAL_DECOMPOSITION = f"""
WITH trends AS (
    SELECT store_id, month_end, month(month_end) AS month_no, sales,
        if(t > 6 AND t <= n - 6, sum(sales) OVER (own ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
            + sum(sales) OVER (own ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING), NULL) AS two_years,
        (24 * sales - two_years) / 24 AS detrended
    FROM {STORE_SERIES} WHERE n >= 24 WINDOW own AS (PARTITION BY store_id ORDER BY t)),
effects AS (
    SELECT store_id, month_no, effect - avg(effect) OVER (PARTITION BY store_id) AS seasonal
    FROM (SELECT store_id, month_no, avg(detrended) AS effect FROM trends GROUP BY ALL))
SELECT store_id, month_end, sales::DOUBLE AS sales, two_years / 24 AS trend_level, seasonal,
    detrended - seasonal AS remainder
FROM trends JOIN effects USING (store_id, month_no)
"""
