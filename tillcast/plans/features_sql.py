"""DuckDB reference queries for the ``features`` jobs."""

from tillcast.plans.inputs_sql import (
    LAGS,
    QUANTITIES,
    SEASON,
    calendar_sql,
    dated_lines_sql,
    features,
    monthly_series_sql,
    totals,
)

COMPANY_MONTHLY_FEATURES = f"""
SELECT * EXCLUDE (company) FROM ({features("company", "(SELECT *, 0 AS company FROM order_lines)")})
"""

AREA_MONTHLY_FEATURES = features("postal_code")

AREA_FEATURES_GAP_FILLED = f"""
SELECT * EXCLUDE (n_lines), {SEASON}, {LAGS}, row_number() OVER months - 1 AS trend, n_lines
FROM (
    SELECT postal_code, month_end, {QUANTITIES}, coalesce(sum(sales), 0)::DOUBLE AS sales, count(row_id) AS n_lines
    FROM {calendar_sql("postal_code", dated_lines_sql())} LEFT JOIN {dated_lines_sql()} USING (postal_code, month_end)
    GROUP BY ALL)
WINDOW months AS (PARTITION BY postal_code ORDER BY month_end)
QUALIFY trend >= 6
"""

STATE_FEATURE_CHECKPOINT = features(
    "state", r"(FROM order_lines WHERE regexp_full_match(state, '[\x00-\xFF]+'))"
)

LINE_CALENDAR_FEATURES = f"""
SELECT row_id, day AS order_date, state, sub_category, sales, quantity, month_end,
    month(day)::INT AS order_month, year(day)::INT AS order_year, {SEASON}
FROM {dated_lines_sql()}
WHERE state NOTNULL AND sub_category NOTNULL AND sales NOTNULL AND quantity NOTNULL
"""

MONTHLY_CATEGORY_QUANTITY = f"""
SELECT postal_code, month_end, sub_category, coalesce(sum(quantity), 0)::BIGINT AS quantity, count(*) AS n_lines
FROM {dated_lines_sql()} WHERE postal_code NOTNULL AND sub_category NOTNULL GROUP BY ALL
"""

PIVOT_ALL_CATEGORIES = f"""
WITH lines AS {dated_lines_sql()},
categories AS (SELECT list(DISTINCT sub_category ORDER BY sub_category) AS names FROM lines WHERE sub_category NOTNULL),
cells AS (
    SELECT month_end, unnest(names) AS sub_category, generate_subscripts(names, 1)::INT AS column_no, month_sales
    FROM (SELECT month_end, (FROM categories) AS names, coalesce(sum(sales), 0)::DOUBLE AS month_sales
        FROM lines GROUP BY month_end HAVING count(sub_category) > 0))
SELECT month_end, sub_category, column_no, coalesce(sum(quantity), 0)::BIGINT AS quantity, month_sales
FROM cells LEFT JOIN lines USING (month_end, sub_category) GROUP BY ALL
"""

PRODUCT_MONTHLY_SALES = f"SELECT product_id, month_end, sales::DOUBLE AS sales, n_lines FROM {monthly_series_sql('product_id')}"

PRODUCT_LAG_FEATURES = f"""
SELECT *, {LAGS}, row_number() OVER months - 1 AS trend, row_number() OVER months > 6 AS is_complete
FROM (SELECT product_id, month_end, sales::DOUBLE AS sales FROM {totals("product_id")})
WINDOW months AS (PARTITION BY product_id ORDER BY month_end)
"""

AREA_FOLD_ROWS = f"""(
SELECT *, n // 7 AS n_test, n - (7 - fold) * n_test AS n_train, if(trend - 6 < n_train, 'train', 'test') AS role
FROM (SELECT *, count(*) OVER (PARTITION BY postal_code) AS n, unnest([1, 2, 3, 4, 5, 6]) AS fold
    FROM ({AREA_MONTHLY_FEATURES}))
WHERE n >= 7 AND trend - 6 < n_train + n_test)
"""

AREA_EXPANDING_FOLDS = (
    f"SELECT postal_code, fold, month_end, role FROM {AREA_FOLD_ROWS}"
)

FEATURE_LABEL_CORRELATIONS = f"""
SELECT postal_code, feature, count(*) AS n_months,
    if(max(value) - min(value) < 1e-9 OR max(sales) - min(sales) < 1e-9, NULL, corr(value, sales)) AS r
FROM (UNPIVOT (SELECT postal_code, COLUMNS(* EXCLUDE (postal_code, month_end))::DOUBLE FROM ({AREA_MONTHLY_FEATURES}))
    ON COLUMNS(* EXCLUDE (postal_code, sales)) INTO NAME feature VALUE value)
GROUP BY postal_code, feature
"""
