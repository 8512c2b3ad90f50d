"""Building blocks of the DuckDB statements in the ``*_sql`` modules.

Those statements say in plain SQL what a job returns. The jobs never run them; the tests compare the two.
"""

LAGS = ", ".join(
    f"lag(sales, {lag}) OVER months AS sales_lag_{lag}" for lag in range(1, 7)
)

SEASON = "sin(2 * pi() * month(month_end) / 12) AS month_sin, cos(2 * pi() * month(month_end) / 12) AS month_cos"

QUANTITIES = ", ".join(
    f"coalesce(sum(quantity) FILTER (sub_category = '{category}'), 0)::BIGINT AS qty_{category.lower()}"
    for category in ("Bookcases", "Chairs", "Furnishings", "Tables")
)

SCORES = """avg(abs(actual - predicted)) AS mae,
    100 * avg(abs((actual - predicted) / nullif(actual, 0))) AS mape_pct,
    sqrt(avg((actual - predicted) ** 2)) AS rmse"""

ORDER_DAY = """CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND order_date NOT LIKE '%/0000' THEN try_strptime(order_date, '%m/%d/%Y')::DATE END"""


def dated_lines_sql(lines: str = "order_lines") -> str:
    """The lines with a valid date, plus their ``day`` and ``month_end``."""
    return f"(SELECT *, last_day(day) AS month_end FROM (SELECT *, {ORDER_DAY} AS day FROM {lines}) WHERE day NOTNULL)"


def totals(key: str, rows: str = dated_lines_sql()) -> str:
    """Exact sales and line counts per key and observed month."""
    return f"""(SELECT {key}, last_day(month_end) AS month_end, coalesce(sum(sales), 0) AS sales, count(*) AS n_lines
        FROM {rows} WHERE {key} NOTNULL GROUP BY 1, 2)"""


def calendar_sql(key: str, rows: str) -> str:
    """Every month from each key's first to its last."""
    return f"""(SELECT {key}, last_day(unnest(generate_series(
            date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS month_end
        FROM {rows} WHERE {key} NOTNULL GROUP BY {key})"""


def monthly_series_sql(key: str, rows: str = dated_lines_sql()) -> str:
    """Gap-free totals with the position ``t``, the length ``n``, the deviation ``e`` and whether the series varies."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY month_end) AS t, count(*) OVER own AS n,
            (sales * count(*) OVER own - sum(sales) OVER own) / count(*) OVER own AS e,
            min(sales) OVER own < max(sales) OVER own AS varies
        FROM (SELECT {key}, month_end, coalesce(sales, 0) AS sales, coalesce(n_lines, 0) AS n_lines
            FROM {calendar_sql(key, rows)} LEFT JOIN {totals(key, rows)} USING ({key}, month_end))
        WINDOW own AS (PARTITION BY {key}))"""


def features(key: str, lines: str = "order_lines") -> str:
    """The monthly feature table per key."""
    return f"""SELECT *, {SEASON}, {LAGS}, row_number() OVER months - 1 AS trend
        FROM (SELECT {key}, month_end, {QUANTITIES}, coalesce(sum(sales), 0)::DOUBLE AS sales
            FROM {dated_lines_sql(lines)} WHERE {key} NOTNULL GROUP BY ALL HAVING count(sub_category) > 0)
        WINDOW months AS (PARTITION BY {key} ORDER BY month_end) QUALIFY trend >= 6"""


TARGET_CATEGORY_LINES = dated_lines_sql(
    "(SELECT * FROM order_lines WHERE sub_category IN ('Chairs', 'Bookcases'))"
)

STORE_SERIES = monthly_series_sql("store_id", "store_ledger")

LATEST_FORECASTS = """(SELECT *, count(*) OVER own AS n_versions FROM forecast_log
    WINDOW own AS (PARTITION BY postal_code, model_name, fold, month_end)
    QUALIFY row_number() OVER (own ORDER BY issued_at DESC, forecast_id DESC) = 1)"""

SCORED_FORECASTS = f"""(SELECT f.*, coalesce(a.sales, 0) AS exact_actual, coalesce(a.sales, 0)::DOUBLE AS actual
    FROM {LATEST_FORECASTS} f LEFT JOIN {totals("postal_code")} a
        ON a.postal_code = f.postal_code AND a.month_end = last_day(f.month_end)
    WHERE isfinite(f.predicted))"""

MERGED_LINES = """(SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM order_lines
        WHERE row_id NOT IN (SELECT row_id FROM order_line_changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted), change_id AS last_change_id
    FROM order_line_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted)"""
