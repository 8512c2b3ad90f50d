"""DuckDB reference queries for the ``profiles`` jobs that return exact results."""

from tillcast.plans.inputs_sql import ORDER_DAY, dated_lines_sql
from tillcast.sources.tables import ID_COLUMNS, NUMERIC_COLUMNS, ORDER_LINE_COLUMNS


def _nan_to_null_sql(name: str) -> str:
    return (
        f"if(isnan({name}), NULL, {name})"
        if ORDER_LINE_COLUMNS[name] == "double"
        else name
    )


def _summary_stats_sql(expr: str, suffix: str) -> str:
    return f"""avg({expr}) AS mean_{suffix}, stddev_samp({expr}) AS std_{suffix}, min({expr}) AS min_{suffix},
        quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS q2, quantile_cont({expr}, 0.75) AS q3,
        max({expr}) AS max_{suffix}"""


def _column_profile_sql(name: str) -> str:
    is_numeric = name in NUMERIC_COLUMNS
    value_expr = (
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    return f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({_nan_to_null_sql(name)}) AS n_missing,
        if({is_numeric}, count(value), NULL) AS n_values, {_summary_stats_sql("value", "value")}
        FROM (SELECT *, {value_expr} AS value FROM order_lines)"""


def _column_counts_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
        coalesce(max(n), 0) AS top_count
        FROM (SELECT count(*) AS n FROM order_lines WHERE {_nan_to_null_sql(name)} NOTNULL GROUP BY {name})"""


EXPLORE_TABLE_PROFILE = f"""
SELECT column_name, n_rows, 17 AS n_columns, n_missing, max(n_missing) OVER () > 0 AS any_missing,
    * EXCLUDE (column_name, n_rows, n_missing)
FROM ({" UNION ALL ".join(_column_profile_sql(name) for name in ORDER_LINE_COLUMNS if name not in ID_COLUMNS)})
"""

SCREEN_CONSTANT_COLUMNS = f"""
SELECT *, n_distinct / nullif(n_values, 0) AS distinct_share, n_distinct <= 1 AS is_constant
FROM ({" UNION ALL ".join(map(_column_counts_sql, ORDER_LINE_COLUMNS))})
"""

DESCRIBE_SALES_BY_AREA = f"""
SELECT postal_code, count(sales) AS n, {_summary_stats_sql("sales::DOUBLE", "sales")}
FROM order_lines WHERE postal_code NOTNULL GROUP BY postal_code
"""

SALES_SKEW_AND_OUTLIERS = """
WITH lines AS (
    SELECT sub_category, sales, sales - avg(sales) OVER own AS e,
        quantile_cont(sales::DECIMAL(24, 6), 0.25) OVER own AS q1,
        quantile_cont(sales::DECIMAL(24, 6), 0.75) OVER own AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM order_lines WHERE sales NOTNULL AND sub_category NOTNULL WINDOW own AS (PARTITION BY sub_category))
SELECT sub_category, count(*) AS n, if(min(sales) < max(sales), avg(e ** 3) / avg(e ** 2) ** 1.5, NULL) AS skewness,
    min(low)::DOUBLE AS low_fence, min(high)::DOUBLE AS high_fence,
    count(*) FILTER (sales < low) AS n_low, count(*) FILTER (sales > high) AS n_high,
    coalesce(sum(sales) FILTER (sales > high), 0)::DOUBLE AS high_sales
FROM lines GROUP BY sub_category
"""

FIRST_ORDER_LINES = f"""
SELECT postal_code, (row_number() OVER (PARTITION BY postal_code ORDER BY day, row_id))::INT AS seq_no,
    row_id, day AS order_date, sub_category, sales, quantity
FROM {dated_lines_sql()} WHERE postal_code NOTNULL QUALIFY seq_no <= 5
"""

SALES_IN_DATE_ORDER = f"""
SELECT row_number() OVER (ORDER BY day NULLS LAST, row_id) AS seq_no, row_id, day AS order_date, sales
FROM (SELECT *, {ORDER_DAY} AS day FROM order_lines)
"""

PRODUCT_NAME_COUNTS = """
SELECT product_name, count(*) AS n_lines, row_number() OVER (ORDER BY count(*) DESC, product_name) AS seq_no
FROM order_lines WHERE product_name NOTNULL GROUP BY product_name
"""

TOP_STATES_BY_LINES = """
SELECT state, count(sales) AS n_sales, (row_number() OVER (ORDER BY count(sales) DESC, state))::INT AS seq_no
FROM order_lines WHERE state NOTNULL GROUP BY state QUALIFY seq_no <= 20
"""

STATE_MEAN_SALES = """
SELECT state, avg(sales) AS mean_sales, count(sales) AS n_sales,
    row_number() OVER (ORDER BY avg(sales) DESC NULLS LAST, state) AS seq_no
FROM order_lines WHERE state NOTNULL GROUP BY state
"""
