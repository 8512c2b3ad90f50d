"""DuckDB SQL equivalents of the ``charts`` jobs that produce exact results."""

from itertools import combinations

from tillcast.sources.tables import NUMERIC_COLUMNS

_SALES_BY_FACTOR = """(
UNPIVOT (SELECT sales, sub_category, ship_mode, segment FROM order_lines WHERE sales NOTNULL)
ON sub_category, ship_mode, segment INTO NAME factor VALUE group_value)
"""

SALES_HISTOGRAMS = f"""
WITH bins AS (
    SELECT factor, count(*) AS n, min(sales) AS lo, max(sales) AS hi,
        quantile_cont(sales::DOUBLE, 0.75) - quantile_cont(sales::DOUBLE, 0.25) AS iqr,
        if(lo = hi, 1, greatest(ceil(log2(n) + 1), ceil((hi - lo) / (2 * nullif(iqr, 0) * n ** (-1 / 3)))))::BIGINT
            AS n_bins
    FROM {_SALES_BY_FACTOR} GROUP BY factor)
SELECT factor, group_value, bin_no, n_bins, lo + (hi - lo)::DOUBLE * bin_no / n_bins AS bin_low,
    lo + (hi - lo)::DOUBLE * (bin_no + 1) / n_bins AS bin_high, count(*) AS n_lines
FROM (
    SELECT *, ((sales - lo)::DECIMAL(38, 4) * 10000)::HUGEINT AS place,
        ((hi - lo)::DECIMAL(38, 4) * 10000)::HUGEINT AS span,
        if(lo = hi, 0, least(n_bins - 1, place * n_bins // span))::BIGINT AS bin_no
    FROM {_SALES_BY_FACTOR} JOIN bins USING (factor))
GROUP BY ALL
"""

SALES_DENSITIES = f"""
WITH curves AS (
    SELECT factor, group_value, count(*) AS n, stddev_samp(sales) * n ** -0.2 AS bandwidth
    FROM {_SALES_BY_FACTOR} GROUP BY factor, group_value HAVING count(DISTINCT sales) > 1),
grids AS (
    SELECT factor, grid_no::INT AS grid_no, lo + (hi - lo) * grid_no / 199 AS x
    FROM (SELECT factor, min(sales)::DOUBLE AS lo, max(sales)::DOUBLE AS hi, unnest(range(200)) AS grid_no
        FROM {_SALES_BY_FACTOR} GROUP BY factor))
SELECT factor, group_value, grid_no, x, n, bandwidth,
    avg(exp(-0.5 * ((x - sales) / bandwidth) ** 2) / bandwidth / sqrt(2 * pi())) AS density
FROM {_SALES_BY_FACTOR} JOIN curves USING (factor, group_value) JOIN grids USING (factor)
GROUP BY ALL
"""


def _bin_sql(name: str) -> str:
    low, high = (
        f"{agg_func}({name}::DOUBLE) FILTER (isfinite({name}::DOUBLE)) OVER ()"
        for agg_func in ("min", "max")
    )
    return f"""CASE WHEN isfinite({name}::DOUBLE) THEN
        if({low} = {high}, 0, least(19, floor(({name}::DOUBLE - {low}) / ({high} - {low}) * 20)))::INT END AS {name}"""


def _pair_counts_sql(x_col: str, y_col: str) -> str:
    return f"""SELECT '{x_col}' AS column_x, '{y_col}' AS column_y, sub_category, {x_col} AS bin_x, {y_col} AS bin_y,
        count(*) AS n_lines FROM binned WHERE {x_col} NOTNULL AND {y_col} NOTNULL GROUP BY ALL"""


PAIRWISE_BINS = f"""
WITH binned AS (
    SELECT sub_category, {", ".join(map(_bin_sql, NUMERIC_COLUMNS))} FROM order_lines WHERE sub_category NOTNULL)
{" UNION ALL ".join(_pair_counts_sql(x, y) for x, y in combinations(NUMERIC_COLUMNS, 2))}
"""
