"""DuckDB reference query for the correlation matrix.

The other ``significance`` jobs have no reference query because they require statistical distribution functions.
"""

from itertools import product

from tillcast.sources.tables import NUMERIC_COLUMNS

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
    FROM order_lines WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in product(NUMERIC_COLUMNS, repeat=2)
)
