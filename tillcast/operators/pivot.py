"""Dynamic pivot and unpivot of monthly quantities by sub-category."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from tillcast.operators.columns import Keys

_CATEGORY = "sub_category"


def find_categories(long_df: DataFrame) -> list[str]:
    """Return the distinct non-null sub-categories in code point order.

    Each becomes a column, so, like Spark's built-in pivot, this raises above ``spark.sql.pivotMaxValues``.
    """
    max_values = int(long_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    category_rows = long_df.select(_CATEGORY).dropna().distinct().take(max_values + 1)
    if len(category_rows) > max_values:
        raise ValueError(
            f"More than {max_values} sub-categories: raise spark.sql.pivotMaxValues or keep the table long."
        )
    return sorted(row[_CATEGORY] for row in category_rows)


def _column_name(ordinal: int, category: str) -> str:
    """Build a quantity column name. Spark is case-insensitive, so the ordinal separates ``Chairs`` from ``CHAIRS``."""
    return f"qty_{ordinal}_" + re.sub(r"\W+", "_", category).strip("_").lower()


def pivot_categories(long_df: DataFrame, keys: Keys) -> DataFrame:
    """Pivot monthly totals to one quantity column per sub-category, plus the month's total ``sales``.

    Missing quantities are filled with 0. Rows with a null sub-category contribute only to ``sales``. Each quantity
    column stores its original sub-category in the column metadata, which Parquet preserves.
    """
    category_entries = collect_list(
        when(col(_CATEGORY).isNotNull(), struct(_CATEGORY, "quantity"))
    )
    quantity_cols = [
        coalesce(try_element_at("quantities", lit(category)), lit(0)).alias(
            _column_name(ordinal, category), metadata={_CATEGORY: category}
        )
        for ordinal, category in enumerate(find_categories(long_df), 1)
    ]
    return (
        long_df.groupBy(*keys, "month_end")
        .agg(
            map_from_entries(category_entries).alias("quantities"),
            F.sum("sales").cast("double").alias("sales"),
        )
        .filter(size("quantities") > 0)
        .select(*keys, "month_end", *quantity_cols, "sales")
    )


def unpivot_categories(wide_df: DataFrame, keys: Keys) -> DataFrame:
    """Unpivot to long format with ``sub_category``, a 1-based ``column_no``, ``quantity`` and ``month_sales``."""
    quantity_fields = [field for field in wide_df.schema if _CATEGORY in field.metadata]
    categories = lit([field.metadata[_CATEGORY] for field in quantity_fields]).cast(
        "array<string>"
    )
    quantities = array(*(field.name for field in quantity_fields)).cast("array<bigint>")
    return wide_df.select(
        *keys, "month_end", "sales", posexplode(quantities).alias("index", "quantity")
    ).select(
        *keys,
        "month_end",
        get(categories, "index").alias(_CATEGORY),
        (col("index") + 1).alias("column_no"),
        "quantity",
        col("sales").alias("month_sales"),
    )
