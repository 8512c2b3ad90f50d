"""Column validation, projection, filtering and reshaping helpers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, stack, when

from tillcast.functions.numeric import finite_or_null

Keys = Sequence[str]


class MissingColumns(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumns`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumns(
            f"Missing in {input_name}: {', '.join(missing)}. It has: {', '.join(df.columns)}."
        )
    return df


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    return require_columns(df, columns).drop(*columns)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.dropna(subset=list(columns)) if columns else df


def filter_categories(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``."""
    return df.filter(col(column).isin(*values))


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast columns to double, typically monetary amounts after exact decimal aggregation."""
    return df.withColumns({name: col(name).cast("double") for name in columns})


def normalized_columns(df: DataFrame) -> dict[str, Column]:
    """Map each column name to an expression that normalizes NaN to null and -0.0 to 0.0."""
    return {
        name: (
            when(~isnan(name), col(name) + 0.0)
            if data_type in ("float", "double")
            else col(name)
        )
        for name, data_type in df.dtypes
    }


def melt(
    df: DataFrame,
    id_cols: Keys,
    columns: Mapping[str, Column],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry in ``columns``, so all columns can be processed in a single pass."""
    stack_args = [
        arg for name, column in columns.items() for arg in (lit(name), column)
    ]
    return df.select(
        *id_cols, stack(lit(len(columns)), *stack_args).alias(var_name, value_name)
    )


def melt_factors(df: DataFrame, factors: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot categorical columns to (``value_col``, ``factor``, ``group_value``), one row per input row and factor."""
    return melt(
        df,
        [value_col],
        {name: col(name).cast("string") for name in factors},
        "factor",
        "group_value",
    )


def melt_numbers(df: DataFrame, keys: Keys, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (keys, ``column_name``, ``value``), keeping only finite values."""
    value_exprs = {name: finite_or_null(name) for name in columns}
    return melt(
        drop_incomplete(df, keys), keys, value_exprs, "column_name", "value"
    ).filter("value IS NOT NULL")


def fill_missing_labels(
    df: DataFrame, labels: Sequence[Mapping[str, object]], count_cols: Sequence[str]
) -> DataFrame:
    """Reindex a summary to the expected ``labels``. Missing labels get 0 in ``count_cols`` and null elsewhere."""
    labels_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(labels))
    join_keys = [name for name in labels_df.columns if name in df.columns]
    return labels_df.join(df, join_keys, "left").fillna(0, list(count_cols))
