"""Schemas and readers for the input tables.

Each table is read from ``<data_dir>/<name>.parquet``. If that path does not exist, order lines, exports and settings
fall back to the raw files in ``<data_dir>/<name>``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.columns import require_columns
from tillcast.sources.raw_files import RAW_READERS
from tillcast.workspace import exists

ORDER_LINE_COLUMNS = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "string",
    "ship_date": "string",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "bigint",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "decimal(18,4)",
    "quantity": "bigint",
    "discount": "double",
    "profit": "double",
}

CHANGE_FIELDS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "is_deleted": "boolean",
}

TABLE_COLUMNS = {
    "order_lines": ORDER_LINE_COLUMNS,
    "export_files": {
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "content": "binary",
    },
    "order_line_changes": {**CHANGE_FIELDS, **ORDER_LINE_COLUMNS},
    "store_ledger": {
        "entry_id": "bigint",
        "store_id": "bigint",
        "month_end": "date",
        "sales": "decimal(18,4)",
        "posted_at": "timestamp_ntz",
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "postal_code": "bigint",
        "model_name": "string",
        "fold": "int",
        "month_end": "date",
        "predicted": "double",
        "issued_at": "timestamp_ntz",
    },
    "model_settings": {"settings_name": "string", "body": "string"},
}

ID_COLUMNS = ("row_id", "order_id", "customer_id", "product_id")
MEASURE_COLUMNS = ("sales", "quantity", "discount", "profit")
NUMERIC_COLUMNS = ("postal_code", *MEASURE_COLUMNS)

# Grouping keys used to aggregate order lines and ledger entries into time series.
COMPANY_KEYS = ()
AREA_KEYS = ("postal_code",)
STATE_KEYS = ("state",)
PRODUCT_KEYS = ("product_id",)
STORE_KEYS = ("store_id",)


def _read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    parquet_path = f"{data_dir}/{name}.parquet"
    raw_folder = f"{data_dir}/{name}"
    if (
        name in RAW_READERS
        and exists(spark, raw_folder)
        and not exists(spark, parquet_path)
    ):
        return RAW_READERS[name](spark, raw_folder)
    return spark.read.parquet(parquet_path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table (all by default) and cast them to their declared types.

    The columns are validated against the source files, because reading Parquet with an explicit schema would
    fill a missing column with nulls.
    """
    column_types = TABLE_COLUMNS[name]
    selected_columns = columns or tuple(column_types)
    df = require_columns(
        _read_source(spark, data_dir, name), selected_columns, f"table {name}"
    )
    return df.selectExpr(
        *(
            f"CAST({column} AS {column_types[column]}) AS {column}"
            for column in selected_columns
        )
    )


def read_order_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the ``order_lines`` table."""
    return read_table(spark, data_dir, "order_lines", *columns)
