"""Readers that load input tables directly from folders of CSV and JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from tillcast.functions.csv_text import MISSING_MARKERS
from tillcast.operators.columns import require_columns

ENCODING = "ISO-8859-1"

# Maps each order-line column to its CSV header name.
HEADER_NAMES = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
}


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines from trusted Latin-1 CSV files that share a header, leaving all columns as strings.

    Spark can split files of any size across tasks. A mismatched header or malformed record fails the
    read; use ``read_export_folder`` for files that may contain either.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        encoding=ENCODING,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    require_columns(raw_df, HEADER_NAMES.values(), path)
    fields = {name: col(header) for name, header in HEADER_NAMES.items()}
    return raw_df.select(
        *(
            when(~field.isin(*MISSING_MARKERS), field).alias(name)
            for name, field in fields.items()
        )
    )


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read unvalidated CSV files as rows of the ``export_files`` table, one row per file."""
    return spark.read.load(path, format="binaryFile").select(
        col("path").alias("file_name"),
        col("modificationTime").alias("exported_at"),
        "content",
    )


def read_settings_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as rows of the ``model_settings`` table, each named after its file."""
    settings_name = regexp_replace("_metadata.file_name", r"\.json$", "")
    return spark.read.text(path, wholetext=True).select(
        settings_name.alias("settings_name"), col("value").alias("body")
    )


RAW_READERS = {
    "order_lines": read_order_csv,
    "export_files": read_export_folder,
    "model_settings": read_settings_folder,
}
