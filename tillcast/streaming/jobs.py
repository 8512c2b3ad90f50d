"""Backfill jobs. Each streams an input table through its consumer and returns the stored result.

The input is split into several batches, and the stream stops and restarts from its checkpoint between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.columns import cast_to_double
from tillcast.operators.corrections import LINE_KEY
from tillcast.operators.evaluation import FORECAST_KEY
from tillcast.operators.features import QUANTITY_FEATURES, SOURCE_COLUMNS
from tillcast.plans.inputs import load_order_totals
from tillcast.sources.keyed_table import (
    KeyedTable,
    partition_by_id,
    partition_by_month,
    partition_by_year,
)
from tillcast.sources.line_store import AREA_PARTITION_SPEC, LineStore
from tillcast.sources.tables import (
    AREA_KEYS,
    CHANGE_FIELDS,
    STORE_KEYS,
    read_order_lines,
    read_table,
)
from tillcast.streaming import consumers
from tillcast.streaming.inbox import backfill
from tillcast.workspace import resolve_job_folder, save_table


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming export files and aggregate record counts, quantity and sales by month and sub-category."""
    folder = resolve_job_folder(spark, "export_stream", output_dir)
    totals = KeyedTable(
        spark,
        f"{folder}/totals",
        ["month_end", "sub_category"],
        partition_by_year("month_end"),
    )
    consumer = partial(
        consumers.keep_export_totals, totals=totals, folder=f"{folder}/loads"
    )
    backfill(
        read_table(spark, data_dir, "export_files"), "exported_at", folder, consumer
    )
    totals_df = cast_to_double(totals.read(), "sales")
    return totals_df.select(
        *totals.keys, col("n_lines").alias("n_records"), "quantity", "sales"
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly quantities and sales per area from a stream of order lines, including late arrivals."""
    folder = resolve_job_folder(spark, "sales_stream", output_dir)
    totals = KeyedTable(
        spark, f"{folder}/totals", [*AREA_KEYS, "month_end"], AREA_PARTITION_SPEC
    )
    lines = read_order_lines(spark, data_dir, *LINE_KEY, *AREA_KEYS, *SOURCE_COLUMNS)
    backfill(
        lines, "row_id", folder, partial(consumers.keep_monthly_sales, totals=totals)
    )
    return cast_to_double(totals.read(), "sales").select(
        *totals.keys, "n_lines", *QUANTITY_FEATURES, "sales"
    )


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly sales per area from a stream of out-of-order corrections and cancellations."""
    folder = resolve_job_folder(spark, "correction_stream", output_dir)
    columns = [*LINE_KEY, *AREA_KEYS, *SOURCE_COLUMNS]
    store = LineStore(spark, folder)
    store.load_lines(read_order_lines(spark, data_dir, *columns))
    store.load_totals()
    changes = read_table(
        spark, data_dir, "order_line_changes", *CHANGE_FIELDS, *columns
    )
    backfill(
        changes,
        "received_at",
        folder,
        partial(consumers.keep_corrected_totals, store=store),
    )
    return cast_to_double(store.current_totals(), "sales").select(
        *AREA_KEYS, "month_end", "n_lines", "sales"
    )


def stream_late_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily counts of changes that arrive over 24 hours late and of changes that reopen an earlier month."""
    folder = resolve_job_folder(spark, "lateness_stream", output_dir)
    daily_stats = KeyedTable(
        spark, f"{folder}/days", ["change_date"], partition_by_year("change_date")
    )
    changes = read_table(
        spark, data_dir, "order_line_changes", *CHANGE_FIELDS, "order_date"
    )
    backfill(
        changes,
        "received_at",
        folder,
        partial(consumers.keep_lateness, days=daily_stats),
    )
    return daily_stats.read()


def stream_store_lags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each store's features for the month after its latest month from a stream of ledger entries."""
    folder = resolve_job_folder(spark, "ledger_stream", output_dir)
    feature_table = KeyedTable(
        spark, f"{folder}/coming_month", STORE_KEYS, partition_by_id(*STORE_KEYS)
    )
    entries = read_table(spark, data_dir, "store_ledger")
    backfill(
        entries,
        "posted_at",
        folder,
        partial(consumers.keep_store_lags, coming=feature_table),
    )
    return feature_table.read().drop("basis")


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a stream of predictions against actual sales and update each model's monthly error metrics."""
    folder = resolve_job_folder(spark, "forecast_stream", output_dir)
    actuals = save_table(
        load_order_totals(spark, data_dir, AREA_KEYS), f"{folder}/actuals"
    )
    scored_forecasts = KeyedTable(
        spark, f"{folder}/scored", FORECAST_KEY, partition_by_month()
    )
    metrics = KeyedTable(
        spark,
        f"{folder}/scores",
        ["model_name", "month_end"],
        partition_by_year("month_end"),
    )
    consumer = partial(
        consumers.keep_forecast_errors,
        actuals=actuals,
        scored=scored_forecasts,
        scores=metrics,
    )
    backfill(
        read_table(spark, data_dir, "forecast_log"), "forecast_id", folder, consumer
    )
    return metrics.read().filter(col("n") > 0)
