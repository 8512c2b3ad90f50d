"""Jobs that incrementally update stored tables with order-line corrections and new forecasts.

The latest change to a line by event time takes precedence, regardless of arrival order. It either upserts the
full row or deletes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillcast.functions.numeric import sum_or_zero
from tillcast.operators.columns import cast_to_double
from tillcast.operators.corrections import (
    CHANGE_VERSION,
    LINE_KEY,
    drop_cancelled_lines,
    get_latest_changes,
)
from tillcast.operators.evaluation import FORECAST_KEY
from tillcast.operators.features import SOURCE_COLUMNS
from tillcast.operators.monthly import monthly_totals, with_order_month
from tillcast.sources.arrivals import N_BATCHES, split_by_arrival
from tillcast.sources.forecast_store import ForecastStore
from tillcast.sources.line_store import LineStore
from tillcast.sources.tables import AREA_KEYS, read_order_lines, read_table
from tillcast.workspace import resolve_job_folder


def _load_change_batches(
    spark: SparkSession, data_dir: str, n_batches: int
) -> dict[str, DataFrame]:
    return split_by_arrival(
        read_table(spark, data_dir, "order_line_changes"), "received_at", n_batches
    )


def merge_line_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Store the order lines, merge the changes into them batch by batch, and return the merged table."""
    store = LineStore(spark, resolve_job_folder(spark, "merged_lines", output_dir))
    store.load_lines(read_order_lines(spark, data_dir))
    for batch_id, changes in _load_change_batches(spark, data_dir, n_batches).items():
        store.merge_changes(batch_id, changes)
    return store.current_lines()


def refresh_features_after_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 1,
) -> DataFrame:
    """Store the per-area features and refresh them incrementally; the result matches a full rebuild."""
    store = LineStore(
        spark, resolve_job_folder(spark, "refreshed_features", output_dir)
    )
    store.load_lines(
        read_order_lines(spark, data_dir, *LINE_KEY, *AREA_KEYS, *SOURCE_COLUMNS)
    )
    store.load_totals()
    store.load_features()
    for batch_id, changes in _load_change_batches(spark, data_dir, n_batches).items():
        store.merge_changes(batch_id, changes)
        store.update_totals(batch_id)
        store.update_features(batch_id)
    return store.features.read()


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after totals for each area and month whose line count or sales changed.

    A line that moves to another area or month affects both its old and its new group.
    """
    columns = [*LINE_KEY, *AREA_KEYS, "order_date", "sales"]
    changes = read_table(
        spark, data_dir, "order_line_changes", *columns, *CHANGE_VERSION, "is_deleted"
    )
    latest_changes = get_latest_changes(changes)
    original_lines = (
        read_order_lines(spark, data_dir, *columns)
        .dropDuplicates(list(LINE_KEY))
        .join(latest_changes.select(*LINE_KEY, "change_id"), list(LINE_KEY), "left")
        .select(*columns, lit(True).alias("before"), isnull("change_id").alias("after"))
    )
    upserts = drop_cancelled_lines(latest_changes).select(
        *columns, lit(False).alias("before"), lit(True).alias("after")
    )
    snapshots = ("before", "after")
    totals = monthly_totals(
        with_order_month(original_lines.unionByName(upserts)),
        AREA_KEYS,
        *(count_if(snapshot).alias(f"lines_{snapshot}") for snapshot in snapshots),
        *(
            sum_or_zero(when(col(snapshot), col("sales"))).alias(f"sales_{snapshot}")
            for snapshot in snapshots
        ),
    )
    comparison = totals.drop("sales", "n_lines").withColumn(
        "sales_change", col("sales_after") - col("sales_before")
    )
    restated = comparison.filter(
        (col("lines_before") != col("lines_after")) | (col("sales_change") != 0)
    )
    return cast_to_double(restated, "sales_before", "sales_after", "sales_change")


def upsert_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert the forecast log, batch by batch, into a table of current predictions, and return that table."""
    store = ForecastStore(
        spark, resolve_job_folder(spark, "current_forecasts", output_dir)
    )
    for batch_id, forecasts in split_by_arrival(
        read_table(spark, data_dir, "forecast_log"), "forecast_id", n_batches
    ).items():
        store.log(batch_id, forecasts)
    return store.current.read().select(
        *FORECAST_KEY, "forecast_id", "predicted", "n_versions"
    )
