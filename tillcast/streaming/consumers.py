"""The streaming queries. Each takes a stream from any source and returns a writer that is ready to start."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    floor,
)
from pyspark.sql.streaming import DataStreamWriter

from tillcast.functions.dates import month_end, months_apart, parse_date
from tillcast.functions.numeric import sum_or_zero
from tillcast.functions.scores import error_metrics
from tillcast.operators.evaluation import get_latest_forecasts, with_actuals
from tillcast.operators.features import (
    SOURCE_COLUMNS,
    category_quantities,
    next_month_features,
)
from tillcast.operators.monthly import monthly_totals, with_order_month
from tillcast.sources.exports import save_lines, classify_lines
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.line_store import LineStore
from tillcast.sources.tables import AREA_KEYS, CHANGE_FIELDS, STORE_KEYS
from tillcast.workspace import materialize

LATE_AFTER_SECONDS = 24 * 60 * 60

BatchHandler = Callable[[str, DataFrame], None]


def _foreach_batch(stream: DataFrame, handle: BatchHandler) -> DataStreamWriter:
    """Hand every micro-batch to ``handle``, with a name that a repeat of the batch shares."""
    return stream.writeStream.foreachBatch(
        lambda rows, number: handle(f"stream_{number}", rows)
    )


def _foreach_update_batch(
    aggregate: DataFrame, handle: BatchHandler
) -> DataStreamWriter:
    """Hand the rows of a streaming aggregation that each micro-batch changes to ``handle``.

    State is committed by computing a batch, so each is computed exactly once, even if the sink then skips it.
    """
    return _foreach_batch(
        aggregate, lambda batch, rows: handle(batch, materialize(rows))
    ).outputMode("update")


def keep_export_totals(
    files: DataFrame, totals: KeyedTable, folder: str
) -> DataStreamWriter:
    """Load arriving export files under ``folder`` and add the accepted records to the monthly ``totals``."""

    def handle(batch: str, arrived: DataFrame) -> None:
        lines = with_order_month(save_lines(arrived, f"{folder}/{batch}"))
        totals.accumulate(
            batch,
            monthly_totals(
                lines, ["sub_category"], sum_or_zero("quantity").alias("quantity")
            ),
        )

    return _foreach_batch(classify_lines(files, SOURCE_COLUMNS), handle)


def keep_monthly_sales(lines: DataFrame, totals: KeyedTable) -> DataStreamWriter:
    """Sum arriving order lines per area and month in the stream's state, and upsert the months that change."""
    return _foreach_update_batch(
        monthly_totals(with_order_month(lines), AREA_KEYS, *category_quantities()),
        totals.upsert,
    )


def keep_corrected_totals(changes: DataFrame, store: LineStore) -> DataStreamWriter:
    """Merge arriving changes into the stored lines and move the monthly totals by the difference."""

    def handle(batch: str, arrived: DataFrame) -> None:
        store.merge_changes(batch, arrived)
        store.update_totals(batch)

    return _foreach_batch(changes, handle)


def keep_lateness(changes: DataFrame, days: KeyedTable) -> DataStreamWriter:
    """Count per day of change how many changes came late or reopened an earlier month, each change once.

    The stream's state holds the times of the first and last micro-batch that brought each change, so a change
    is new while the two agree. Unlike ``dropDuplicates``, this combines copies before they are shuffled.
    """
    delay = (col("received_at") - col("changed_at")).cast("decimal(20,6)")
    reopens = ~col("is_deleted") & (
        months_apart("received_at", parse_date("order_date")) > 0
    )

    def handle(batch: str, seen: DataFrame) -> None:
        per_day = seen.filter("is_new").groupBy(
            col("changed_at").cast("date").alias("change_date")
        )
        counts = per_day.agg(
            count("*").alias("n_changes"),
            count_if("is_deleted").alias("n_deleted"),
            count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
            F.max(floor(delay).cast("bigint")).alias("max_delay_seconds"),
            count_if(reopens).alias("n_reopening"),
        )
        days.accumulate(batch, counts, maxima=["max_delay_seconds"])

    copies = changes.withColumn("batch_time", current_timestamp()).groupBy(
        *CHANGE_FIELDS, "order_date"
    )
    return _foreach_update_batch(
        copies.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new")), handle
    )


def keep_store_lags(entries: DataFrame, coming: KeyedTable) -> DataStreamWriter:
    """Rebuild the ``coming`` row of every store with new ledger entries, from those and the row's own basis."""

    def handle(batch: str, arrived: DataFrame) -> None:
        if coming.batches():
            stored = coming.lookup(arrived.select(*STORE_KEYS).distinct())
            arrived = arrived.unionByName(
                stored.select(*STORE_KEYS, explode("basis").alias("month_end", "sales"))
            )
        coming.upsert(
            batch, next_month_features(monthly_totals(arrived, STORE_KEYS), STORE_KEYS)
        )

    sales = col("sales").cast("decimal(38,4)")
    return _foreach_batch(
        entries.select(*STORE_KEYS, month_end("month_end").alias("month_end"), sales),
        handle,
    )


def keep_forecast_errors(
    log: DataFrame, actuals: DataFrame, scored: KeyedTable, scores: KeyedTable
) -> DataStreamWriter:
    """Hold the latest version of every prediction in the stream's state and rescore the months it touches.

    Scores are summed afresh from the ``scored`` predictions, because subtracting a superseded error from a
    floating point total would leave a trace of it.
    """

    def handle(batch: str, latest: DataFrame) -> None:
        scored.upsert(batch, with_actuals(latest, actuals, AREA_KEYS))
        touched = scored.lookup(latest.select(*scores.keys).distinct())
        scores.upsert(
            batch,
            touched.groupBy(*scores.keys).agg(
                count("predicted").alias("n"), *error_metrics()
            ),
        )

    return _foreach_update_batch(get_latest_forecasts(log), handle)
