"""Row numbering, running totals and first/last rows per group, without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillcast.operators.columns import Keys
from tillcast.workspace import materialize

RANGE_ID = "_slice"

Order = Sequence[Column | str]


def partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add the partition ID as the ``RANGE_ID`` column.

    Spark samples the range boundaries randomly, so the result is checkpointed: downstream readers and retried
    tasks must all see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "seq_no"
) -> DataFrame:
    """Add a 1-based global row number by numbering each range partition and offsetting by the preceding rows."""
    numbered_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {RANGE_ID: spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    # One row per partition keeps both the unpartitioned window and the broadcast small.
    partition_stats = numbered_df.groupBy(RANGE_ID).agg(
        count("*").alias("rows"), F.max("_local").alias("last")
    )
    offsets = partition_stats.select(
        RANGE_ID,
        (F.sum("rows").over(Window.orderBy(RANGE_ID)) - col("last")).alias("_shift"),
    )
    row_number = col("_local") + col("_shift")
    return numbered_df.join(broadcast(offsets), RANGE_ID).select(
        *df.columns, row_number.alias(output_col)
    )


def _first_rows(
    df: DataFrame, keys: Keys, order_by: Order, n: int, output_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def head_rows(
    df: DataFrame, keys: Keys, order_by: Order, n: int, output_col: str = "seq_no"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Each input partition shuffles at most ``n`` rows per group. Spark applies this limit itself for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn(RANGE_ID, spark_partition_id())
        df = _first_rows(
            with_partition_id, [*keys, RANGE_ID], order_by, n, output_col
        ).drop(RANGE_ID, output_col)
    return _first_rows(df, keys, order_by, n, output_col)


def tail_rows(
    df: DataFrame, keys: Keys, order_by: Keys, n: int, output_col: str = "recency"
) -> DataFrame:
    """Return the last ``n`` rows of each group, numbered from 1 in descending order."""
    return head_rows(df, keys, [desc(column) for column in order_by], n, output_col)


def latest_rows(
    df: DataFrame, keys: Keys, version_cols: Keys, *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, plus any ``aggregates`` over all rows for that key.

    Uses an aggregation with map-side combine, so keys with many versions do not cause skew.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*version_cols)).alias("_latest"), *aggregates
    )
    return latest_df.select(
        *("_latest.*" if name == "_latest" else name for name in latest_df.columns)
    )
