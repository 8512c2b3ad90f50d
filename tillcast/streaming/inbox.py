"""Helpers for running streaming queries over an inbox folder of incoming Parquet files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillcast.session import SHUFFLE_PARTITIONS_KEY, get_parallelism
from tillcast.sources.arrivals import N_BATCHES, split_by_arrival
from tillcast.workspace import list_completed_outputs, get_overwrite_writer

MAX_BYTES_PER_BATCH = 256 * 1024**3

Consumer = Callable[[DataFrame], DataStreamWriter]


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` and one state partition per task slot.

    The partition count matters because a stream commits every state partition in every micro-batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS_KEY, get_parallelism(spark))
    return session


def drain_inbox(
    spark: SparkSession, folder: str, schema: StructType | str, consumer: Consumer
) -> None:
    """Resume the stream from its checkpoint, process all new files in ``<folder>/inbox/*/``, and stop it."""
    reader = (
        _create_stream_session(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    )
    writer = consumer(reader.parquet(f"{folder}/inbox/*")).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    df: DataFrame,
    arrival_column: str,
    folder: str,
    consumer: Consumer,
    n_batches: int = N_BATCHES,
) -> None:
    """Write a static DataFrame to the inbox in batches, in arrival order, restarting the stream after each batch.

    An interrupted backfill is safe to rerun: batches that were already written are skipped.
    """
    spark = df.sparkSession
    batches = split_by_arrival(df, arrival_column, n_batches)
    written_batches = list_completed_outputs(spark, f"{folder}/inbox")
    if not set(written_batches) <= set(batches):
        raise ValueError(
            f"{folder} was filled from other data; a backfill on top of it would count rows twice."
        )
    pending_batches = [name for name in batches if name not in written_batches]
    for name in pending_batches:
        get_overwrite_writer(batches[name]).parquet(f"{folder}/inbox/{name}")
        drain_inbox(spark, folder, df.schema, consumer)
    if not pending_batches:
        drain_inbox(spark, folder, df.schema, consumer)
