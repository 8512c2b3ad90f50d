"""Batching of a backlog for processing in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

N_BATCHES = 3


def split_by_arrival(
    backlog_df: DataFrame, arrival_column: str, n_batches: int = N_BATCHES
) -> dict[str, DataFrame]:
    """Split a backlog into equal-width ranges of ``arrival_column``, a non-null timestamp or sequence number.

    Batches use simple range predicates, so scans can skip data outside them. Each batch name includes a
    checksum of the backlog's first column and ``arrival_column``. The same backlog produces the same names, so
    batches that were already applied are recognised after a restart, while a different backlog gets new names.
    """
    min_arrival, max_arrival, n_rows, checksum = backlog_df.agg(
        F.min(arrival_column),
        F.max(arrival_column),
        count("*"),
        F.hex(bit_xor(xxhash64(backlog_df.columns[0], arrival_column))),
    ).first()
    if not n_rows:
        return {"empty": backlog_df}
    lower_bounds = [
        min_arrival + (max_arrival - min_arrival) * index // n_batches
        for index in range(n_batches)
    ]
    start_filters = [
        col(arrival_column)
        >= lit(str(bound)).cast(backlog_df.schema[arrival_column].dataType)
        for bound in lower_bounds
    ]
    batch_filters = enumerate(zip(start_filters, [*start_filters[1:], lit(False)]), 1)
    return {
        f"{n_rows}_{checksum}_{batch_number}of{n_batches}": backlog_df.filter(
            start_filter & ~next_start_filter
        )
        for batch_number, (start_filter, next_start_filter) in batch_filters
    }
