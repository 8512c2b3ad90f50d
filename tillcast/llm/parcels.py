"""Hash documents into logical partitions of a few megabytes that several stages of one query can process.

The texts are shuffled only once because Spark reuses the exchange. Between stages, only small messages are shuffled.
They are pre-aggregated per partition, so even a passage shared by a third of the corpus emits one per partition.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tillcast.llm.words import SLICE_BYTES

TARGET_PARTITION_BYTES = SLICE_BYTES

_ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes() -> Column:
    """Estimate a row's size for partition sizing, as its text bytes plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES


class PartitionedRows(NamedTuple):
    """``rows`` with a logical partition id from 0 to ``number - 1`` in the ``parcel`` column."""

    rows: DataFrame
    number: int

    def visit(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each partition as an Arrow table."""
        return self.rows.groupBy("parcel").applyInArrow(func, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``messages`` on ``parcel`` and apply ``func(rows, messages)`` to each partition."""
        return (
            self.rows.groupBy("parcel")
            .cogroup(messages.groupBy("parcel"))
            .applyInArrow(func, schema)
        )


def hash_partition(
    df: DataFrame,
    keys: Sequence[str],
    total_bytes: int | None,
    partition_bytes: int = TARGET_PARTITION_BYTES,
) -> PartitionedRows:
    """Assign rows to partitions by a hash of ``keys``. ``total_bytes`` is the sum of their ``estimate_row_bytes``."""
    n_partitions = max(1, math.ceil((total_bytes or 0) / partition_bytes))
    return PartitionedRows(
        df.withColumn("parcel", pmod(xxhash64(*keys), lit(n_partitions))), n_partitions
    )
