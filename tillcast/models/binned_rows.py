"""Binned feature rows cached on the executors, with their sales and current predictions.

Boosting scans the same rows thousands of times, so they are stored as an RDD of arrays to avoid query planning on
each pass. Tasks return only partial sums, which are added in a fixed order so results never depend on task timing.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.operators.features import MODEL_FEATURES

# The bin indices (one array row per feature), sales and predictions for a block of rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Sized so that a block fits in the CPU cache and a task amortizes its scheduling overhead.
_BLOCK_ROWS, _TASK_ROWS = 32_768, 500_000

# Maximum number of partial sums merged by the driver or a single task.
_FAN_IN = 64

_UPDATES_PER_CHECKPOINT = 20


def to_bins(
    cut_points: Sequence[np.ndarray], columns: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the bin index per feature and row: the number of the feature's ``cut_points`` below the value."""
    return np.array(
        list(map(np.searchsorted, cut_points, columns)),
        np.min_scalar_type(max(map(len, cut_points))),
    )


def _sum_in_key_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(part for _, part in sorted(parts, key=itemgetter(0)))


class BinnedRows:
    """The binned rows of a feature table, cached until ``close`` is called. Predictions start at 0."""

    def __init__(self, rows: DataFrame, cut_points: Sequence[np.ndarray]):
        bin_dtype = np.min_scalar_type(max(map(len, cut_points)))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sales, *features = (column.to_numpy() for column in batch.columns)
                yield pa.record_batch(
                    {
                        "bins": [to_bins(cut_points, features).T.tobytes()],
                        "sales": [sales.tobytes()],
                    }
                )

        def unpack(
            partition_id: int, packed: Iterator[tuple[bytes, bytes]]
        ) -> Iterator[tuple[tuple[int, int], Block]]:
            bins, sales = map(b"".join, zip((b"", b""), *packed))
            bins = np.frombuffer(bins, bin_dtype).reshape(-1, len(cut_points))
            sales = np.frombuffer(sales)
            for start in range(0, len(sales), _BLOCK_ROWS):
                row_slice = slice(start, start + _BLOCK_ROWS)
                yield (partition_id, start), (
                    bins[row_slice].T.copy(),
                    sales[row_slice],
                    np.zeros_like(sales[row_slice]),
                )

        self.count = rows.count()
        self.n_bins = max(map(len, cut_points)) + 1
        numeric_df = rows.select(
            *(col(name).cast("double") for name in ("sales", *MODEL_FEATURES))
        )
        blocks = numeric_df.mapInArrow(
            pack, "bins binary, sales binary"
        ).rdd.mapPartitionsWithIndex(unpack)
        repartitioned = blocks.repartitionAndSortWithinPartitions(
            max(2, math.ceil(self.count / _TASK_ROWS)),
            lambda key: key[0] + key[1] // _BLOCK_ROWS,
        )
        self._n_updates = 0
        self._keep(repartitioned.values())

    def _keep(self, blocks) -> None:
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        blocks.count()

    def update(self, predict: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Replace the predictions with ``predict(bins, predictions)``."""
        previous_blocks = self._blocks
        self._n_updates += 1
        try:
            self._keep(
                previous_blocks.map(
                    lambda block: (*block[:2], predict(block[0], block[2]))
                )
            )
        finally:
            previous_blocks.unpersist()

    def total(
        self, func: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``func(bins, sales, predictions)`` over all blocks."""
        parts = self._blocks.mapPartitionsWithIndex(
            lambda idx, blocks: [(idx, sum(func(*block) for block in blocks))]
        )
        n_partitions = parts.getNumPartitions()
        while n_partitions > _FAN_IN:
            n_partitions = math.ceil(n_partitions / _FAN_IN)
            parts = parts.groupBy(
                lambda part: part[0] // _FAN_IN, n_partitions
            ).mapValues(_sum_in_key_order)
        return _sum_in_key_order(parts.collect())

    def close(self) -> None:
        self._blocks.unpersist()
