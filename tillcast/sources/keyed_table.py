"""A merge-on-read Parquet table that supports batched upserts and deletes.

Each batch is written to a new numbered folder and is committed once Spark marks that folder complete. Nothing
is modified in place, so write cost scales with batch size and an interrupted write leaves the table readable.
Writes are idempotent by batch name. A table supports only one writer at a time.

Every folder is range-partitioned on one key column, so Spark reads only the partitions that a batch affects.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, month, year

from tillcast.operators.columns import Keys
from tillcast.operators.lookup import broadcast_if_small
from tillcast.operators.ordering import latest_rows
from tillcast.workspace import list_completed_outputs, materialize, get_overwrite_writer

IDS_PER_RANGE = 2**24

# A folder holds a full snapshot, all changes since the last snapshot, or the changes of a single batch.
_FULL, _MERGED, _DELTA = "full", "merged", "delta"
_DELETED = "_deleted"
_NUMBER = "_number"
_RANGE = "key_range"


class PartitionSpec(NamedTuple):
    """The key ``column`` that partitions a table, and a function mapping its values to partition numbers."""

    column: str
    range_of: Callable[[Column], Column]


def partition_by_id(column: str, width: int = IDS_PER_RANGE) -> PartitionSpec:
    """Partition by ranges of ``width`` consecutive ids."""
    return PartitionSpec(column, lambda ids: call_function("div", ids, lit(width)))


def partition_by_month(column: str = "month_end") -> PartitionSpec:
    """Partition by calendar month."""
    return PartitionSpec(column, lambda date: 100 * year(date) + month(date))


def partition_by_year(column: str) -> PartitionSpec:
    """Partition by calendar year, for tables with few rows per year."""
    return PartitionSpec(column, year)


class _ParsedFolderName(NamedTuple):
    """The components of a ``<number>-<kind>-<batch>`` folder name."""

    number: str
    kind: str
    batch: str


def _get_active_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(_DELETED)).drop(_DELETED, _NUMBER, _RANGE)


def _build_partition_filter(df: DataFrame) -> Column:
    """Build a filter for the partitions in ``df``. The collected list is no larger than a folder's partition listing."""
    return col(_RANGE).isin(
        sorted(row[0] for row in df.select(_RANGE).distinct().collect())
    )


class KeyedTable:
    """A table at ``path`` with the non-null primary key ``keys``. Its partition ``layout`` must never change.

    Every ``compact_every``-th batch compacts the preceding batches, which bounds the number of folders a read must
    merge. A new full snapshot is written only once the changes reach half the previous snapshot's row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Keys,
        layout: PartitionSpec,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.layout = layout
        self.compact_every = compact_every
        # An empty partitioned write produces no data files, so store the schema in a separate empty Parquet file.
        self._schema_path = f"{path}/schema/columns"
        self._schema = None

    def _folders(self) -> list[_ParsedFolderName]:
        return [
            _ParsedFolderName(*name.split("-", 2))
            for name in list_completed_outputs(self.spark, self.path)
        ]

    def _live_folders(self, before: str | None = None) -> list[_ParsedFolderName]:
        """Return the latest snapshot and its active delta folders, optionally as of just ``before`` a batch."""
        live_folders = []
        for folder in self._folders():
            if folder.batch == before:
                break
            live_folders = {_FULL: [], _MERGED: live_folders[:1], _DELTA: live_folders}[
                folder.kind
            ] + [folder]
        if not live_folders:
            raise FileNotFoundError(f"No batch has been applied to {self.path}.")
        return live_folders

    def _scan(self, *folders: _ParsedFolderName) -> DataFrame:
        self._schema = self._schema or self.spark.read.parquet(self._schema_path).schema
        reader = self.spark.read.schema(self._schema)
        return reduce(
            DataFrame.unionByName,
            (reader.parquet(f"{self.path}/{'-'.join(folder)}") for folder in folders),
        )

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _RANGE, self.layout.range_of(col(self.layout.column)).cast("bigint")
        )

    def _overlaid(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge ``changes_df`` into ``base_df``, joining only the partitions that have changes."""
        in_changed_partition = _build_partition_filter(changes_df)
        unchanged_df = base_df.filter(in_changed_partition).join(
            changes_df, self.keys, "left_anti"
        )
        return (
            base_df.filter(~in_changed_partition)
            .unionByName(unchanged_df)
            .unionByName(latest_rows(changes_df, self.keys, [_NUMBER]))
        )

    def _compacted(self, changes_df: DataFrame) -> tuple[str, DataFrame]:
        """Compact ``changes_df`` with earlier folders and return the kind and rows of the folder that supersedes them."""
        snapshot, *deltas = self._live_folders()
        base_df = self._scan(snapshot)
        changes_df = materialize(changes_df)
        if deltas:
            changes_df = changes_df.unionByName(self._scan(*deltas))
        if 2 * changes_df.count() < base_df.count():
            return _MERGED, latest_rows(changes_df, self.keys, [_NUMBER])
        return _FULL, self._overlaid(base_df, changes_df).filter(~col(_DELETED))

    def _write(self, batch_number: int, kind: str, batch: str, df: DataFrame) -> None:
        if not batch_number:
            get_overwrite_writer(df.limit(0)).parquet(self._schema_path)
            self._schema = df.schema
        writer = get_overwrite_writer(
            df.sortWithinPartitions(_RANGE, *self.keys)
        ).partitionBy(_RANGE)
        writer.parquet(f"{self.path}/{batch_number:08d}-{kind}-{batch}")

    def batches(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return [folder.batch for folder in self._folders()]

    def read(self) -> DataFrame:
        """Read the current rows of the table."""
        snapshot, *deltas = self._live_folders()
        return _get_active_rows(
            self._overlaid(self._scan(snapshot), self._scan(*deltas))
            if deltas
            else self._scan(snapshot)
        )

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows that match ``keys_df``, optionally as of just ``before`` a batch.

        ``keys_df`` contains a subset of the key columns and must include the partitioning column.
        """
        folders = self._live_folders(before)
        matched_df = (
            self._scan(*folders)
            .filter(_build_partition_filter(self._ranged(keys_df)))
            .join(keys_df, keys_df.columns, "left_semi")
        )
        return _get_active_rows(
            latest_rows(matched_df, self.keys, [_NUMBER])
            if len(folders) > 1
            else matched_df
        )

    def history(self, around: DataFrame) -> DataFrame:
        """Return current rows and older versions not yet compacted away, from the partitions covered by ``around``."""
        return _get_active_rows(
            self._scan(*self._live_folders()).filter(
                _build_partition_filter(self._ranged(around))
            )
        )

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows inserted or updated by an applied batch."""
        folder = next(folder for folder in self._folders() if folder.batch == batch)
        return _get_active_rows(
            self._scan(folder).filter(col(_NUMBER) == int(folder.number))
        )

    def load(self, batch: str, df: DataFrame) -> None:
        """Run the initial load from ``df``, or do nothing if any batch has already been applied.

        Rows that share a key must be identical, and are deduplicated by key. Large partitions are written by multiple tasks.
        """
        if not self.batches():
            self.upsert(batch, df.dropDuplicates(self.keys))

    def upsert(
        self, batch: str, df: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (at most one row per key) and delete ``deleted_keys``, unless ``batch`` was already applied."""
        applied_batches = self.batches()
        if batch in applied_batches:
            return
        batch_number = len(applied_batches)
        changes_df = df.withColumn(_DELETED, lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(*self.keys, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = self._ranged(changes_df.withColumn(_NUMBER, lit(batch_number)))
        kind = _DELTA if applied_batches else _FULL
        if applied_batches and batch_number % self.compact_every == 0:
            kind, changes_df = self._compacted(changes_df)
        self._write(batch_number, kind, batch, changes_df.hint("rebalance", _RANGE))

    def accumulate(
        self, batch: str, amounts_df: DataFrame, maxima: Sequence[str] = ()
    ) -> None:
        """Add ``amounts_df`` (one row per key) to the stored values, once per ``batch``; ``maxima`` columns take the max."""
        applied_batches = self.batches()
        if applied_batches and batch not in applied_batches:
            amounts_df = materialize(amounts_df)
            stored_df = self.lookup(broadcast_if_small(amounts_df.select(*self.keys)))
            aggregations = [
                (F.max if name in maxima else F.sum)(name).cast(data_type).alias(name)
                for name, data_type in amounts_df.drop(*self.keys).dtypes
            ]
            amounts_df = (
                amounts_df.unionByName(stored_df).groupBy(*self.keys).agg(*aggregations)
            )
        self.upsert(batch, amounts_df)
