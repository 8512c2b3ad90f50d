"""Storage for order lines and their derived per-area tables, updated incrementally as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators import corrections
from tillcast.operators.corrections import LINE_KEY
from tillcast.operators.features import category_totals, features_from_totals
from tillcast.sources.keyed_table import IDS_PER_RANGE, KeyedTable, partition_by_id
from tillcast.sources.tables import AREA_KEYS
from tillcast.workspace import materialize

INITIAL_LOAD = "initial_load"

# Each area has one row per month, so these tables use fewer ids per partition.
AREA_PARTITION_SPEC = partition_by_id(*AREA_KEYS, 2**17)

_AREA_MONTH_KEYS = [*AREA_KEYS, "month_end"]


class LineStore:
    """Three tables, each feeding the next: order line ``versions``, monthly ``totals`` and ``features``.

    Each step reads what the upstream step wrote under the same batch name and skips batches it has already
    applied. Retrying an interrupted batch therefore completes it without double counting.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lines_per_range: int = IDS_PER_RANGE
    ):
        self.versions = KeyedTable(
            spark,
            f"{folder}/order_lines",
            LINE_KEY,
            partition_by_id(*LINE_KEY, lines_per_range),
        )
        self.totals = KeyedTable(
            spark, f"{folder}/monthly_totals", _AREA_MONTH_KEYS, AREA_PARTITION_SPEC
        )
        self.features = KeyedTable(
            spark, f"{folder}/features", _AREA_MONTH_KEYS, AREA_PARTITION_SPEC
        )

    def load_lines(self, lines_df: DataFrame) -> None:
        """Store the initial order lines, deduplicated by ``row_id``."""
        self.versions.load(INITIAL_LOAD, corrections.as_initial_versions(lines_df))

    def load_totals(self) -> None:
        """Compute and store monthly totals from the initial order lines."""
        self.totals.upsert(
            INITIAL_LOAD,
            category_totals(self.versions.written_by(INITIAL_LOAD), AREA_KEYS),
        )

    def load_features(self) -> None:
        """Compute and store features from the initial totals."""
        self.features.upsert(
            INITIAL_LOAD,
            features_from_totals(self.totals.written_by(INITIAL_LOAD), AREA_KEYS),
        )

    def merge_changes(self, batch: str, changes_df: DataFrame) -> None:
        """Upsert the changes that are newer than the stored version of their order line."""
        stored_df = self.versions.history(around=changes_df)
        self.versions.upsert(
            batch,
            corrections.filter_newer_changes(
                changes_df.select(*stored_df.columns), stored_df
            ),
        )

    def update_totals(self, batch: str) -> None:
        """Apply the merged batch's deltas to the totals without re-aggregating unchanged lines."""
        new_versions_df = self.versions.written_by(batch)
        previous_versions_df = self.versions.lookup(
            new_versions_df.select(*LINE_KEY), before=batch
        )
        self.totals.accumulate(
            batch,
            corrections.compute_total_deltas(
                previous_versions_df, new_versions_df, AREA_KEYS
            ),
        )

    def update_features(self, batch: str) -> None:
        """Recompute features for areas whose totals the batch changed, upserting changed rows and deleting stale ones.

        The whole area is recomputed because adding or removing a month shifts every later lag and trend.
        """
        if batch in self.features.batches():
            return
        affected_areas_df = self.totals.written_by(batch).select(*AREA_KEYS).distinct()
        recomputed_df = materialize(
            features_from_totals(self.totals.lookup(affected_areas_df), AREA_KEYS)
        )
        stored_df = self.features.lookup(affected_areas_df)
        changed_df = recomputed_df.join(stored_df, recomputed_df.columns, "left_anti")
        self.features.upsert(
            batch,
            changed_df,
            deleted_keys=stored_df.join(recomputed_df, _AREA_MONTH_KEYS, "left_anti"),
        )

    def current_lines(self) -> DataFrame:
        """Return the non-cancelled order lines; ``last_change_id`` is null for lines that were never changed."""
        lines_df = corrections.drop_cancelled_lines(self.versions.read()).drop(
            "changed_at", "is_deleted"
        )
        return lines_df.withColumnRenamed("change_id", "last_change_id")

    def current_totals(self) -> DataFrame:
        """Return the totals for months that still have order lines."""
        return self.totals.read().filter(col("n_lines") > 0)
