"""Apply corrections, late-arriving lines and cancellations to order lines and their monthly totals.

A line's version identifies the change that last wrote it, and is null for the original record. Cancelled lines
are kept as tombstones so that an older, late-arriving change cannot restore them.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tillcast.operators.columns import Keys
from tillcast.operators.features import category_totals
from tillcast.operators.ordering import latest_rows

LINE_KEY = ("row_id",)
CHANGE_VERSION = ("changed_at", "change_id")


def as_initial_versions(lines_df: DataFrame) -> DataFrame:
    """Mark order lines as not deleted and give them a null version, which any change supersedes."""
    version_defaults = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("bigint"),
        "is_deleted": lit(False),
    }
    return lines_df.withColumns(version_defaults)


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each order line, breaking ties by the highest ``change_id``."""
    return latest_rows(changes_df, LINE_KEY, CHANGE_VERSION)


def filter_newer_changes(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each line's latest change if it is newer than all versions of that line in ``stored_df``.

    Original records never supersede a change, so files that contain only original records are skipped.
    """
    keys = list(LINE_KEY)
    version = struct(*CHANGE_VERSION)
    matched_df = stored_df.filter(col("change_id").isNotNull()).join(
        changes_df.select(*keys).distinct(), keys, "left_semi"
    )
    max_versions_df = matched_df.groupBy(*keys).agg(F.max(version).alias("_newest"))
    is_newer = isnull("_newest") | (version > col("_newest"))
    return (
        get_latest_changes(changes_df)
        .join(max_versions_df, keys, "left")
        .filter(is_newer)
        .drop("_newest")
    )


def drop_cancelled_lines(versions_df: DataFrame) -> DataFrame:
    """Filter out line versions that are marked as deleted."""
    return versions_df.filter(~col("is_deleted"))


def compute_total_deltas(old_df: DataFrame, new_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute the delta of each ``category_totals`` measure when the line versions in ``new_df`` replace ``old_df``.

    Months with no net change are omitted. Amounts are decimals, so deltas accumulate without rounding error.
    """
    new_totals_df, old_totals_df = (
        category_totals(drop_cancelled_lines(df), keys) for df in (new_df, old_df)
    )
    group_cols = [*keys, "month_end"]
    measures = {
        name: data_type
        for name, data_type in new_totals_df.dtypes
        if name not in group_cols
    }
    return (
        new_totals_df.unionByName(
            old_totals_df.withColumns({name: -col(name) for name in measures})
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in measures.items()
            )
        )
        .filter(reduce(or_, (col(name) != 0 for name in measures)))
    )
