"""Row keys for document tables, and helpers for joining annotations back to the rows.

Ids may be null or duplicated, so the row key combines the id with a hash of the text. Rows that match on both are
*duplicate rows* and share their annotations. Keys sort by id, with null ids last.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tillcast.operators.lookup import attach_group_stats
from tillcast.workspace import materialize

ROW_KEY = ["row_id", "row_hash"]

_NULL_ID_SENTINEL = 2**63 - 1
_DIGEST_BYTES = 16

# Fits roughly 10,000 summary rows, so no shuffled group contains more than 1/10,000 of the rows.
_SKEW_THRESHOLD_BYTES = 1536 * 1024


def row_key() -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("row_id"),
        xxhash64("text", doc_id.isNull()).alias("row_hash"),
    ]


def row_id_to_doc_id(row_id: Column) -> Column:
    """Convert a ``row_id`` back to its nullable ``doc_id``."""
    return nullif(row_id, lit(_NULL_ID_SENTINEL))


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``, treating null as an empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 2 * _DIGEST_BYTES))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_group_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` to a per-group ``summary``, using its ``size`` column to avoid skew from large groups."""
    return attach_group_stats(
        df, materialize(summary), join_keys, "size", _SKEW_THRESHOLD_BYTES
    ).drop("size")


class AnnotatedDocuments:
    """``docs`` left-joined to ``annotations``, which has at most one row per join key (``ROW_KEY`` or ``digest``).

    ``self[name]`` returns an annotation column, null for unmatched rows. Names never collide with those of ``docs``.
    If ``once`` is set, rows are deduplicated on the join key, starting map-side before the shuffle.
    """

    def __init__(self, docs: DataFrame, annotations: DataFrame, once: bool = False):
        self._names = {name: temp_column_name() for name in annotations.columns}
        key_exprs = (
            {"digest": text_digest()}
            if "digest" in annotations.columns
            else dict(zip(ROW_KEY, row_key()))
        )
        join_keys = {self._names[name]: expr for name, expr in key_exprs.items()}
        keyed_docs = docs.withColumns(join_keys)
        if once:
            keyed_docs = keyed_docs.dropDuplicates(list(join_keys))
        self._rows = keyed_docs.join(
            annotations.withColumnsRenamed(self._names), list(join_keys), "left"
        )

    def __getitem__(self, name: str) -> Column:
        return col(self._names[name])

    def add(self, columns: Mapping[str, Column]) -> DataFrame:
        """Return the documents with ``columns`` added, replacing any existing columns of the same name."""
        return self._rows.withColumns(dict(columns)).drop(*self._names.values())

    def keep(self, condition: Column) -> DataFrame:
        """Filter the documents by ``condition``, leaving their columns unchanged."""
        filter_col = temp_column_name()
        return (
            self.add({filter_col: condition}).filter(col(filter_col)).drop(filter_col)
        )
