"""Deterministically shuffle rows into evenly sized shards using a Feistel permutation of the row numbers."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    pandas_udf,
    struct,
)

from tillcast.llm.rows import ROW_KEY, AnnotatedDocuments, row_key, temp_column_name
from tillcast.llm.words import mix64
from tillcast.operators.lookup import broadcast_if_small
from tillcast.operators.ordering import with_global_row_number
from tillcast.workspace import materialize

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of 0 to ``size - 1`` that needs no lookup table (Black and Rogaway, 2002).

    The network's domain is ``size`` rounded up to a power of four. Out-of-range values are permuted again until they
    are in range (cycle walking), which takes at most four passes on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. This is the inverse of ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _walk(self, inputs: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"The permutation takes numbers from 0 to {self.size - 1}."
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            left = values[pending_idx] >> half_bits
            right = values[pending_idx] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending_idx] = right << half_bits | left
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)


def _with_row_numbers(docs: DataFrame, key_ranges: DataFrame) -> DataFrame:
    """Add ``row_number``, given each key's ``first`` row number and count of ``rows``.

    Duplicate rows need a tiebreaker. They are numbered across range partitions, so heavy duplication causes no skew.
    """
    annotated = AnnotatedDocuments(docs, key_ranges.where("rows = 1"))
    unique_docs = annotated.add({"row_number": annotated["first"]}).where(
        "row_number IS NOT NULL"
    )
    if (duplicate_ranges := key_ranges.where("rows > 1")).isEmpty():
        return unique_docs
    annotated = AnnotatedDocuments(docs, broadcast_if_small(duplicate_ranges))
    range_col = temp_column_name()
    docs_with_range = annotated.add(
        {
            range_col: struct(
                annotated["first"].alias("first"), annotated["rows"].alias("rows")
            )
        }
    )
    duplicates = docs_with_range.select(
        f"{range_col}.*", struct("*").alias("row")
    ).where("rows > 1")
    numbered = with_global_row_number(
        duplicates.withColumn("tie", monotonically_increasing_id()),
        ["first", "tie"],
        "place",
    )
    row = (
        col("row")
        .withField("row_number", col("first") + col("place") % col("rows"))
        .dropFields(range_col)
    )
    return unique_docs.unionByName(numbered.select(row.alias("row")).select("row.*"))


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``position``, ``shard`` and ``slot`` to every document.

    Rows are numbered from 0 by ``doc_id``, and the permutation maps each number to a position. The shard is the
    position modulo ``n_shards`` and the slot is the quotient, so shard sizes differ by at most one row and slots are
    contiguous. The result depends on the rows and the seed, not on input order or partitioning. Only keys are sorted.

    Every row gets its own slot, even if its text is null, empty, very long or duplicated. Null ids are numbered last,
    ties on id are broken by a hash of the text, and duplicate rows are numbered consecutively. Empty input produces
    empty output. Other columns are preserved unless an added column has the same name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = materialize(docs.select(*row_key()))
    permutation = FeistelPermutation(keys.count(), seed)

    @pandas_udf("long")
    def permute(row_numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.positions(row_numbers.to_numpy()))

    by_key = with_global_row_number(keys, ROW_KEY, "number").groupBy(*ROW_KEY)
    key_ranges = materialize(
        by_key.agg((F.min("number") - 1).alias("first"), count("*").alias("rows"))
    )
    return (
        _with_row_numbers(docs, key_ranges)
        .withColumn("position", permute("row_number"))
        .withColumns(
            {
                "shard": (col("position") % n_shards).cast("int"),
                "slot": expr(f"position div {n_shards}"),
            }
        )
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks may write to one shard. Reading its files in filename order yields its rows in slot order.
    """
    sort_cols = ["shard", "slot"]
    sharded_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)
