"""Distributed suffix array over integer sequences, with its longest common prefix (LCP) array and longest earlier matches.

``sequences`` has a unique ``sequence`` id and a non-empty ``symbols`` array. A suffix is identified by the key
``(sequence, offset)``. One suffix is *earlier* than another if its key is smaller.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    least,
    lit,
    nullif,
    posexplode,
    size,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from tillcast.llm.words import find_run_starts
from tillcast.workspace import materialize

BLOCK_SUFFIXES = 50_000

_END_SENTINEL = -(2**63)
_SUFFIX_KEY = ["sequence", "offset"]
_RANK_PAIR_COLUMNS = ["rank", "following"]
_MATCHES_SCHEMA = (
    "sequence long, offset int, symbol long, position long, lcp long, "
    "length long, source_sequence long, source_offset int, is_open boolean"
)


def _sequence_window():
    return Window.partitionBy("sequence").orderBy("offset")


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``row``, the index within a sorted partition, and ``head``, the first index with the same rank pair."""
    row_offset, last_pair, last_head = 0, None, 0
    for batch in filter(len, batches):
        rank, next_rank = (batch[name].to_numpy() for name in _RANK_PAIR_COLUMNS)
        starts = find_run_starts(rank, next_rank)
        heads = row_offset + starts
        if (rank[0], next_rank[0]) == last_pair:
            heads[0] = last_head
        numbered = batch.append_column(
            "row", pa.array(row_offset + np.arange(len(batch)))
        )
        yield numbered.append_column(
            "head", pa.array(np.repeat(heads, np.diff(starts, append=len(batch))))
        )
        row_offset = row_offset + len(batch)
        last_pair = (rank[-1], next_rank[-1])
        last_head = heads[-1]


def _sort_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Sort rank pairs globally and return the ranked rows and the number of distinct pairs.

    Adds ``position``, the index in sorted order, and ``new_rank``, the first position with the same pair.
    Range partitioning can split runs of equal pairs, which spreads a hot key over many tasks. One summary row per
    partition determines its global row offset and whether its first run began in an earlier partition.
    """
    sort_key = [*_RANK_PAIR_COLUMNS, *_SUFFIX_KEY]
    ordered = (
        pairs.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("part", spark_partition_id())
    )
    numbered = materialize(
        ordered.mapInArrow(
            _number_rows, f"{ordered.schema.toDDL()}, row long, head long"
        )
    )
    pair = struct(*_RANK_PAIR_COLUMNS)
    summaries = numbered.groupBy("part").agg(
        count("*"),
        count_if(col("row") == col("head")),
        F.min(pair),
        F.max(pair),
        F.max("head"),
    )
    offsets = []
    row_offset = 0
    n_pairs = 0
    prev_pair = None
    prev_rank = 0
    for partition_id, n_rows, n_runs, first_pair, last_pair, last_head in sorted(
        summaries.coalesce(1).collect()
    ):
        first_rank = prev_rank if first_pair == prev_pair else row_offset
        offsets.append(
            {"part": partition_id, "shift": row_offset, "first_rank": first_rank}
        )
        n_pairs += n_runs - (first_pair == prev_pair)
        prev_pair = last_pair
        prev_rank = row_offset + last_head if last_head else first_rank
        row_offset += n_rows
    schema = pa.schema(
        {"part": pa.int32(), "shift": pa.int64(), "first_rank": pa.int64()}
    )
    partition_offsets = pairs.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, schema)
    )
    with_offsets = numbered.join(broadcast(partition_offsets), "part")
    new_rank = when(col("head") == 0, col("first_rank")).otherwise(
        col("shift") + col("head")
    )
    return (
        with_offsets.withColumns(
            {"position": col("shift") + col("row"), "new_rank": new_rank}
        ),
        n_pairs,
    )


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling (Manber and Myers, 1993).

    Each iteration sorts by the ranks of two adjacent prefixes, doubling the ranked prefix length, until the number of
    distinct ranks stops changing. Each suffix has its first ``symbol``, a zero-based ``position`` and a ``rank``, the
    first position of an equal suffix. ``parted_at`` is the prefix length that first distinguished its rank from the
    previous rank.
    """
    exploded = sequences.select(
        "sequence", posexplode("symbols").alias("offset", "symbol")
    )
    suffixes = exploded.withColumns({"rank": col("symbol"), "parted_at": lit(2)})
    prefix_len, n_ranks, prev_n_ranks = 1, 0, None
    while n_ranks != prev_n_ranks:
        next_rank = coalesce(
            lead("rank", prefix_len).over(_sequence_window()), lit(_END_SENTINEL)
        ).alias("following")
        prev_n_ranks, prefix_len = n_ranks, 2 * prefix_len
        ranked, n_ranks = _sort_pairs(
            suffixes.select(*_SUFFIX_KEY, "symbol", "parted_at", "rank", next_rank)
        )
        split_len = (
            when(col("new_rank") == col("rank"), col("parted_at"))
            .otherwise(prefix_len)
            .alias("parted_at")
        )
        suffixes = ranked.select(
            *_SUFFIX_KEY, "symbol", "position", col("new_rank").alias("rank"), split_len
        )
    return suffixes


def _symbols_from(offset_col: str) -> Column:
    return F.slice("symbols", col(offset_col) + 1, col("to_compare"))


def with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add ``lcp``, the length of each suffix's longest common prefix with its predecessor in the suffix array.

    A value is reducible when its pair of suffixes is another adjacent, matching pair advanced by one symbol: it equals
    that pair's LCP minus one. Only irreducible values require symbol comparisons, and they sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.select(col("position") + 1, *_SUFFIX_KEY).toDF(
        "position", "other_sequence", "other_offset"
    )
    is_tied = col("position") != col("rank")
    alignment = struct(
        "other_sequence", (col("other_offset") - col("offset")).alias("shift")
    )
    is_reducible = (
        lag(when(is_tied | (col("parted_at") > 2), alignment)).over(_sequence_window())
        == alignment
    )
    compare_len = when(col("continues"), 0).when(
        is_tied, size("symbols") - col("offset")
    )
    suffix_pairs = (
        suffixes.join(predecessors, "position", "left")
        .withColumn("continues", is_reducible)
        .join(sequences.select("sequence", "symbols"), "sequence")
        .withColumn("to_compare", compare_len.otherwise(col("parted_at")))
        .withColumn("own", _symbols_from("offset"))
        .drop("symbols")
        .join(
            sequences.select(col("sequence").alias("other_sequence"), "symbols"),
            "other_sequence",
            "left",
        )
        .withColumn("other", coalesce(_symbols_from("other_offset"), array()))
    )
    mismatch = array_position(
        zip_with("own", "other", lambda left, right: left == right), False
    )
    common_len = coalesce(
        nullif(mismatch, lit(0)) - 1, least(size("own"), size("other"))
    )
    match_ends = suffix_pairs.select(
        *suffixes.columns, (col("offset") + common_len).alias("reach")
    )
    return match_ends.withColumn(
        "lcp", F.max("reach").over(_sequence_window()) - col("offset")
    ).drop("reach")


def _find_nearest_earlier_suffix(
    keys: list[tuple[int, int]], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's nearest preceding index with a smaller key (-1 if none) and the minimum LCP between them."""
    stack, sources, lengths = [], [], []
    for index, (key, min_lcp) in enumerate(zip(keys, lcp)):
        while stack and keys[stack[-1]] > key:
            min_lcp = min(min_lcp, lengths[stack.pop()])
        sources.append(stack[-1] if stack else -1)
        lengths.append(min_lcp if stack else 0)
        stack.append(index)
    return np.array(sources), np.array(lengths)


def _match_within_block(suffixes: pa.Table) -> pa.Table:
    """Find the longest earlier match for each suffix within one block of the suffix array.

    A suffix is flagged ``is_open`` if it may have a longer match outside the block. This applies only to the earliest
    suffix of each LCP interval that touches a block boundary. Each open suffix's ``lcp`` is replaced by its LCP with
    the previous open suffix, so the open suffixes form a reduced suffix array.
    """
    suffixes = suffixes.sort_by("position")
    keys = list(zip(*(suffixes[name].to_pylist() for name in _SUFFIX_KEY)))
    lcp = suffixes["lcp"].to_numpy().copy()
    prev_idx, prev_lcp = _find_nearest_earlier_suffix(keys, lcp.tolist())
    next_rev_idx, next_lcp = (
        values[::-1]
        for values in _find_nearest_earlier_suffix(
            keys[::-1], [0, *lcp[:0:-1].tolist()]
        )
    )
    sources = suffixes.take(
        np.where(next_lcp > prev_lcp, len(keys) - 1 - next_rev_idx, prev_idx.clip(0))
    )
    length = np.maximum(prev_lcp, next_lcp)
    lcp_to_start = np.minimum.accumulate(lcp[:-1])
    lcp_to_end = np.minimum.accumulate(lcp[:0:-1])[::-1]
    is_open = np.append(np.maximum(lcp_to_start, lcp_to_end) > length[:-1], True)
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    return pa.table(
        {
            **{name: suffixes[name] for name in (*_SUFFIX_KEY, "symbol", "position")},
            "lcp": lcp,
            "length": length,
            "source_sequence": sources["sequence"],
            "source_offset": sources["offset"],
            "is_open": is_open,
        }
    )


def find_maximal_duplicate_runs(
    sequences: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Find every maximal run of symbols that has an earlier occurrence. ``sequences`` must be materialized.

    Each run has ``sequence``, ``offset`` and ``length``; ``source_sequence`` and ``source_offset`` locate one earlier
    occurrence. Its length is the depth of the deepest LCP interval that its suffix shares with an earlier suffix.
    The array is searched in blocks, so no interval has to fit in a single task. The few suffixes that remain open
    are then grouped by first symbol and matched across blocks.
    """
    block = expr(f"position div {block_suffixes}")
    suffixes = with_lcp(build_suffix_array(sequences), sequences).withColumn(
        "block", block
    )
    in_block = materialize(
        suffixes.groupBy("block").applyInArrow(_match_within_block, _MATCHES_SCHEMA)
    )
    cross_block = (
        in_block.filter("is_open")
        .groupBy("symbol")
        .applyInArrow(_match_within_block, _MATCHES_SCHEMA)
    )
    longest = F.max(struct("length", "source_sequence", "source_offset")).alias("best")
    runs = (
        in_block.unionByName(cross_block)
        .filter("length > 0")
        .groupBy(*_SUFFIX_KEY)
        .agg(longest)
        .select(*_SUFFIX_KEY, "best.*")
    )
    end = col("offset") + col("length")
    return (
        runs.withColumn("is_new", end > lag(end, 1, 0).over(_sequence_window()))
        .filter("is_new")
        .drop("is_new")
    )
