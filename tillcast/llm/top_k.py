"""Exact nearest-neighbour search by inner product, using tiled matrix products, partial selection and a tree merge."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.words import counts_to_offsets
from tillcast.session import get_parallelism
from tillcast.workspace import materialize

TILE_ROWS = 8192
MERGE_FAN_IN = 32

# Number of scores held in memory per batch.
_SCORE_BATCH_CELLS = 2**20
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_TILE_KEY = ["block", "shard"]
_QUERY_KEY = ["query_id", "query_hash"]
# Cost is the negated score, so an ascending sort puts the best match first and breaks ties by the smaller id.
_TOP_K_SCHEMA = "query_id long, query_hash long, shard long, top array<struct<cost: long, vec_id: long>>"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    doubles = vector.cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < math.inf, floor(x * scale)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using doubles where no sum can exceed 2**53 and Python ints otherwise."""
    n_dims = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :n_dims]
    candidates = candidates[:, :n_dims]
    max_safe = math.isqrt(2**53 // max(1, n_dims))
    clipped_queries = queries.clip(-max_safe, max_safe)
    clipped_candidates = candidates.clip(-max_safe, max_safe)
    scores = (
        clipped_queries.astype(float) @ clipped_candidates.astype(float).T
    ).astype(np.int64)

    def matmul_bigint(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(object) @ right.astype(object).T).clip(-_HIGHEST, _HIGHEST)

    if (rows := (clipped_queries != queries).any(axis=1)).any():
        scores[rows] = matmul_bigint(queries[rows], candidates)
    if (columns := (clipped_candidates != candidates).any(axis=1)).any():
        scores[:, columns] = matmul_bigint(queries, candidates[columns])
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, without a full sort. Ties go to the lowest index."""
    cutoff_idx = max(0, scores.shape[1] - k)
    cutoff = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied
        & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
        & (cutoff != _LOWEST)
    )


def _search_tile(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each query in one block."""
    chunks = []
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        candidates = _to_matrix(shard["vector"])
        batch_size = max(1, _SCORE_BATCH_CELLS // len(ids))
        for batch in (
            queries.slice(start, batch_size)
            for start in range(0, queries.num_rows, batch_size)
        ):
            scores = _inner_products(_to_matrix(batch["vector"]), candidates)
            scores[batch["vec_id"].to_numpy()[:, None] == ids] = _LOWEST
            is_top_k = _top_k_mask(scores, k)
            entries = pa.StructArray.from_arrays(
                [-scores[is_top_k], ids[is_top_k.nonzero()[1]]], ["cost", "vec_id"]
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    counts_to_offsets(is_top_k.sum(axis=1)), entries
                )
            )
    top_k = pa.chunked_array(
        chunks, pa.list_(pa.struct({"cost": pa.int64(), "vec_id": pa.int64()}))
    )
    query_keys = queries.select(["vec_id", "row_hash", "shard"]).slice(0, len(top_k))
    return query_keys.rename_columns([*_QUERY_KEY, "shard"]).append_column("top", top_k)


def _partition_vectors(
    vectors: DataFrame, partition_col: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Assign valid vectors to partitions of about ``tile_rows`` rows.

    Returns the rows, with their partition id in ``partition_col``, and the number of partitions.
    """
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & ~exists("vector", lambda x: x.isNull())
    )
    df = materialize(
        valid_vectors.select(
            col("vec_id").cast("long"),
            col("vector").cast("array<long>"),
            xxhash64(monotonically_increasing_id()).alias("row_hash"),
        )
    )
    n_partitions = max(1, math.ceil(df.count() / tile_rows))
    return (
        df.withColumn(partition_col, pmod("row_hash", lit(n_partitions))),
        n_partitions,
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int = TILE_ROWS,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Queries are partitioned into blocks and candidates into
    shards of about ``tile_rows`` rows. Each block-shard pair is scored by matrix multiplication and emits only the top
    ``k`` entries per query. These partial results are merged ``fan_in`` at a time. Nothing is broadcast, so both
    sides may be large.

    Ties go to the smaller ``vec_id``, and candidates with the query's own id are excluded. Rows with a null id, vector
    or component are dropped. Short and empty vectors are zero-padded, and scores are clamped to the 64-bit range.
    Neither queries nor candidates are deduplicated. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    blocks, n_blocks = _partition_vectors(queries, "block", tile_rows)
    shards, n_shards = _partition_vectors(candidates, "shard", tile_rows)

    def replicate_to_tiles(df: DataFrame, replica_col: str, n_replicas: int):
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        )
        return replicated.repartition(
            4 * get_parallelism(df.sparkSession), *_TILE_KEY
        ).groupBy(*_TILE_KEY)

    tiles = replicate_to_tiles(blocks, "shard", n_shards).cogroup(
        replicate_to_tiles(shards, "block", n_blocks)
    )
    top_k = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k), _TOP_K_SCHEMA
    )
    merged = F.slice(sort_array(flatten(collect_list("top"))), 1, k).alias("top")
    while n_shards > 1:
        top_k = top_k.groupBy(
            *_QUERY_KEY, expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged)
        n_shards = math.ceil(n_shards / fan_in)
    return top_k.select(
        "query_id", posexplode(sort_array("top")).alias("place", "entry")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "entry.vec_id",
        (-col("entry.cost")).alias("score"),
    )
