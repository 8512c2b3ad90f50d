"""Tests for exact top-k search against a brute-force reference that sorts all dot products."""

import math
import random
from collections import Counter
from operator import mul

import pyarrow as pa
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    to_multiset,
    read_sample_rows,
    to_arrow_table,
    with_extra_columns,
    write_parquet_tables,
)
from tillcast.llm.jobs import exact_neighbours
from tillcast.llm.top_k import top_k_search

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def reference_top_k(queries, candidates, k):
    neighbours = Counter()
    for query_id, query in queries:
        costs = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        neighbours.update(
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        )
    return neighbours


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        with_extra_columns(to_arrow_table(rows, VECTORS_SCHEMA))
    )


@pytest.mark.parametrize(("k", "tile_rows"), [(5, 16), (500, 64)])
def test_multilevel_merge_handles_ties_and_edge_case_vectors(
    spark, many_partitions, k, tile_rows
):
    rng = random.Random(k)
    valid_rows = [
        (vec_id, [rng.randint(-1, 1) for _ in range(4)]) for vec_id in range(120)
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[7],
        (3, [1, 1, 1, 1]),
        (200, []),
        (201, [2]),
        (204, [2**30, 1, -(2**29), 0, 7]),
    ]
    rows = [*valid_rows, (None, [9, 9, 9, 9]), (300, None), (303, [9, None, 9, 9])]
    queries = [row for row in rows if not row[0] or row[0] % 3 == 0]
    result_df = top_k_search(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        k,
        tile_rows,
        fan_in=2,
    )
    assert to_multiset(collect_rows(result_df), *RESULT_COLUMNS) == reference_top_k(
        [row for row in queries if row in valid_rows], valid_rows, k
    )


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_only_self_match_returns_no_rows(spark, queries, candidates):
    assert (
        top_k_search(
            create_vectors_df(spark, queries), create_vectors_df(spark, candidates), 3
        ).count()
        == 0
    )


def test_job_quantizes_embeddings_and_drops_non_finite_vectors(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir, "embeddings", ("vec_id", "embedding"))
    invalid_rows = [
        (10**6, [math.nan] * 4),
        (10**6 + 1, [math.inf, 1.0]),
        (10**6 + 2, [None, 1.0]),
        (10**6 + 20, None),
    ]
    result_df = exact_neighbours(
        spark,
        write_parquet_tables(
            tmp_path, embeddings=to_arrow_table(rows + invalid_rows, EMBEDDINGS_SCHEMA)
        ),
    )
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert result_df.dtypes == list(
        zip(RESULT_COLUMNS, ("bigint", "int", "bigint", "bigint"))
    )
    assert to_multiset(collect_rows(result_df), *RESULT_COLUMNS) == reference_top_k(
        [row for row in quantized if row[0] % 20 == 0], quantized, 20
    )
