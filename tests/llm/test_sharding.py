"""Tests for sharding with a Feistel permutation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.comparing import group_rows, collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    to_arrow_table,
    write_parquet_tables,
)
from tillcast.llm.jobs import shuffled_shards
from tillcast.llm.sharding import FeistelPermutation, assign_shards, write_shards

ROWS = [
    *((doc_id, f"text {doc_id % 7}") for doc_id in range(200)),
    *make_edge_case_rows(),
]


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**64))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert sorted(positions) == list(row_numbers)
    assert list(permutation.row_numbers(positions)) == list(row_numbers)


def test_permutation_shuffles_large_domain_without_lookup_table():
    row_numbers = np.arange(5000)
    positions = FeistelPermutation(10**13, 1).positions(row_numbers)
    assert (
        positions.max() < 10**13
        and abs(np.corrcoef(row_numbers, positions)[0, 1]) < 0.05
    )
    assert not (positions == FeistelPermutation(10**13, 2).positions(row_numbers)).any()
    with pytest.raises(ValueError):
        FeistelPermutation(5).positions(np.array([5]))


def test_slots_are_unique_and_independent_of_partitioning(spark, many_partitions):
    actual = collect_rows(assign_shards(create_documents_df(spark, ROWS), 7, seed=3))
    assert to_multiset(actual, "doc_id", "text") == Counter(ROWS)
    assert sorted(row["slot"] * 7 + row["shard"] for row in actual) == list(
        range(len(ROWS))
    )
    assert_extra_columns_preserved(actual, replaced=("position",))
    repartitioned = collect_rows(
        assign_shards(create_documents_df(spark, ROWS[::-1], 5), 7, seed=3)
    )
    assert to_multiset(repartitioned, "doc_id", "text", "shard", "slot") == to_multiset(
        actual, "doc_id", "text", "shard", "slot"
    )


def test_duplicate_rows_are_numbered_without_partition_skew(spark, many_partitions):
    actual = collect_rows(
        assign_shards(create_documents_df(spark, [(None, "")] * 4000), 3).withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(row["position"] for row in actual) == list(range(4000))
    assert max(to_multiset(actual, "task").values()) < 1000


def test_written_shards_read_back_in_slot_order(spark, many_partitions, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ROWS[:200]), 2),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 4).count() == 0


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    actual = collect_rows(
        shuffled_shards(
            spark, write_parquet_tables(tmp_path, documents=to_arrow_table(ROWS))
        )
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in encoded_rows
    )
    assert (
        to_multiset(actual, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    shard_sizes = [len(rows) for rows in group_rows(actual, "shard").values()]
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
