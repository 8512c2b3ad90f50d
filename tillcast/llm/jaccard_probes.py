"""Prefix filtering for the Jaccard join: select the sketch blocks that serve as each text's join keys.

Similar texts differ in at most d blocks. By the pigeonhole principle, if all texts sort their blocks in the same order,
the first block that two similar texts share is among the first d + 1 of both. Blocks are sorted by ascending exact
corpus frequency, so boilerplate comes last and a text with more than d unique blocks gets no join keys.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.parcels import PartitionedRows
from tillcast.llm.parity_sketch import (
    SketchBlocks,
    ShingleSets,
    build_shingle_sets,
    build_sketch_blocks,
)
from tillcast.llm.words import counts_to_offsets, find_run_starts

_PARTITIONS_PER_BUCKET = 4
_PARCEL_SHIFT = 22
_ODDNESS_SHIFT = 54
_ODDNESS_STEPS = 255

# Block counts are packed for the shuffle: one row per partition and bucket, with low key bits and counts as uint32 arrays.
_BLOCK_COUNTS_DDL = "parcel long, bucket long, keys binary, counts binary"
_BLOCK_COUNTS_SCHEMA = pa.schema(
    {
        "parcel": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_PROBES_DDL = "node long, n_shingles long, shingles binary, probes array<long>"


def _sketch_partition(
    partition: pa.Table, shingle_words: int, percent: int, n_buckets: int
) -> tuple[ShingleSets, SketchBlocks]:
    """Build a partition's shingle sets and sketch blocks. The high 32 bits of each block key are its bucket id."""
    shingle_sets = build_shingle_sets(partition["text"], shingle_words)
    blocks = build_sketch_blocks(shingle_sets, percent)
    return shingle_sets, blocks._replace(
        keys=(blocks.keys % (n_buckets << 32)).astype(np.int64)
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int32)),
        pa.py_buffer(values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), "<u4"), np.array(
        [len(part) // 4 for part in parts], np.int64
    )


def _count_blocks(partition_id: int, blocks: SketchBlocks) -> pa.Table:
    keys, counts = np.unique(blocks.keys, return_counts=True)
    starts = find_run_starts(keys >> 32)
    offsets = np.append(starts, len(keys))
    columns = [
        np.full(len(starts), partition_id),
        keys[starts] >> 32,
        _pack_binary(keys, offsets),
        _pack_binary(counts, offsets),
    ]
    return pa.table(columns, schema=_BLOCK_COUNTS_SCHEMA)


def _aggregate_block_counts(tallies: pa.Table) -> pa.Table:
    """Replace one bucket's per-partition counts with corpus totals, keeping only blocks that occur more than once."""
    (keys, lengths), (counts, _) = _unpack_binary(tallies["keys"]), _unpack_binary(
        tallies["counts"]
    )
    _, group_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(group_ids, counts).clip(max=2**32 - 1)[group_ids]
    shared = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared, counts_to_offsets(lengths))
    columns = [
        tallies["parcel"],
        tallies["bucket"],
        _pack_binary(keys[shared], offsets),
        _pack_binary(totals[shared], offsets),
    ]
    return pa.table(columns, schema=_BLOCK_COUNTS_SCHEMA).filter(np.diff(offsets) > 0)


def _lookup_corpus_counts(keys: np.ndarray, corpus_counts: pa.Table) -> np.ndarray:
    if not corpus_counts.num_rows:
        return np.ones(len(keys), np.uint32)
    corpus_counts = corpus_counts.sort_by("bucket")
    (low_bits, lengths), (totals, _) = _unpack_binary(
        corpus_counts["keys"]
    ), _unpack_binary(corpus_counts["counts"])
    shared_keys = (
        np.repeat(corpus_counts["bucket"].to_numpy(), lengths) << 32 | low_bits
    )
    indices = np.searchsorted(shared_keys, keys).clip(max=len(shared_keys) - 1)
    return np.where(shared_keys[indices] == keys, totals[indices], 1)


def _choose_probes(
    texts: pa.Table,
    shingle_sets: ShingleSets,
    blocks: SketchBlocks,
    corpus_counts: pa.Table,
) -> pa.Table:
    counts = _lookup_corpus_counts(blocks.keys, corpus_counts)
    n_unique = np.diff(counts_to_offsets(counts == 1)[blocks.offsets])
    probes: list[list[int]] = [[] for _ in range(len(texts))]
    rarity = np.zeros(len(texts), np.int64)
    for sketch_idx in np.flatnonzero(n_unique <= blocks.tolerance):
        span = slice(*blocks.offsets[sketch_idx : sketch_idx + 2])
        text_idx = blocks.owner[sketch_idx]
        sorted_keys = blocks.keys[span][np.lexsort((blocks.keys[span], counts[span]))]
        probes[text_idx] += sorted_keys[
            n_unique[sketch_idx] : blocks.tolerance[sketch_idx] + 1
        ].tolist()
        if len(sorted_keys) <= blocks.tolerance[sketch_idx]:
            # Two sketches this sparse may match only on empty blocks, so add a per-band sentinel key to join on.
            probes[text_idx].append(-int(blocks.band[sketch_idx]))
        rarity[text_idx] = _ODDNESS_STEPS * np.mean(1 / counts[span])
    shingles = [
        shingle_sets.members(index).tobytes() if keys else None
        for index, keys in enumerate(probes)
    ]
    return pa.table(
        {
            **{
                name: texts[name]
                for name in texts.drop(["parcel", "text"]).column_names
            },
            "node": rarity << _ODDNESS_SHIFT
            | texts["parcel"].to_numpy() << _PARCEL_SHIFT
            | np.arange(len(texts)),
            "n_shingles": shingle_sets.sizes(),
            "shingles": pa.array(shingles, pa.binary()),
            "probes": pa.array(probes, pa.list_(pa.int64())),
        }
    )


def generate_probes(
    partitions: PartitionedRows, shingle_words: int, percent: int
) -> DataFrame:
    """Replace ``text`` with ``node``, ``n_shingles``, ``shingles`` and ``probes``. ``digest`` must be unique.

    Texts that are at least ``percent`` similar always share a probe. ``shingles`` holds the sorted 64-bit hashes, or
    null for a text without probes. Node ids are unique, and lowest for the texts whose blocks are most common.
    """
    n_buckets = math.ceil(partitions.number / _PARTITIONS_PER_BUCKET)

    def count_partition_blocks(partition: pa.Table) -> pa.Table:
        _, blocks = _sketch_partition(partition, shingle_words, percent, n_buckets)
        return _count_blocks(partition["parcel"][0].as_py(), blocks)

    def choose_partition_probes(
        partition: pa.Table, corpus_counts: pa.Table
    ) -> pa.Table:
        sorted_texts = partition.sort_by("digest")
        return _choose_probes(
            sorted_texts,
            *_sketch_partition(sorted_texts, shingle_words, percent, n_buckets),
            corpus_counts,
        )

    corpus_counts = (
        partitions.visit(count_partition_blocks, _BLOCK_COUNTS_DDL)
        .groupBy("bucket")
        .applyInArrow(_aggregate_block_counts, _BLOCK_COUNTS_DDL)
    )
    passthrough_ddl = partitions.rows.drop("parcel", "text").schema.toDDL()
    return partitions.deliver(
        corpus_counts, choose_partition_probes, f"{passthrough_ddl}, {_PROBES_DDL}"
    )
