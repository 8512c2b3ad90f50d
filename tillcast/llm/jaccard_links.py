"""Verification step of the Jaccard join: builds exact connected components from texts that share a probe.

A text's *hub* is the smallest node it shares a probe with. Texts are grouped by hub, so a pair that shares hundreds of
probes is still compared only a few times. Each group is processed in tiles of bounded size, and pairs that are already
connected are skipped. A group of n near-duplicates therefore costs about n comparisons rather than n squared.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.components import connected_components, with_component_labels
from tillcast.llm.parity_sketch import (
    max_symmetric_difference,
    build_folded_sketches,
    hamming_distances,
)
from tillcast.llm.rows import join_group_summary
from tillcast.operators.lookup import broadcast_if_small
from tillcast.workspace import materialize

CHUNK_SHINGLES = 500_000

# Fixed overhead added to each text's size, to limit the number of short texts per chunk.
_TEXT_WEIGHT = 500
_EDGES_SCHEMA = "hub long, chunks long, node long, partner long, n_shared long, n_union long, left long, right long"


def _find_edges_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return enough verified edges to connect all similar texts in a tile.

    Each edge connects ``node`` and ``partner``, and records that component ``left`` ends up merged into ``right``.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    shingle_sets = [
        np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    sketches = build_folded_sketches(shingle_sets)
    edges = []
    for src in range(len(shingle_sets) - 1):
        candidates = src + 1 + np.flatnonzero(labels[src + 1 :] != labels[src])
        distances = hamming_distances(sketches[candidates], sketches[src])
        within_bound = distances <= max_symmetric_difference(
            sizes[src], sizes[candidates], percent
        )
        for dst in candidates[within_bound][
            distances[within_bound].argsort(kind="stable")
        ]:
            if labels[dst] == labels[src]:
                continue
            n_shared = len(
                np.intersect1d(shingle_sets[src], shingle_sets[dst], assume_unique=True)
            )
            n_union = sizes[src] + sizes[dst] - n_shared
            if 100 * n_shared >= percent * n_union:
                low, high = sorted((labels[src], labels[dst]))
                labels[labels == high] = low
                edges.append((src, dst, n_shared, n_union, high))
    src, dst, n_shared, n_union, old_labels = np.array(edges, np.int64).reshape(-1, 5).T
    columns = [
        tile["hub"].take(src),
        tile["chunks"].take(src),
        nodes[src],
        nodes[dst],
        n_shared,
        n_union,
    ]
    return pa.table(
        [*columns, old_labels, labels[src]],
        [field.split()[0] for field in _EDGES_SCHEMA.split(", ")],
    )


def _find_edges_by_tile(
    assignments: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    assignments = materialize(
        assignments.select("hub", "chunks", "tile", "node", "component")
    )
    tiled_texts = texts.select("node", "shingles").join(
        broadcast_if_small(assignments), "node"
    )
    return materialize(
        tiled_texts.groupBy("hub", "tile").applyInArrow(
            lambda tile: _find_edges_in_tile(tile, percent), _EDGES_SCHEMA
        )
    )


def _chunk_id(n_chunks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_chunks)


def _assign_hubs(texts: DataFrame) -> DataFrame:
    """Assign a ``hub`` to every ``node`` that shares a probe."""
    probes = texts.select("node", explode("probes").alias("probe"))
    hubs = (
        probes.groupBy("probe")
        .agg(F.min("node").alias("hub"), count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        join_group_summary(probes, hubs, ["probe"])
        .groupBy("node")
        .agg(F.min("hub").alias("hub"))
    )


def _find_initial_edges(
    node_hubs: DataFrame, texts: DataFrame, percent: int, chunk_shingles: int
) -> DataFrame:
    """Find most edges at linear cost by comparing only texts with the same hub, one chunk at a time.

    In a multi-chunk group, one text per merged component advances to the next level, so each level is at most half
    the size of the previous one.
    """
    pending = node_hubs.filter("node != hub").select(
        "hub", explode(array("hub", "node")).alias("node")
    )
    edges_by_level = []
    while not edges_by_level or not pending.isEmpty():
        members = materialize(
            pending.distinct().join(texts.select("node", "weight"), "node")
        )
        hub_sizes = members.groupBy("hub").agg(F.sum("weight").alias("size"))
        assignments = join_group_summary(
            members,
            hub_sizes.withColumn("chunks", ceil(col("size") / chunk_shingles)),
            ["hub"],
        )
        assignments = assignments.withColumns(
            {"tile": _chunk_id("chunks"), "component": col("node")}
        )
        edges_by_level.append(_find_edges_by_tile(assignments, texts, percent))
        pending = (
            edges_by_level[-1]
            .filter("chunks > 1")
            .select("hub", col("right").alias("node"))
        )
    return reduce(DataFrame.unionByName, edges_by_level)


def _find_remaining_edges(
    probes: DataFrame, texts: DataFrame, percent: int, chunk_shingles: int
) -> DataFrame:
    """Find the remaining edges by placing every pair that shares a probe but not a ``component`` in a common tile.

    A probe's texts are assigned to the smallest hub among them, so the probes of related texts map to the same group.
    Texts outside a group's largest component by weight fill its first chunks, and only those chunks are paired with
    all the others.
    """
    is_split = (F.min("component") != F.max("component")).alias("is_split")
    hubs = probes.groupBy("probe").agg(
        F.min("hub").alias("hub"), count("*").alias("size"), is_split
    )
    split_probes = join_group_summary(
        probes.drop("hub"), hubs.filter("is_split"), ["probe"]
    )
    members = materialize(
        split_probes.select("hub", "node", "component", "weight").distinct()
    )
    n_outer_chunks = ceil((F.sum("weight") - F.max("weight")) / chunk_shingles)
    hub_stats = (
        members.groupBy("hub", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("heaviest"),
            F.sum("weight").alias("size"),
            n_outer_chunks.alias("outer_chunks"),
            (n_outer_chunks + ceil(F.max("weight") / chunk_shingles)).alias("chunks"),
        )
    )
    is_outer = col("component") != col("heaviest")
    inner_start = col("outer_chunks")
    chunk_id = when(is_outer, _chunk_id(inner_start)).otherwise(
        inner_start + _chunk_id(col("chunks") - inner_start)
    )
    other_chunk_ids = sequence(
        lit(0), when(is_outer, col("chunks")).otherwise(inner_start) - 1
    )
    chunk_pairs = (
        join_group_summary(members, hub_stats, ["hub"])
        .withColumn("own", chunk_id)
        .withColumn("other", explode(other_chunk_ids))
    )
    tile_id = least("own", "other") * col("chunks") + greatest("own", "other")
    return _find_edges_by_tile(
        chunk_pairs.filter("own != other").withColumn("tile", tile_id), texts, percent
    )


def cluster_texts(
    texts: DataFrame, percent: int, chunk_shingles: int = CHUNK_SHINGLES
) -> tuple[DataFrame, DataFrame]:
    """Return the ``component`` of every ``node`` that shares a probe, and the edges that span the components.

    ``texts`` is the materialized output of ``generate_probes``. Each edge has ``node``, ``partner``, and the
    intersection and union sizes ``n_shared`` and ``n_union``.
    """
    candidates = texts.filter(size("probes") > 0).withColumn(
        "weight", col("n_shingles") + _TEXT_WEIGHT
    )
    node_hubs = _assign_hubs(candidates)
    initial_edges = _find_initial_edges(node_hubs, candidates, percent, chunk_shingles)
    initial_labels = materialize(
        with_component_labels(
            node_hubs, connected_components(initial_edges), "node", "component"
        )
    )
    probes = candidates.join(initial_labels, "node").select(
        *initial_labels.columns, "weight", explode("probes").alias("probe")
    )
    remaining_edges = _find_remaining_edges(probes, candidates, percent, chunk_shingles)
    edges = (
        initial_edges.unionByName(remaining_edges)
        .select("node", "partner", "n_shared", "n_union")
        .distinct()
    )
    return (
        with_component_labels(
            initial_labels.drop("hub"),
            connected_components(remaining_edges),
            "component",
            "component",
        ),
        edges,
    )
