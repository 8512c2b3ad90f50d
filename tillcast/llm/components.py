"""Connected components by iterative graph contraction."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from tillcast.workspace import materialize

LOCAL_UNION_FIND_MAX_EDGES = 100_000


def with_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``. A node missing from ``labels`` is its own component."""
    lookup = labels.select(
        col("node").alias(node_col), col("component").alias("_component")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, coalesce("_component", node_col))
        .drop("_component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            low, high = sorted((find_root(left), find_root(right)))
            parent[high] = low
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )


def connected_components(
    edges: DataFrame, max_local_edges: int = LOCAL_UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every ``left`` and ``right`` endpoint in ``edges``.

    Each component is labelled with one of its nodes. Each iteration maps every node to the lowest-ranked node in its
    neighbourhood and contracts the edges. Iterations alternate between ranking by node ID, which collapses stars in
    one pass, and by hash, which shortens any chain by a constant fraction. Once at most ``max_local_edges`` edges
    remain, union-find resolves them in a single task.
    """
    mappings = []
    for iteration in itertools.count():
        endpoints = edges.select(
            explode(array("left", "right")).alias("node"), "left", "right"
        )
        neighbours = endpoints.select(
            "node", explode(array("left", "right")).alias("other")
        )
        sort_key = xxhash64("other", lit(iteration)) if iteration % 2 else col("other")
        mappings.append(
            materialize(
                neighbours.groupBy("node").agg(
                    min_by("other", sort_key).alias("component")
                )
            )
        )
        relabelled = with_component_labels(
            with_component_labels(edges, mappings[-1], "left", "left"),
            mappings[-1],
            "right",
            "right",
        )
        edges = materialize(
            relabelled.filter("left != right").select("left", "right").distinct()
        )
        if edges.count() <= max_local_edges:
            break
    labels = edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    for mapping in reversed(mappings):
        labels = with_component_labels(mapping, labels, "component", "component")
    return materialize(labels.select("node", "component"))
