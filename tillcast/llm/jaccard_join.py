"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Identical texts are deduplicated to one representative.
2. ``parity_sketch`` XORs each text's shingle hashes into a sketch and splits it into blocks, per size band.
3. ``jaccard_probes`` selects blocks so that, by the pigeonhole principle, similar texts share at least one.
4. ``jaccard_links`` filters these candidates by Hamming distance, verifies their shingle sets and clusters them.

No step produces false negatives. Shingles are compared by 64-bit hashes and texts by 128-bit hashes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, first, struct, when

from tillcast.llm.jaccard_links import CHUNK_SHINGLES, cluster_texts
from tillcast.llm.jaccard_probes import generate_probes
from tillcast.llm.parcels import (
    TARGET_PARTITION_BYTES,
    PartitionedRows,
    hash_partition,
    estimate_row_bytes,
)
from tillcast.llm.rows import (
    AnnotatedDocuments,
    row_id_to_doc_id,
    row_key,
    text_digest,
    join_group_summary,
)
from tillcast.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# A text whose duplicates exceed 1 / MOST_COPIED of all bytes is deduplicated before the shuffle to avoid skew.
# Fewer than MOST_COPIED texts can qualify.
MOST_COPIED = 10_000


class JaccardJoinResult(NamedTuple):
    """The result of ``jaccard_join``."""

    docs: DataFrame
    texts: DataFrame
    """One row per distinct text: ``digest``, ``n_shingles``, and keys of its ``first`` row and cluster ``leader``."""
    links: DataFrame
    """Verified pairs of representatives that span every cluster: ``doc_id``, ``partner_id`` and ``similarity``."""

    def groups(self) -> DataFrame:
        """Return the documents with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in their cluster."""
        annotated = AnnotatedDocuments(self.docs, self.texts)
        component = when(
            annotated["n_shingles"] > 0, row_id_to_doc_id(annotated["leader"]["row_id"])
        ).otherwise(col("doc_id"))
        return annotated.add(
            {"n_shingles": annotated["n_shingles"], "component_id": component}
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping one unchanged row per cluster: the one with the smallest ``doc_id``."""
        representatives = self.texts.filter("first = leader").select(
            "first.*", "n_shingles"
        )
        annotated = AnnotatedDocuments(self.docs, representatives, once=True)
        has_words = col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
        return annotated.keep(annotated["n_shingles"].isNotNull() | ~has_words)


def _deduplicate_texts(docs: DataFrame, parcel_bytes: int) -> PartitionedRows:
    """Return one row per distinct ``text``, with its ``digest`` and the key of its ``first`` row."""
    keyed = docs.select(
        struct(*row_key()).alias("key"), text_digest().alias("digest"), "text"
    )
    first_key = F.min("key").alias("first")
    duplicate_size = ((count("*") - 1) * col("bytes")).alias("surplus")
    by_digest = keyed.withColumn("bytes", estimate_row_bytes()).groupBy(
        "digest", "bytes"
    )
    text_stats = materialize(by_digest.agg(first_key, duplicate_size))
    distinct_bytes, duplicate_bytes = (
        total or 0 for total in text_stats.agg(F.sum("bytes"), F.sum("surplus")).first()
    )
    heavy_hitters = text_stats.filter(
        col("surplus") > (distinct_bytes + duplicate_bytes) / MOST_COPIED
    )
    prefiltered = keyed.join(broadcast(heavy_hitters), "digest", "left").filter(
        "first IS NULL OR first = key"
    )
    partitioned = hash_partition(prefiltered, ["digest"], distinct_bytes, parcel_bytes)
    by_text = partitioned.rows.repartition("parcel").groupBy("parcel", "digest")
    return partitioned._replace(
        rows=by_text.agg(first_key, first("text").alias("text"))
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    parcel_bytes: int = TARGET_PARTITION_BYTES,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> JaccardJoinResult:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` (75 to 100).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle, and long texts are not truncated. Null, empty and blank texts have no shingles and never match. The
    threshold is inclusive. Null IDs sort last. Duplicate rows get the same cluster, and one of them is kept. Other
    columns pass through unless an added column has the same name. Empty input produces empty output.
    ``parcel_bytes`` and ``chunk_shingles`` bound per-task memory and do not affect the clusters.
    """
    if not SIMILARITY_PERCENT <= percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The similarity must be 75 to 100 percent, on shingles of at least one word."
        )
    texts = materialize(
        generate_probes(_deduplicate_texts(docs, parcel_bytes), shingle_words, percent)
    )
    components, edges = cluster_texts(texts, percent, chunk_shingles)

    members = materialize(components.join(texts.select("node", "first"), "node"))
    representatives = members.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("size")
    )
    joined = texts.join(
        join_group_summary(members, representatives, ["component"]).select(
            "node", "leader"
        ),
        "node",
        "left",
    )
    labelled_texts = joined.select(
        "digest", "n_shingles", "first", coalesce("leader", "first").alias("leader")
    )

    doc_ids = members.select(
        "node", row_id_to_doc_id(col("first.row_id")).alias("doc_id")
    )
    pairs = edges.join(doc_ids, "node").join(
        doc_ids.toDF("partner", "partner_id"), "partner"
    )
    similarity = (col("n_shared") / col("n_union")).alias("similarity")
    return JaccardJoinResult(
        docs, labelled_texts, pairs.select("doc_id", "partner_id", similarity)
    )
