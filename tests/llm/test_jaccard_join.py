"""Test the parity-sketch Jaccard join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard_join import jaccard_join
from tillcast.llm.jobs import near_duplicate_groups
from tillcast.llm.parity_sketch import (
    build_folded_sketches,
    hamming_distances,
    build_shingle_sets,
)


def reference_shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {
            b" ".join(tokens[start : start + 5])
            for start in range(max(1, len(tokens) - 4))
        }
        if tokens
        else set()
    )


def reference_clusters(rows, threshold_pct=75):
    shingle_sets = [reference_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left_set), (j, right_set) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if (
            left_set
            and labels[i] != labels[j]
            and 100 * min_size >= threshold_pct * max_size
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= threshold_pct * (
                len(left_set) + len(right_set) - intersection_size
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label = {}
    for label, doc_id in sorted(
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def make_near_duplicate_rows():
    """Build variants on both sides of the threshold, a chain, shared boilerplate, short texts and a large cluster."""
    rng, texts = random.Random(7), []
    for length in (6, 12, 20, 33, 36, 64, 68, 130, 260, 520, 1030):
        base = random_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(
                replace_random_words(rng, base, rng.randint(1, 1 + length // 25))
                for _ in range(6)
            ),
        ]
        texts += [
            f"{base} {random_text(rng, (length - 4) // 3 + extra)}" for extra in (0, 1)
        ]
    chain_words = words(rng, 400)
    boilerplate = random_text(rng, 80)
    large_cluster_base = random_text(rng, 100)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 10)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)
    ]
    texts += [
        replace_random_words(rng, large_cluster_base, rng.randint(0, 4))
        for _ in range(120)
    ]
    texts += [random_text(rng, rng.randint(1, 9), 2) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [text for _, text in make_near_duplicate_rows()[:60]]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    sketches = build_folded_sketches(
        [shingle_sets.members(index) for index in range(len(texts))]
    )
    for text, sketch in zip(texts, sketches):
        symmetric_diff_sizes = [
            len(reference_shingles(text) ^ reference_shingles(other)) for other in texts
        ]
        assert (hamming_distances(sketches, sketch) <= symmetric_diff_sizes).all()


def test_clusters_match_reference_with_small_batches_and_tiles(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("tillcast.llm.jaccard_join.MOST_COPIED", 100)
    rows = make_near_duplicate_rows()
    join_result = jaccard_join(
        create_documents_df(spark, rows), parcel_bytes=20_000, chunk_shingles=10_000
    )
    assert to_multiset(
        collect_rows(join_result.groups()), "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(rows)
    edges = collect_rows(join_result.links)
    assert edges
    for edge in edges:
        left_set, right_set = (
            reference_shingles(rows[edge[id_col]][1])
            for id_col in ("doc_id", "partner_id")
        )
        assert (
            0.75
            <= edge["similarity"]
            == len(left_set & right_set) / len(left_set | right_set)
        )


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "k l m n o p"),
        (4, "k l m n o p q"),
    ]
    docs = create_documents_df(spark, rows)
    join_result = jaccard_join(docs)
    actual = collect_rows(join_result.groups())
    assert to_multiset(
        actual, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(rows)
    assert_extra_columns_preserved(actual)
    assert join_result.survivors().columns == docs.columns
    assert to_multiset(
        collect_rows(join_result.survivors()), "doc_id", "text"
    ) == Counter(set(rows) - {rows[-3], (9007, "ONE")})


def test_empty_input_returns_empty_results(spark):
    join_result = jaccard_join(create_documents_df(spark, []))
    assert (
        join_result.groups().collect()
        == join_result.survivors().collect()
        == join_result.links.collect()
        == []
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(150)),
        *((2000, node) for node in range(1000, 1200)),
        (500, 501),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long"), 20
        ).collect()
    )
    assert (
        all(labels[left] == labels[right] for left, right in edges)
        and len(set(labels.values())) == 3
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    actual = collect_rows(near_duplicate_groups(spark, sample_dir))
    assert to_multiset(
        actual, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(read_sample_rows(sample_dir))


def test_rejects_threshold_too_low_for_size_bands(spark):
    with pytest.raises(ValueError):
        jaccard_join(create_documents_df(spark, []), percent=40)
