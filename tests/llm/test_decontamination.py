"""Test spaced-seed decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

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
from tillcast.llm.decontamination import (
    DEFAULT_RULE,
    OverlapRule,
    find_contamination,
    remove_contaminated,
)
from tillcast.llm.jobs import benchmark_contamination


def split(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(rows, items, rule):
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for item_id, text in items:
        for item_pos, word in enumerate(split(text)):
            inverted_index[word].append((item_id, item_pos))
    min_matches = rule.window - rule.substitutions
    for doc_id, text in rows:
        diagonals, hits_by_item = defaultdict(list), defaultdict(set)
        for doc_pos, word in enumerate(split(text)):
            for item_id, item_pos in inverted_index.get(word, ()):
                diagonals[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), match_positions in diagonals.items():
            for start in range(len(match_positions) - min_matches + 1):
                if (
                    match_positions[start + min_matches - 1] - match_positions[start]
                    < rule.window
                ):
                    hits_by_item[item_id].update(
                        match_positions[start : start + min_matches]
                    )
        overlaps.update(
            (doc_id, item_id, min(hits), max(hits) + 1, len(hits))
            for item_id, hits in hits_by_item.items()
        )
    return overlaps


def extract_overlaps(rows):
    assert all(row["contaminated"] == bool(row["overlaps"]) for row in rows)
    return Counter(
        (row["doc_id"], *overlap.values())
        for row in rows
        for overlap in row["overlaps"]
    )


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_detects_overlap_with_any_three_substitutions_but_not_four(spark):
    item_words = words(random.Random(1), 14)
    substitutions = [*combinations(range(14), 3), *combinations(range(14), 4)]
    rows = list(
        enumerate(
            " ".join(
                "x" if i in positions else word for i, word in enumerate(item_words)
            )
            for positions in substitutions
        )
    )
    actual = collect_rows(
        find_contamination(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, [(1, " ".join(item_words))]),
        )
    )
    assert to_multiset(actual, "doc_id", "contaminated") == Counter(
        (i, len(positions) == 3) for i, positions in enumerate(substitutions)
    )


@pytest.mark.parametrize(
    "rule",
    [DEFAULT_RULE, OverlapRule(11, 2, ("11101",)), OverlapRule(8, 0, ("1" * 8,))],
)
def test_overlaps_match_reference(spark, many_partitions, rule):
    rng = random.Random(4)
    items = list(
        enumerate(
            [
                *(random_text(rng, rng.randint(6, 50), 40) for _ in range(12)),
                None,
                "",
                "la " * 30,
            ]
        )
    )
    items += [
        items[0],
        (None, make_edge_case_rows()[11][1]),
        (23, make_edge_case_rows()[10][1][-300:]),
    ]
    injected_texts = [
        replace_random_words(rng, text, rng.randint(0, 12))
        for _, text in items[:12] * 8
    ]
    texts = [
        f"{random_text(rng, rng.randint(0, 20), 40)} {text} {random_text(rng, rng.randint(0, 20), 40)}"
        for text in injected_texts
    ]
    texts += [
        items[1][1].upper().replace(" ", ",\n"),
        f"{items[2][1]} and {items[3][1]}",
        "la " * 100,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_rows(
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items), rule
        )
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(rows)
    assert extract_overlaps(actual) == reference_overlaps(rows, set(items), rule)
    assert_extra_columns_preserved(actual)


def test_duplicate_benchmark_text_is_attributed_to_lowest_item_id(spark):
    text = random_text(random.Random(2), 20)
    docs = create_documents_df(spark, [(1, text), (2, "clean"), (3, None)])
    benchmark_df = create_benchmark_df(spark, [(8, text), (5, text)])
    assert extract_overlaps(
        collect_rows(find_contamination(docs, benchmark_df))
    ) == Counter([(1, 5, 0, 20, 20)])
    clean_df = remove_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and to_multiset(
        collect_rows(clean_df), "doc_id"
    ) == Counter([(2,), (3,)])


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a " * 20)])
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            create_documents_df(spark, [(1, "a " * 20)]), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


@pytest.mark.parametrize("masks", [("111111",), DEFAULT_RULE.masks[1:], ("0110",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        OverlapRule(masks=masks)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    items = read_sample_rows(sample_dir, "benchmark", ("item_id", "text"))
    expected = reference_overlaps(read_sample_rows(sample_dir), items, DEFAULT_RULE)
    assert (
        expected
        and extract_overlaps(collect_rows(benchmark_contamination(spark, sample_dir)))
        == expected
    )
