"""Test line deduplication and its suffix array against brute-force pairwise suffix comparison."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
)
from tillcast.llm.jobs import deduplicated_lines
from tillcast.llm.line_dedup import (
    MIN_COPIES,
    MIN_RUN_CHARS,
    dedup_lines,
    remove_repeated_lines,
)
from tillcast.llm.suffix_array import (
    find_maximal_duplicate_runs,
    build_suffix_array,
    with_lcp,
)
from tillcast.workspace import materialize


def reference_line_dedup(rows, min_chars):
    """Deduplicate lines in input order and return a multiset of ``(doc_id, text, n_removed)``."""
    seen_suffixes, deduped_rows = {}, []
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    boilerplate = {
        line
        for line, count in line_counts.items()
        if line.strip() and count >= MIN_COPIES
    }
    for doc_id, text in rows:
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines):
            matches = [
                commonprefix([lines[start:], suffix])
                for suffix in seen_suffixes.setdefault(line, [])
            ]
            run = max(matches, key=len, default=[])
            if sum(map(len, run)) >= min_chars or boilerplate.intersection(run):
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes[line].append(lines[start:])
        deduped_rows.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return Counter(deduped_rows)


@pytest.fixture
def symbols():
    rng = random.Random(5)
    random_sequences = [
        [rng.randint(-1, 1) for _ in range(rng.randint(1, 25))] for _ in range(15)
    ]
    return [*random_sequences, [1] * 20, [1] * 20, [0, 1] * 9]


def test_suffix_array_is_sorted_with_correct_lcp(spark, many_partitions, symbols):
    sequences_df = materialize(
        spark.createDataFrame(
            list(enumerate(symbols)), "sequence long, symbols array<long>"
        )
    )
    actual = sorted(
        collect_rows(with_lcp(build_suffix_array(sequences_df), sequences_df)),
        key=lambda row: row["position"],
    )
    expected = sorted(
        sequence[start:] for sequence in symbols for start in range(len(sequence))
    )
    assert [row["position"] for row in actual] == list(range(len(expected)))
    assert [symbols[row["sequence"]][row["offset"] :] for row in actual] == expected
    assert [row["lcp"] for row in actual] == [
        len(commonprefix(pair)) for pair in zip([[], *expected], expected)
    ]


def test_finds_duplicate_runs_when_intervals_span_multiple_blocks(spark, symbols):
    sequences_df = materialize(
        spark.createDataFrame(
            list(enumerate(symbols)), "sequence long, symbols array<long>"
        )
    )
    actual = collect_rows(find_maximal_duplicate_runs(sequences_df, block_suffixes=7))
    seen_suffixes, expected = [], Counter()
    for sequence_id, sequence in enumerate(symbols):
        max_end = 0
        for start in range(len(sequence)):
            length = max(
                (
                    len(commonprefix([sequence[start:], suffix]))
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            if length and start + length > max_end:
                expected[sequence_id, start, length], max_end = 1, start + length
            seen_suffixes.append(sequence[start:])
    assert to_multiset(actual, "sequence", "offset", "length") == expected


def test_removes_duplicate_runs_and_records_their_source(spark, many_partitions):
    rng = random.Random(2)
    lines = ["", "ab", "cd", "a longer line", "żółć 😀"]
    texts = [
        "\n".join(
            rng.choice([*lines, str(rng.random())]) for _ in range(rng.randint(1, 12))
        )
        for _ in range(60)
    ]
    rows = list(enumerate([*texts, *texts[:5] * 10, "ab\n" * 14]))
    actual = collect_rows(dedup_lines(create_documents_df(spark, rows), min_chars=6))
    assert to_multiset(actual, "doc_id", "text", "n_removed") == reference_line_dedup(
        rows, 6
    )
    for row in actual:
        for run in row["removed_runs"]:
            source_pos, duplicate_pos = (run["source_doc_id"], run["source_line"]), (
                row["doc_id"],
                run["first_line"],
            )
            source_lines, duplicate_lines = (
                rows[doc_id][1].split("\n")[start : start + run["n_lines"]]
                for doc_id, start in (source_pos, duplicate_pos)
            )
            assert source_pos < duplicate_pos and source_lines == duplicate_lines


def test_removes_short_boilerplate_but_keeps_blank_lines_and_incidental_duplicates(
    spark,
):
    footer = "All rights reserved."
    footer_rows = [(i, f"top {i}\n\nbody {i}\n{footer}\nend {i}") for i in range(30)]
    other_rows = [
        (30, "a\nYes.\n \nb"),
        (31, "c\nYes.\nd\n \ne\n "),
        *[(32, "f\nNo.")] * 5,
        (33, "g\nNo."),
    ]
    actual = collect_rows(
        dedup_lines(create_documents_df(spark, footer_rows + other_rows))
    )
    stripped_rows = [
        (doc_id, text.replace(f"{footer}\n", "")) for doc_id, text in footer_rows[1:]
    ]
    assert to_multiset(actual, "doc_id", "text") == Counter(
        [footer_rows[0], *stripped_rows, *other_rows]
    )
    removed_runs = [run for row in actual for run in row["removed_runs"]]
    assert (
        removed_runs
        == [{"first_line": 3, "n_lines": 1, "source_doc_id": 0, "source_line": 3}] * 29
    )


def test_edge_case_rows_without_duplicate_runs_are_unchanged(spark):
    actual = collect_rows(
        dedup_lines(create_documents_df(spark, make_edge_case_rows()))
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(make_edge_case_rows())
    assert all(
        row["n_lines"] == (0 if row["text"] is None else row["text"].count("\n") + 1)
        for row in actual
    )
    assert_extra_columns_preserved(actual)


def test_null_ids_sort_last_and_emptied_documents_are_dropped(spark):
    line = "a line that is long enough to count as a run by itself"
    docs = create_documents_df(
        spark, [(None, f"own\n{line}"), (5, line), (6, f"{line}\n"), (7, ""), (8, None)]
    )
    deduped_df = remove_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(collect_rows(deduped_df), "doc_id", "text") == Counter(
        [(None, "own"), (5, line), (7, ""), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    actual = to_multiset(
        collect_rows(deduplicated_lines(spark, sample_dir)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == reference_line_dedup(
        sorted(read_sample_rows(sample_dir)), MIN_RUN_CHARS
    )
