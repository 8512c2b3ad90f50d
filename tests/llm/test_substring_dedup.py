"""Tests for substring deduplication against a brute-force reference that counts every window."""

import hashlib
import random
from collections import Counter

import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    to_arrow_table,
    write_parquet_tables,
)
from tillcast.llm.jobs import deduplicated_passages
from tillcast.llm.substring_dedup import remove_repeated_substrings


def reference_substring_dedup(rows, window):
    doc_tokens = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        [
            b" ".join(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        for tokens in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed_indices), b" ".join(
            token for i, token in enumerate(tokens) if i not in removed_indices
        )


def make_repeated_substring_rows():
    """Build rows with near-duplicates, a shared passage, periodic texts and small-vocabulary texts."""
    rng = random.Random(3)
    base_text = random_text(rng, 200)
    passage = random_text(rng, 50)
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 25)) for _ in range(30)
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 9))}\n{passage[rng.randrange(300) :]}\t {random_text(rng, 4)}"
        for _ in range(40)
    ]
    texts += [random_text(rng, rng.randint(0, 90), 2) for _ in range(30)]
    texts += [
        "a " * 35,
        "b " * 36,
        "c d " * 40,
        " ".join([random_text(rng, 34)] * 2),
        " x ".join([random_text(rng, 35)] * 2),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(("window", "anchor"), [(35, 12), (10, 3), (1, 1)])
def test_removes_exactly_the_repeated_windows(spark, many_partitions, window, anchor):
    rows = make_repeated_substring_rows()
    actual = collect_rows(
        remove_repeated_substrings(
            create_documents_df(spark, rows), window, anchor, parcel_bytes=30_000
        )
    )
    for row in actual:
        assert (
            sum(span["end"] - span["start"] for span in row["removed"])
            == row["n_removed"]
        )
        row["kept"] = b" ".join((row["text"] or "").encode().split())
    assert to_multiset(actual, "doc_id", "n_words", "n_removed", "kept") == Counter(
        reference_substring_dedup(rows, window)
    )
    assert all(
        (row["doc_id"], row["text"]) in rows for row in actual if not row["n_removed"]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    rows = [*read_sample_rows(sample_dir), *make_edge_case_rows()]
    actual = collect_rows(
        deduplicated_passages(
            spark, write_parquet_tables(tmp_path, documents=to_arrow_table(rows))
        )
    )
    expected = Counter(
        (*row[:-1], hashlib.sha256(row[-1]).hexdigest())
        for row in reference_substring_dedup(rows, 35)
    )
    assert (
        to_multiset(actual, "doc_id", "n_words", "n_removed", "kept_sha256") == expected
    )
