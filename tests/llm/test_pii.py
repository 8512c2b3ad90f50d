"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    to_arrow_table,
    write_parquet_tables,
)
from tillcast.llm.jobs import personal_data_spans
from tillcast.llm.pii import DisclosurePolicy, sanitise


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_identifiers(text):
    spans = [
        (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(PII_RULES.items())
        if text and {"email": "@", "ip": "."}.get(pii_type, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(spans)]


def test_job_spans_match_regex_reference(spark, many_partitions, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *(
            "ann@mail.example",
            "a@b.c_d@e.f",
            "@",
            ".",
            "-",
            " ",
            " ",
            "+",
            "(",
            "\n",
            "😀",
            "é",
            "x",
            "7",
            "256",
        ),
        *(
            "0001",
            "192.0.2.1",
            "1.2.3.4.5.6.7.8",
            "9" * 30 + ".1.1.1",
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
        ),
        *(
            "٤١١١",
            "+1 (202) 555-0100",
            "+12",
            "+000000000000",
            "000000000000@192.0.2.7",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)]
    texts += [
        "1" * 50_000,
        "1 " * 30_000,
        "a@" + "b." * 30_000,
        "+1" + " " * 50_000,
        "192.0.2.1, " * 3000,
    ]
    generated_rows = list(enumerate(texts, 5000))
    rows = [
        *read_sample_rows(sample_dir),
        *generated_rows,
        *generated_rows[:20],
        (None, texts[0]),
        *make_edge_case_rows(),
    ]
    actual = collect_rows(
        personal_data_spans(
            spark, write_parquet_tables(tmp_path, documents=to_arrow_table(rows))
        )
    )
    for row in actual:
        row["base"] = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("term")
        )
        assert row["base_sha256"] == hashlib.sha256(row["base"].encode()).hexdigest()
        assert all(
            row[f"n_{pii_type}"] == row["base"].count(pii_type)
            for pii_type in PII_RULES
        )
    expected = Counter(
        (doc_id, ",".join(reference_identifiers(text))) for doc_id, text in rows
    )
    assert to_multiset(actual, "doc_id", "base") == expected
    clean_rows = [
        row for row in actual if not row["base"] and row["doc_id"] in range(5000)
    ]
    assert clean_rows and not any(row["spans"] for row in clean_rows)


@pytest.fixture(scope="module")
def sanitised(spark):
    """Map each text to its sanitised form in a 200-document corpus whose filler words are all frequent."""
    rng = random.Random(2)
    texts = [
        *(
            f"{word} Quillfeather zed@mail.example"
            for word in ("ba", "da", "fa", "ga", "ka")
        ),
        "ba quillfeather la",
        "😀 Oddname 192.0.2.1 ba ba ba ba ba ba ba ba Faraway ODDNAME",
        "ba Twice 192.0.2.2 room 12b",
        "ba Twice room 12b",
        *["da Copied 192.0.2.3"] * 6,
        "da Copied",
        "\ufeffba +000000000000\ufeff da 192.0.2.9@mail.example",
        "ba Zorblax fever da Zorbicin",
    ]
    texts += [f"room {random_text(rng, 12, 8)}" for _ in range(200 - len(texts))]
    rows = collect_rows(
        sanitise(
            create_documents_df(spark, list(enumerate(texts))),
            DisclosurePolicy(protected=("zorblax fever",)),
        )
    )
    return {row["text"]: row["sanitised_text"] for row in rows}


def test_term_seen_only_near_entity_is_removed_from_whole_document(sanitised):
    text = "😀 Oddname 192.0.2.1 ba ba ba ba ba ba ba ba Faraway ODDNAME"
    assert sanitised[text] == "😀  [IP] ba ba ba ba ba ba ba ba Faraway "


def test_generalises_terms_with_one_bit_of_uncertainty_and_keeps_common_terms(
    sanitised,
):
    assert sanitised["ba Twice 192.0.2.2 room 12b"] == "ba [NAME] [IP] room [NUMBER]"
    assert sanitised["ba Twice room 12b"] == "ba Twice room 12b"


def test_confirmed_term_is_sanitised_without_entity_but_duplicates_do_not_confirm(
    sanitised,
):
    assert sanitised["ba Quillfeather zed@mail.example"] == "ba  [EMAIL]"
    assert sanitised["ba quillfeather la"] == "ba  la"
    assert sanitised["da Copied 192.0.2.3"] == "da  [IP]"
    assert sanitised["da Copied"] == "da Copied"


def test_masks_overlapping_identifiers_and_protected_names(sanitised):
    text = "﻿ba +000000000000﻿ da 192.0.2.9@mail.example"
    assert sanitised[text] == "﻿ba [PHONE][CARD]﻿ da [EMAIL][IP]"
    assert sanitised["ba Zorblax fever da Zorbicin"] == "ba [ENTITY] da "


def test_name_repeatedly_cooccurring_with_address_is_removed_at_any_distance(spark):
    rng = random.Random(3)
    pii_texts = [
        f"Quillfeather {random_text(rng, 30, 8)} zed@mail.example" for _ in range(6)
    ]
    pii_texts += [
        f"Inkwhistle {random_text(rng, 30, 8)} 192.0.2.1" for _ in range(9)
    ] + ["ba Inkwhistle 192.0.2.1"]
    pii_texts += [
        f"Oneoff {random_text(rng, 30, 8)} 192.0.2.1",
        *[f"Copied {random_text(rng, 30, 8)} 192.0.2.2"] * 3,
    ]
    pii_texts += [
        f"{name} {random_text(rng, 30, 8)} penwick@mail.example"
        for name in ["Penwick"] * 2 + ["ba"] * 8
    ]
    texts = [*pii_texts, *(random_text(rng, 12, 8) for _ in range(200))]
    for row in collect_rows(
        sanitise(create_documents_df(spark, list(enumerate(texts))))
    ):
        masked = re.sub(
            r"192[.\d]+", "[IP]", re.sub(r"\S+@\S+", "[EMAIL]", row["text"])
        )
        assert row["sanitised_text"] == re.sub(
            "Quillfeather|Inkwhistle|Penwick", "", masked
        )


def test_context_window_extends_past_other_matches_and_long_gaps(spark):
    gap, seven_words = " " * 5000, "ba " * 7
    expected = {
        "Quillfeather ba 12 ba 4111 1111 1111 1111 ba 12 Inkwhistle": " ba 12 ba [CARD] ba 12 ",
        f"Ninth Eighth😀{gap}{seven_words}192.0.2.1 {seven_words}{'z' * 300} Last": f"Ninth 😀{gap}{seven_words}[IP] {seven_words} Last",
    }
    actual = collect_rows(
        sanitise(
            create_documents_df(spark, list(enumerate([*expected, *["ba 12"] * 50])))
        )
    )
    assert {
        row["text"]: row["sanitised_text"] for row in actual if row["spans"]
    } == expected


def test_edge_case_rows_without_pii_are_unchanged(spark):
    actual = collect_rows(sanitise(create_documents_df(spark, make_edge_case_rows())))
    assert to_multiset(actual, "doc_id", "sanitised_text") == Counter(
        make_edge_case_rows()
    ) and not any(row["spans"] for row in actual)
    assert_extra_columns_preserved(actual)


def test_entity_in_every_document_is_masked_without_removing_context_terms(spark):
    actual = collect_rows(
        sanitise(
            create_documents_df(spark, [(1, "Only 192.0.2.1"), (1, "Only 192.0.2.1")])
        )
    )
    assert [row["sanitised_text"] for row in actual] == ["Only [IP]"] * 2


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
