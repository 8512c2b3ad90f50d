"""Test sequence packing: layout planning, tokenization and round-tripping of token ids."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import group_rows, collect_rows
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)
from tillcast.llm.jobs import packed_sequences
from tillcast.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tillcast.llm.packing_plan import plan_layouts
from tillcast.llm.tokens import WordEncoder, select_encoder_class


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def word_encoder(definition):
    assert select_encoder_class(definition) is WordEncoder
    return WordEncoder(definition)


def reference_pieces(tokenizer, rows, max_seq_len):
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [
            0,
            *range(
                len(token_ids) % max_seq_len or max_seq_len,
                len(token_ids) + 1,
                max_seq_len,
            ),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assert_gapless(pieces, max_seq_len):
    for rows in group_rows(pieces, "sequence_id").values():
        offsets, lengths = zip(*sorted((row["offset"], row["length"]) for row in rows))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= max_seq_len
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for layout in plan_layouts(histogram, 40):
        assert sum(layout.lengths) <= 40 and layout.count > 0
        for length in layout.lengths:
            assigned_counts[length] += layout.count
    assert assigned_counts == histogram


@pytest.mark.parametrize(
    ("histogram", "sequences"),
    [
        ({70: 5, 30: 5}, 5),
        ({51: 6, 27: 6, 26: 6, 23: 12}, 9),
        ({40: 4, 25: 4, 20: 4, 15: 4}, 4),
        ({60: 3, 39: 2}, 3),
    ],
)
def test_plan_fills_remaining_capacity_with_up_to_three_pieces(histogram, sequences):
    assert sum(layout.count for layout in plan_layouts(histogram, 100)) == sequences


FRAGMENTS = st.sampled_from([*" \n\ta9é漢😀  ", "  ", "The", "'s", "<|endoftext|>"])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5
    )
)
def test_word_encoder_matches_reference_tokenizer(tokenizer, word_encoder, texts):
    token_ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_documents_round_trip_through_packing(
    spark, many_partitions, tokenizer
):
    rng = random.Random(1)
    rows = [
        *(
            (doc_id, random_text(rng, rng.choice([3, 3, 9, 20])))
            for doc_id in range(150)
        ),
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), 64), 64
    )
    pieces = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    for row in pieces:
        row["ids"] = sequences[row["sequence_id"]][
            4 * row["offset"] : 4 * (row["offset"] + row["length"])
        ]
    assert to_multiset(pieces, "doc_id", "piece", "start", "length", "ids") == Counter(
        reference_pieces(tokenizer, rows, 64)
    )
    assert_gapless(pieces, 64)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(create_documents_df(spark, []))).count() == 0


def test_job_packs_sample_data_with_minimal_padding(spark, sample_dir, tokenizer):
    pieces = collect_rows(packed_sequences(spark, sample_dir))
    reference_rows = reference_pieces(tokenizer, read_sample_rows(sample_dir), 1024)
    expected = Counter((*row[:-1], zlib.crc32(row[-1])) for row in reference_rows)
    assert (
        to_multiset(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert_gapless(pieces, 1024)
    assert (
        len(group_rows(pieces, "sequence_id"))
        <= 1.02 * sum(row["length"] for row in pieces) / 1024
    )
