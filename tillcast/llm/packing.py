"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from tillcast.llm.packing_plan import PackingLayout, plan_layouts
from tillcast.llm.rows import temp_column_name
from tillcast.llm.tokens import select_encoder_class
from tillcast.llm.words import (
    counts_to_offsets,
    concat_ranges,
    release_memory,
    slice_text_batches,
)
from tillcast.operators.ordering import with_global_row_number
from tillcast.workspace import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(end - start)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. The output has ``doc_id``, ``piece`` (0-based), ``start``, ``length``
    and ``ids`` (little-endian 32-bit). The tokenizer defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    A null or empty text yields only the EOS token. Each row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces no pieces.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder_cls = select_encoder_class(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_cls(tokenizer_json)
        for batch in slice_text_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                capacity,
            )
        del encoder
        release_memory()

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_slot_ranges(layouts: Sequence[PackingLayout]) -> np.ndarray:
    """Return one row per layout and piece length, sorted by length.

    The columns are length, slot count, slots per sequence, first sequence id and first offset.
    """
    slot_ranges, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, slots_per_sequence in Counter(layout.lengths).items():
            slot_ranges.append(
                (
                    length,
                    slots_per_sequence * layout.count,
                    slots_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += slots_per_sequence * length
        sequence_id += layout.count
    return np.array(sorted(slot_ranges), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and a ``length`` up to ``capacity``.

    The packing plan is built from the length histogram (see ``packing_plan``). Pieces and planned slots are both
    numbered by length, and the n-th piece is assigned to the n-th slot. Only keys are sorted, in balanced range
    partitions, so a dominant length causes no skew. Ties on length are broken by ``doc_id``, and each duplicate piece
    gets its own slot. Other columns are preserved unless an added column has the same name.
    """
    sort_cols = ["length", "doc_id", "piece"]
    tagged = materialize(
        pieces.select(
            *sort_cols,
            monotonically_increasing_id().alias("tag"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(tagged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must hold 1 to {capacity} tokens.")
    lengths, slot_counts, slots_per_sequence, first_sequence, first_offset = (
        _build_slot_ranges(plan_layouts(histogram, capacity)).T
    )
    first_slot = counts_to_offsets(slot_counts) + 1

    @pandas_udf("sequence_id long, offset long")
    def lookup_slot(row_numbers: pd.Series) -> pd.DataFrame:
        range_idx = np.searchsorted(first_slot, row_numbers, "right") - 1
        sequence_idx, slot_idx = np.divmod(
            row_numbers.to_numpy() - first_slot[range_idx],
            slots_per_sequence[range_idx],
        )
        offset = first_offset[range_idx] + slot_idx * lengths[range_idx]
        return pd.DataFrame(
            {"sequence_id": first_sequence[range_idx] + sequence_idx, "offset": offset}
        )

    slot_col = temp_column_name()
    numbered = with_global_row_number(tagged.drop("row"), [*sort_cols, "tag"], "number")
    assigned = tagged.join(
        numbered.select("tag", lookup_slot("number").alias(slot_col)), "tag"
    ).select("row.*", slot_col)
    return assigned.withColumns(
        {name: col(slot_col)[name] for name in ("sequence_id", "offset")}
    ).drop(slot_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = {
        "ids": token_ids,
        "doc_ids": col("parts.doc_id"),
        "lengths": col("parts.length"),
    }
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .withColumns(columns)
        .drop("parts")
    )
