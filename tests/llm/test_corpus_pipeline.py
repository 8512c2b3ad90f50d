"""End-to-end tests for the five-stage corpus pipeline. The toxic texts are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    random_text,
    to_arrow_table,
    with_extra_columns,
    write_parquet_tables,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 120) for _ in range(100)]
    benchmark_text = random_text(rng, 30)
    footer = random_text(rng, 12)
    toxic_rows = [
        (200 + i, f"{random_text(rng, 60)} stupid idiot {random_text(rng, 9)} scum")
        for i in range(15)
    ]
    injected_rows = [
        (100, clean_texts[0]),
        (101, replace_random_words(rng, clean_texts[1], 2)),
        (102, f"{random_text(rng, 40)} {replace_random_words(rng, benchmark_text, 3)}"),
        (103, f"first\n{footer}"),
        (104, f"second\n{footer}"),
    ]
    table = to_arrow_table(
        [*enumerate(clean_texts), *injected_rows, *toxic_rows, *make_edge_case_rows()]
    )
    table = with_extra_columns(
        table.append_column("n_chars", pc.utf8_length(table["text"]).cast(pa.int64()))
    )
    labels = to_arrow_table(
        [(doc_id, int(doc_id >= 200)) for doc_id in [*range(50), *range(200, 210)]],
        LABELS_SCHEMA,
    )
    data_dir = write_parquet_tables(
        tmp_path,
        documents=table,
        labels=labels,
        benchmark=to_arrow_table([(1, benchmark_text), (2, None)], BENCHMARK_SCHEMA),
    )

    pieces = collect_rows(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    )

    dropped_ids = {}
    input_ids = Counter(table["doc_id"].to_pylist())
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(tmp_path / "stages" / name)
        assert (stage_output.schema.names, stage_output.schema.types) == (
            table.schema.names,
            table.schema.types,
        )
        output_ids = Counter(stage_output["doc_id"].to_pylist())
        dropped_ids[name], input_ids = (
            sorted((input_ids - output_ids).elements()),
            output_ids,
        )
    assert dropped_ids == {
        "toxicity": list(range(200, 215)),
        "line_dedup": [100],
        "near_duplicates": [101, 9007, 9020, 9020],
        "decontamination": [102],
    }
    assert [
        (row["text"], row["n_chars"])
        for row in stage_output.to_pylist()
        if row["doc_id"] == 104
    ] == [("second", 6)]
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == input_ids


def test_empty_input_returns_no_pieces(spark, tmp_path):
    tables = {
        "documents": to_arrow_table([]),
        "labels": to_arrow_table([], LABELS_SCHEMA),
        "benchmark": to_arrow_table([], BENCHMARK_SCHEMA),
    }
    data_dir = write_parquet_tables(tmp_path, **tables)
    assert corpus_pipeline.run(spark, data_dir).count() == 0
