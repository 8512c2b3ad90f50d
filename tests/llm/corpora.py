"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row_id row_hash key seed position words term kind count parcel label number lines start odd.name".split()


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words."""
    return [
        "".join(
            "bdfgklmnpr"[int(digit)] + "a" for digit in str(rng.randrange(vocab_size))
        )
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, count, vocab_size))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Replace up to ``count`` randomly chosen words with out-of-vocabulary words."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), min(count, len(tokens))):
        tokens[index] = f"x{words(rng, 1, 10**9)[0]}"
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build edge cases: null, empty, blank, multibyte and very long texts, null and duplicate ids, duplicate rows."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 20, random_text(rng, 60))
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "ONE",
        "żółć 😀 漢字 x",
        "y" * 70_000,
        random_text(rng, 30_000),
    ]
    same_id_rows = [
        (first_id + 21, random_text(rng, 40)),
        (first_id + 21, random_text(rng, 45)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, random_text(rng, 50)),
        (None, None),
    ]


def to_arrow_table(rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_extra_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array(([None, "kept"] * len(table))[: len(table)], pa.string())
        )
    return table


def create_documents_df(spark, rows: list[tuple], n_partitions: int = 3):
    """Create a documents DataFrame from ``rows``, with all ``CONFLICTING_COLUMNS`` added."""
    return spark.createDataFrame(with_extra_columns(to_arrow_table(rows))).repartition(
        n_partitions
    )


def assert_extra_columns_preserved(
    actual: list[dict], replaced: tuple[str, ...] = ()
) -> None:
    """Assert that ``CONFLICTING_COLUMNS`` keep their values from ``create_documents_df``, unless in ``replaced``."""
    for name in CONFLICTING_COLUMNS:
        assert Counter(row[name] for row in actual)["kept"] == (
            0 if name in replaced else len(actual) // 2
        )


def write_parquet_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_sample_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)
