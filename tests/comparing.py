"""Helpers for comparing job output with expected rows, ignoring row order."""

import json
import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.plans.inputs_sql import STORE_SERIES
from tillcast.sources.tables import TABLE_COLUMNS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_COLUMNS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def read_json_output(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in folder.glob("part-*")
        for line in part_file.read_bytes().splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def group_rows(rows: list[dict], *keys: str) -> dict:
    """Group rows by key (a tuple for multiple columns), skipping rows with a null in any key column."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in keys)
        if None not in key:
            groups[key if len(keys) > 1 else key[0]].append(row)
    return dict(groups)


def get_monthly_store_sales(data_dir: str) -> dict[int, list]:
    """Return each store's monthly sales series, with no missing months."""
    monthly_rows = run_sql(f"FROM {STORE_SERIES} ORDER BY t", data_dir).to_pylist()
    return {
        store: [row["sales"] for row in rows]
        for store, rows in group_rows(monthly_rows, "store_id").items()
    }


def _values_match(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=abs_tol)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], abs_tol: float = 1e-9
) -> None:
    """Assert that rows match in any order, with a tolerance for floats. Rows are paired by their non-float columns."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    key_columns = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], float) for row in [*actual, *expected])
    ]

    def sort_key(row: dict) -> list[str]:
        return [repr(row[name]) for name in key_columns]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name], abs_tol)
        }
        assert not mismatches, f"(found, expected) {mismatches} in {sort_key(row)}"
