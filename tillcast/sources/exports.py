"""Parsing and validation of raw order exports: Latin-1 CSV files whose columns are matched by header name."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    decode,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillcast.functions import csv_text
from tillcast.functions.dates import parse_date
from tillcast.session import get_parallelism
from tillcast.sources.raw_files import ENCODING, HEADER_NAMES
from tillcast.sources.tables import ORDER_LINE_COLUMNS
from tillcast.workspace import get_overwrite_writer

# Reasons for quarantining a record.
INCOMPLETE_FILE = "incomplete_file"
BROKEN_QUOTE = "broken_quote"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_order_date"
MALFORMED = (BROKEN_QUOTE, WRONG_FIELD_COUNT, BAD_NUMBER)

# Load outcomes for a line. An incomplete file is represented by its header line.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
REJECTED_FILE = "rejected_file"

LINES_PER_BLOCK = 256

_DATE_COLUMNS = ("order_date", "ship_date")
_NUMBER_COLUMNS = tuple(
    name for name, data_type in ORDER_LINE_COLUMNS.items() if data_type != "string"
)


def _with_file_layout(files_df: DataFrame) -> DataFrame:
    """Return each file's decoded ``text`` and a ``layout`` struct derived from its header."""
    first_line = regexp_extract("text", r"(?s)\A(.*?)(?:\r?\n|\z)", 1)
    expected_headers = lit(list(HEADER_NAMES.values()))
    matched_headers = F.filter(
        "header", lambda name: array_contains(expected_headers, name)
    )
    layout = struct(
        (sort_array(matched_headers) == sort_array(expected_headers)).alias(
            "is_complete"
        ),
        array_join(sort_array(array_except(expected_headers, "header")), ",").alias(
            "missing_columns"
        ),
        size("header").alias("n_fields"),
        transform(
            expected_headers,
            lambda name: array_position("header", name).cast("int") - 1,
        ).alias("places"),
    )
    return (
        files_df.select("file_name", decode("content", ENCODING).alias("text"))
        .withColumn(
            "header", transform(csv_text.split_fields(first_line), csv_text.unquote)
        )
        .select("file_name", "text", layout.alias("layout"))
    )


def _split_into_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into its header and non-empty data lines, with ``line_no`` and the file's layout.

    Files are split into blocks of lines and repartitioned, so a large export is parsed in parallel across the
    cluster. The layout is shuffled once per block rather than once per line.
    """
    lines = col("lines")
    block_starts = sequence(lit(1), size(lines), lit(LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice(lines, start, LINES_PER_BLOCK)
    )
    line_no = col("block_no").cast("bigint") * LINES_PER_BLOCK + col("offset") + 1
    return (
        _with_file_layout(files_df)
        .withColumn("lines", split(replace("text", lit("\r\n"), lit("\n")), "\n"))
        .select("file_name", "layout", posexplode(blocks).alias("block_no", "block"))
        .repartition(get_parallelism(files_df.sparkSession), "file_name", "block_no")
        .select(
            "file_name",
            "layout",
            "block_no",
            posexplode("block").alias("offset", "line"),
        )
        .select("file_name", "layout.*", line_no.alias("line_no"), "line")
        .filter((col("line_no") == 1) | (col("line") != ""))
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    if name in _DATE_COLUMNS:
        return parse_date(raw_value)
    return (
        csv_text.parse_number(raw_value, ORDER_LINE_COLUMNS[name])
        if name in _NUMBER_COLUMNS
        else raw_value
    )


def parse_lines(
    files_df: DataFrame, columns: Sequence[str] = tuple(ORDER_LINE_COLUMNS)
) -> DataFrame:
    """Parse files into one row per header or record, with the raw ``line``, the typed ``columns`` and a ``reason``.

    ``reason`` is null for a valid record and otherwise names the validation error. All validation checks run
    regardless of which ``columns`` are requested. ``is_complete`` and ``missing_columns`` describe the source file.
    """
    line, fields = col("line"), col("fields")
    required_columns = {*columns, *_NUMBER_COLUMNS, "order_date"}
    positions = {
        name: col("places")[index]
        for index, name in enumerate(HEADER_NAMES)
        if name in required_columns
    }
    raw_values = {name: col("texts")[index] for index, name in enumerate(positions)}
    extracted_fields = transform(
        array(*positions.values()),
        lambda position: csv_text.parse_field_value(get(fields, position)),
    )
    structure_error = (
        when(~col("is_complete"), INCOMPLETE_FILE)
        .when(~csv_text.has_valid_quoting(line, fields), BROKEN_QUOTE)
        .when(size(fields) != col("n_fields"), WRONG_FIELD_COUNT)
    )
    has_invalid_number = reduce(
        or_, (raw_values[name].isNotNull() & isnull(name) for name in _NUMBER_COLUMNS)
    )
    value_error = when(has_invalid_number, BAD_NUMBER).when(
        isnull("order_date"), BAD_DATE
    )
    return (
        _split_into_numbered_lines(files_df)
        .withColumn("fields", csv_text.split_fields(line))
        .withColumns({"texts": extracted_fields, "reason": structure_error})
        .withColumns(
            {
                name: _parse_field(name, raw_value)
                for name, raw_value in raw_values.items()
            }
        )
        .withColumn("reason", coalesce("reason", value_error))
        .select(
            "file_name",
            "is_complete",
            "missing_columns",
            "line_no",
            "line",
            *columns,
            "reason"
        )
    )


def classify_lines(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label each line with its load ``outcome``, dropping valid headers. Only invalid lines retain their raw text."""
    is_header = col("line_no") == 1
    is_invalid = col("reason").isNotNull()
    outcome = (
        when(is_header, REJECTED_FILE).when(is_invalid, QUARANTINED).otherwise(ACCEPTED)
    )
    return (
        parse_lines(files_df, columns)
        .filter(~(is_header & col("is_complete")))
        .withColumns({"line": when(is_invalid, col("line")), "outcome": outcome})
        .drop("is_complete")
    )


def save_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``classify_lines`` to ``path``, partitioned by outcome, and return the accepted records.

    A single write covers all outcomes, so the files are parsed once and each record lands in exactly one partition.
    """
    get_overwrite_writer(lines_df).partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    stored_df = lines_df.sparkSession.read.schema(lines_df.schema).parquet(path)
    return stored_df.filter(col("outcome") == ACCEPTED).drop(
        "missing_columns", "line", "reason", "outcome"
    )


def load_exports(
    files_df: DataFrame, path: str, columns: Sequence[str] = tuple(ORDER_LINE_COLUMNS)
) -> DataFrame:
    """Write accepted records, quarantined records and rejected files under ``path``; return the accepted records."""
    return save_lines(classify_lines(files_df, columns), path)


def build_validation_report(files_df: DataFrame) -> DataFrame:
    """Report each file's header validation result, invalid and accepted record counts, and accepted date range."""
    verdict = col("verdict")
    accepted_date = when(verdict == ACCEPTED, col("order_date"))
    return (
        parse_lines(files_df, ["order_date"])
        .withColumn(
            "verdict", when(col("line_no") > 1, coalesce("reason", lit(ACCEPTED)))
        )
        .groupBy("file_name", "is_complete", "missing_columns")
        .agg(
            count(verdict).alias("n_records"),
            count_if(verdict.isin(*MALFORMED)).alias("n_malformed"),
            count_if(verdict == BAD_DATE).alias("n_bad_date"),
            count_if(verdict == ACCEPTED).alias("n_accepted"),
            F.min(accepted_date).alias("first_date"),
            F.max(accepted_date).alias("last_date"),
        )
    )
