"""Deduplicate runs of lines using a suffix array over line hashes, keeping the first occurrence.

A duplicate run cannot contain a line that occurs only once, so documents are first reduced to *spans* of consecutive
repeated lines. Identical spans are added to the suffix array only once, which keeps large duplicate groups cheap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillcast.llm.expressions import bind, total
from tillcast.llm.rows import (
    ROW_KEY,
    AnnotatedDocuments,
    row_id_to_doc_id,
    row_key,
    temp_column_name,
    join_group_summary,
)
from tillcast.llm.suffix_array import find_maximal_duplicate_runs
from tillcast.workspace import materialize

MIN_RUN_CHARS = 40

# A short line can occur twice by chance, so it needs at least this many occurrences to count as boilerplate.
MIN_COPIES = 3

_LOCATION_KEY = [*ROW_KEY, "first_line"]


def _split_lines() -> Column:
    return split("text", "\n")


def _find_candidate_spans(
    docs: DataFrame, min_chars: int, min_copies: int
) -> DataFrame:
    """Return the maximal spans of repeated lines that are long enough to contain a duplicate run.

    In ``chars``, a short boilerplate line is weighted as ``min_chars`` so that it qualifies as a run on its own.
    """
    line_length = F.length("line").alias("chars")
    is_short = col("is_short")
    is_short_nonblank = (
        (F.length("line") < min_chars) & col("line").rlike(r"(?U)\S")
    ).alias("is_short")
    lines = materialize(
        docs.select(*row_key(), "text")
        .select(*ROW_KEY, posexplode(_split_lines()).alias("number", "line"))
        .select(
            *ROW_KEY,
            "number",
            xxhash64("line").alias("symbol"),
            line_length,
            is_short_nonblank,
        )
    )
    # Duplicate rows count as one document, so deduplicate their short lines to avoid flagging them as boilerplate.
    lines_to_count = lines.filter(~is_short).unionByName(
        lines.filter(is_short).distinct()
    )
    weight = when(is_short & (col("size") >= min_copies), min_chars).otherwise(
        col("chars")
    )
    repeated_lines = (
        lines_to_count.groupBy("symbol", "chars", "is_short")
        .agg(count("*").alias("size"))
        .filter("size > 1")
        .select("symbol", "chars", "size", weight.alias("weight"))
    )
    # Gaps and islands: line number minus rank is constant across consecutive lines.
    span_id = col("number") - dense_rank().over(
        Window.partitionBy(*ROW_KEY).orderBy("number")
    )
    return (
        join_group_summary(lines, repeated_lines, ["symbol", "chars"])
        .withColumn("stretch", span_id)
        .groupBy(*ROW_KEY, "stretch")
        .agg(
            sort_array(collect_set(struct("number", "symbol", "weight"))).alias("lines")
        )
        .filter(total(col("lines.weight")) >= min_chars)
        .select(
            *ROW_KEY,
            col("lines")[0]["number"].alias("first_line"),
            col("lines.symbol").alias("symbols"),
            col("lines.weight").alias("chars"),
            unhex(md5(col("lines.symbol").cast("string"))).alias("digest"),
        )
    )


def _run_struct(
    first_line: Column, n_lines: Column, source: Column, source_offset: Column | int = 0
) -> Column:
    return struct(
        first_line.alias("first_line"),
        n_lines.cast("int").alias("n_lines"),
        row_id_to_doc_id(source["row_id"]).alias("source_doc_id"),
        (source["first_line"] + source_offset).alias("source_line"),
    ).alias("run")


def _find_duplicate_runs(docs: DataFrame, min_chars: int, min_copies: int) -> DataFrame:
    """Return the duplicate ``runs`` to delete for each ``ROW_KEY``."""
    spans = materialize(_find_candidate_spans(docs, min_chars, min_copies))
    location = struct(*_LOCATION_KEY)
    first_occurrence = F.min(struct(*_LOCATION_KEY, "symbols", "chars"))
    distinct_spans = spans.groupBy("digest").agg(
        first_occurrence.alias("first"), count("*").alias("size")
    )
    sorted_spans = distinct_spans.select("digest", "size", "first.*").orderBy(
        *_LOCATION_KEY
    )
    sequences = materialize(
        sorted_spans.withColumn("sequence", monotonically_increasing_id())
    )
    sources = sequences.select(
        col("sequence").alias("source_sequence"), location.alias("source")
    )
    repeated_spans = sequences.filter("size > 1").select(
        "digest", "size", location.alias("source")
    )

    first_line, offset, length, source = (
        col(name) for name in ("first_line", "offset", "length", "source")
    )
    full_duplicates = join_group_summary(spans, repeated_spans, ["digest"]).filter(
        location != source
    )
    partial_duplicates = (
        find_maximal_duplicate_runs(sequences)
        .join(sequences.select("sequence", *_LOCATION_KEY, "chars"), "sequence")
        .filter(total(F.slice("chars", offset + 1, length)) >= min_chars)
        .join(sources, "source_sequence")
    )
    runs = full_duplicates.select(
        *ROW_KEY, _run_struct(first_line, size("symbols"), source)
    ).unionByName(
        partial_duplicates.select(
            *ROW_KEY,
            _run_struct(first_line + offset, length, source, col("source_offset")),
        )
    )
    return runs.groupBy(*ROW_KEY).agg(sort_array(collect_list("run")).alias("runs"))


def _compute_deletions(
    docs: DataFrame, min_chars: int, min_copies: int
) -> tuple[AnnotatedDocuments, Column]:
    """Return documents annotated with ``runs`` and ``deleted`` line numbers, and a column for the deduplicated text."""

    def get_line_numbers(run: Column) -> Column:
        return sequence(run["first_line"], run["first_line"] + run["n_lines"] - 1)

    deleted_line_numbers = array_distinct(flatten(transform("runs", get_line_numbers)))
    annotated = AnnotatedDocuments(
        docs,
        _find_duplicate_runs(docs, min_chars, min_copies).withColumn(
            "deleted", deleted_line_numbers
        ),
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), annotated["deleted"]
        )
        return array_join(
            transform(retained_line_numbers, lambda line_number: lines[line_number]),
            "\n",
        )

    return annotated, when(annotated["deleted"].isNull(), col("text")).otherwise(
        bind(_split_lines(), rebuild_text)
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_copies: int = MIN_COPIES
) -> DataFrame:
    """Remove duplicate runs of whole lines that have at least ``min_chars`` characters or contain boilerplate.

    The first occurrence, ordered by document id and then line number, is always kept. Boilerplate is any non-blank
    line, however short, that occurs at least ``min_copies`` times in the corpus. A single long or boilerplate line
    counts as a run; blank lines and rarer short lines are removed only as part of a longer run. Lines are split on
    line feeds, which do not count as characters, and are compared by 64-bit hash without normalisation. ``text`` is
    replaced, and these columns are added: ``n_lines`` (before deduplication), ``n_removed`` and ``removed_runs`` (the
    maximal runs, each with the location of an earlier occurrence).

    A null text stays null and has no lines. An empty text is one empty line. Texts are never truncated, and a text
    with all its lines removed becomes empty. Null ids sort last, and equal ids are ordered by a hash of the text.
    Duplicate rows count as one document and get the same result. Other columns pass through unless an added column
    overwrites them. Empty input produces an empty result.
    """
    annotated, deduped_text = _compute_deletions(docs, min_chars, min_copies)
    return annotated.add(
        {
            "text": deduped_text,
            "n_lines": coalesce(array_size(_split_lines()), lit(0)),
            "n_removed": coalesce(array_size(annotated["deleted"]), lit(0)),
            "removed_runs": coalesce(annotated["runs"], array()),
        }
    )


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_copies: int = MIN_COPIES
) -> DataFrame:
    """Deduplicate ``text`` as ``dedup_lines`` does, without adding columns, and drop documents that become blank."""
    annotated, deduped_text = _compute_deletions(docs, min_chars, min_copies)
    unchanged_col = temp_column_name()
    deduped_docs = annotated.add(
        {"text": deduped_text, unchanged_col: annotated["deleted"].isNull()}
    )
    return deduped_docs.filter(col(unchanged_col) | col("text").rlike(r"\S")).drop(
        unchanged_col
    )
