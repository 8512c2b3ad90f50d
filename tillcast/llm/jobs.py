"""Jobs that run each corpus operator on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillcast.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    pii,
    sharding,
    substring_dedup,
    top_k,
    toxicity,
)
from tillcast.llm.identifiers import IDENTIFIER_KINDS
from tillcast.llm.tables import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_training_labels,
)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    max_training_rows: int = toxicity.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return one toxicity score per document. ``held_out`` flags documents whose labels were not used in training."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, data_dir), max_training_rows
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination. Return one row per document, with a flag and the overlapping benchmark items."""
    flagged_docs = decontamination.find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged_docs.select("doc_id", "contaminated", "overlaps")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for common license notices. Return one row per document, with its license and all matches."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", "matches"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII. Return one row per document, with counts by kind and the spans to sanitise.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is a checksum of that list without ``pii.TERM_KIND`` spans.
    """

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != pii.TERM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return one row per chunk, with its position and checksum."""
    chunks = packing.tokenize_and_split(
        read_documents(spark, data_dir), tokenizer_file=tokenizer_file
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards. Return one row per document, with its shard, slot, size and checksum.

    ``size`` is the text's UTF-8 byte length plus a separator. The balancing strategy (``law``) is ``rows``: shard row
    counts differ by at most one. Changing the shard count reassigns all rows, so ``grown_shard`` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(
        read_documents(spark, data_dir), n_shards, seed
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the exact top ``k`` neighbours of each embedding whose id is divisible by ``query_every``.

    Components are floored to multiples of 1/64 and scored as integers, so the ranking is the same on every machine.
    """
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", top_k.quantize(col("embedding"), 64).alias("vector")
    )
    return top_k.top_k_search(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    min_chars: int = line_dedup.MIN_RUN_CHARS,
    min_copies: int = line_dedup.MIN_COPIES,
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first copy. Return each document's remaining text and removed runs."""
    return line_dedup.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), min_chars, min_copies
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = jaccard_join.SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents by Jaccard similarity of five-word shingles. Return one row per document, with its group id."""
    groups = jaccard_join.jaccard_join(
        read_documents(spark, data_dir), percent=percent
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def deduplicated_passages(
    spark: SparkSession, data_dir: str, window: int = substring_dedup.WINDOW_WORDS
) -> DataFrame:
    """Remove all repeated passages of at least ``window`` words. Return each document's word counts and checksum.

    The checksum is the SHA-256 of the remaining words, joined by single spaces.
    """
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    deduped_docs = substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir), window
    )
    return deduped_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )
