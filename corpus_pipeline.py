"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its output is written to Parquet and
read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillcast.llm.decontamination import remove_contaminated
from tillcast.llm.jaccard_join import jaccard_join
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.packing import tokenize_and_split, pack_pieces
from tillcast.llm.tables import read_benchmark, read_documents, read_training_labels
from tillcast.llm.toxicity import fit_toxicity, remove_toxic
from tillcast.workspace import resolve_job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a weakly supervised classifier flags as toxic."""
    return remove_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop documents left empty and update ``n_chars``."""
    deduped_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return jaccard_join(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return remove_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per piece, with its token ids and position in a sequence."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes to a subdirectory named after it under ``output_dir``, which defaults to a new directory in shared
    storage. Existing output is never overwritten.
    """
    job_dir = resolve_job_folder(spark, "corpus", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
