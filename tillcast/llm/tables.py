"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillcast.operators.columns import require_columns


def _read_table(
    spark: SparkSession, data_dir: str, name: str, *required_columns: str
) -> DataFrame:
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        required_columns,
        f"table {name}",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text`` and any additional columns."""
    return _read_table(spark, data_dir, "documents", "doc_id", "text")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark", "item_id", "text")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split whose labels are held out for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding held-out rows: ``doc_id`` and ``toxic`` (0 or 1)."""
    return (
        _read_table(spark, data_dir, "labels", "doc_id", "toxic")
        .filter(~is_held_out())
        .select("doc_id", "toxic")
    )
