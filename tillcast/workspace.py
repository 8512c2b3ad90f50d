"""Durable storage for checkpoints and job outputs, so that results survive executor failures."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillcast.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SUCCESS_MARKER = "_SUCCESS"
_checkpoint_lock = threading.Lock()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the context's checkpoint directory if none is set.

    Uses ``spark.checkpoint.dir``, then the context's checkpoint directory. Only a local session falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            folder = tempfile.mkdtemp(prefix="tillcast-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return the job's output folder: ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{ensure_shared_folder(spark)}/tillcast/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint and truncate its lineage."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites existing output and writes a ``_SUCCESS`` marker on completion."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet and read it back."""
    get_overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_report(df: DataFrame, path: str) -> None:
    """Write the DataFrame as UTF-8 JSON records, including null fields."""
    get_overwrite_writer(df).json(path, encoding="UTF-8", ignoreNullFields=False)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``, on any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Check whether the write to ``path`` completed. Partial output has no ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def are_outputs_up_to_date(spark: SparkSession, *paths: str) -> bool:
    """Check whether all outputs, given in dependency order, are complete and none is older than its upstream."""
    if not all(is_output_complete(spark, path) for path in paths):
        return False
    markers = [
        _get_filesystem_and_path(spark, f"{path}/{_SUCCESS_MARKER}") for path in paths
    ]
    modification_times = [
        fs.getFileStatus(marker).getModificationTime() for fs, marker in markers
    ]
    return modification_times == sorted(modification_times)


def list_completed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the completed outputs directly under ``folder``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )
