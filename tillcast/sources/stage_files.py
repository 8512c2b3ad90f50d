"""Readers and writers for intermediate pipeline files: features as Latin-1 CSV and metrics as UTF-8 JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.features import FEATURE_TABLE_COLUMNS
from tillcast.sources.raw_files import ENCODING
from tillcast.workspace import get_overwrite_writer, save_report

# Maps each metric column to its JSON key.
SCORE_KEYS = {"mae": "MAE", "mape_pct": "MAPE(en %)", "rmse": "rmse"}

_CSV_DIALECT = {
    "header": True,
    "encoding": ENCODING,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_features_csv(features: DataFrame, path: str) -> None:
    """Overwrite the feature CSV, quoting all fields if there is a string key to preserve special characters."""
    has_string_column = any(data_type == "string" for _, data_type in features.dtypes)
    get_overwrite_writer(features).csv(path, quoteAll=has_string_column, **_CSV_DIALECT)


def read_features_csv(
    spark: SparkSession, path: str, key_fields: Sequence[str] = ()
) -> DataFrame:
    """Read a feature CSV whose leading columns are ``key_fields``, such as ``["state string"]``.

    The read fails if the header does not match the declared schema or a record is malformed.
    """
    fields = [
        *key_fields,
        *(f"{name} {data_type}" for name, data_type in FEATURE_TABLE_COLUMNS.items()),
    ]
    return spark.read.csv(
        path,
        schema=", ".join(fields),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )


def write_metrics_json(scores: DataFrame, path: str) -> None:
    """Overwrite the saved metrics with one JSON record per row."""
    save_report(scores.withColumnsRenamed(SCORE_KEYS), path)


def read_metrics_json(
    spark: SparkSession, path: str, key_fields: Sequence[str] = ()
) -> DataFrame:
    """Read saved metrics: the ``key_fields`` followed by ``mae``, ``mape_pct`` and ``rmse``."""
    fields = [*key_fields, *(f"`{key}` double" for key in SCORE_KEYS.values())]
    metrics_df = spark.read.json(path, schema=", ".join(fields), mode="FAILFAST")
    return metrics_df.withColumnsRenamed(
        {key: name for name, key in SCORE_KEYS.items()}
    )
