"""Ingestion jobs: load and validate the web shop's CSV exports, and normalize order date formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tillcast.functions.dates import KNOWN_DATE_FORMATS, parse_first_matching_format
from tillcast.operators.features import SOURCE_COLUMNS, monthly_features
from tillcast.sources.exports import load_exports, build_validation_report
from tillcast.sources.stage_files import write_features_csv
from tillcast.sources.tables import COMPANY_KEYS, read_order_lines, read_table
from tillcast.workspace import resolve_job_folder, materialize, save_report, save_table

MISSING = "missing"
PARSED = "parsed"
UNREADABLE = "unreadable"


def ingest_order_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw exports into a typed order-line table, quarantining invalid files and records.

    Output is written under ``records``. Each record is either accepted or quarantined with its file, line and
    rejection reason, and files with missing columns are listed. Duplicate records and resent files are not
    deduplicated. A rerun overwrites the output.
    """
    path = f"{resolve_job_folder(spark, 'ingest', output_dir)}/records"
    return load_exports(read_table(spark, data_dir, "export_files"), path)


def validate_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each export file's missing columns and the number of records that ingestion would reject."""
    report = build_validation_report(read_table(spark, data_dir, "export_files"))
    return save_table(
        report,
        f"{resolve_job_folder(spark, 'validation', output_dir)}/validation_report",
    )


def _parse_order_dates(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse ``order_date``, keeping the raw string as ``date_text`` and adding ``status`` and ``date_format``."""
    date_text = col("date_text")
    parsed_date, date_format = parse_first_matching_format(date_text, formats)
    status = (
        when(isnotnull("date_format"), PARSED)
        .when(date_text != "", UNREADABLE)
        .otherwise(MISSING)
    )
    renamed = lines.withColumnRenamed("order_date", "date_text")
    return renamed.withColumns(
        {"date_format": date_format, "order_date": parsed_date}
    ).withColumn("status", status)


def normalize_order_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = KNOWN_DATE_FORMATS,
) -> DataFrame:
    """Parse each order date with the first matching format, flagging failures so no line is silently dropped.

    Writes line counts per status and format to ``date_report``, and company-wide features of all parsed lines to
    ``features``. Raises ``ValueError`` after writing the report if there are non-empty dates but none can be parsed.
    """
    job_dir = resolve_job_folder(spark, "order_dates", output_dir)
    lines = read_order_lines(spark, data_dir, "row_id", *SOURCE_COLUMNS)
    agg_exprs = [
        count("*").alias("n_lines"),
        *(F.sum(name).alias(name) for name in ("sales", "quantity")),
    ]
    daily_totals = materialize(
        _parse_order_dates(
            lines.groupBy("order_date", "sub_category").agg(*agg_exprs), date_formats
        )
    )
    report = daily_totals.groupBy("status", "date_format").agg(
        F.sum("n_lines").alias("n_lines"), F.min("date_text").alias("example")
    )
    save_report(report, f"{job_dir}/date_report")
    examples = dict(report.select("status", "example").collect())
    if UNREADABLE in examples and PARSED not in examples:
        raise ValueError(
            f"No order date fits {' or '.join(date_formats)}. One reads {examples[UNREADABLE]!r}."
        )
    write_features_csv(
        monthly_features(daily_totals, COMPANY_KEYS), f"{job_dir}/features"
    )
    return _parse_order_dates(lines, date_formats).select(
        "row_id", "date_text", "status", "date_format", "order_date"
    )
