"""Tests for export parsing against a row-by-row reference implementation built on Python's ``csv`` module."""

import calendar
import csv
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import expr, spark_partition_id

from tests.comparing import assert_same_rows, group_rows, collect_rows, run_sql
from tests.tables import (
    CSV_HEADER,
    export_files,
    read_rows,
    make_csv_record,
    write_tables,
)
from tillcast.plans import features_sql, ingest, stages
from tillcast.sources import exports
from tillcast.sources.raw_files import HEADER_NAMES
from tillcast.sources.tables import ORDER_LINE_COLUMNS, read_table
from tillcast.streaming.jobs import stream_export_ingest


def split(line):
    if line.count('"') % 2:
        raise csv.Error("a quote does not close")
    fields = next(csv.reader([line.replace("\r", "␍")], strict=True))
    return [field.replace("␍", "\r") for field in fields]


def parse_field(name, text):
    data_type = ORDER_LINE_COLUMNS[name]
    if text in ("", "NA", "N/A", "NULL", "NaN"):
        return None
    if name.endswith("_date"):
        try:
            month, day, year = map(
                int, re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text).groups()
            )
            return date(year, month, day)
        except (AttributeError, ValueError):
            return None
    if data_type == "string":
        return text
    if (
        data_type == "bigint"
        and re.fullmatch("-?[0-9]+", text)
        and abs(int(text)) < 2**63
    ):
        return int(text)
    if data_type != "bigint" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        if data_type == "double" and math.isfinite(float(text)):
            return float(text)
        if abs(Decimal(text)) < 10**14:
            return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    raise ValueError(f"{text} does not fit {data_type}")


def reference_read_exports(data_dir):
    """Return the validation report for each file and all accepted records."""
    reports, all_accepted = [], []
    for file in read_rows(data_dir, "export_files"):
        header_line, *data_lines = re.split("\r?\n", file["content"].decode("latin-1"))
        header = [name.strip('"') for name in header_line.split(",")]
        is_complete = all(header.count(name) == 1 for name in HEADER_NAMES.values())
        records, well_formed = [
            (line_no, line) for line_no, line in enumerate(data_lines, 2) if line
        ], []
        for line_no, line in records if is_complete else []:
            try:
                fields = dict(zip(header, split(line), strict=True))
                parsed = {
                    name: parse_field(name, fields[header_name])
                    for name, header_name in HEADER_NAMES.items()
                }
            except (csv.Error, ValueError):
                continue
            well_formed.append(
                {"file_name": file["file_name"], "line_no": line_no, **parsed}
            )
        accepted = [row for row in well_formed if row["order_date"]]
        all_accepted += accepted
        reports.append(
            {
                "file_name": file["file_name"],
                "is_complete": is_complete,
                "missing_columns": ",".join(
                    sorted(set(HEADER_NAMES.values()) - set(header))
                ),
                "n_records": len(records),
                "n_malformed": len(records) - len(well_formed) if is_complete else 0,
                "n_bad_date": len(well_formed) - len(accepted),
                "n_accepted": len(accepted),
                "first_date": min(
                    (row["order_date"] for row in accepted), default=None
                ),
                "last_date": max((row["order_date"] for row in accepted), default=None),
            }
        )
    return reports, all_accepted


def test_validation_report(spark, data_dir):
    assert_same_rows(
        ingest.validate_export_files(spark, data_dir),
        reference_read_exports(data_dir)[0],
    )


def test_records_are_loaded_or_quarantined_exactly_once_after_rerun(
    spark, data_dir, tmp_path
):
    reports, accepted = reference_read_exports(data_dir)
    ingest.ingest_order_export(spark, data_dir, str(tmp_path))
    assert_same_rows(
        ingest.ingest_order_export(spark, data_dir, str(tmp_path)), accepted
    )
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/records/outcome=quarantined")
    )
    record_keys = [(row["file_name"], row["line_no"]) for row in quarantined + accepted]
    assert (
        len(record_keys)
        == len(set(record_keys))
        == sum(report["n_records"] for report in reports)
    )
    assert all(row["reason"] and row["line"] for row in quarantined)
    rejected_df = spark.read.parquet(
        f"{tmp_path}/records/outcome=rejected_file"
    ).select("file_name", "missing_columns")
    incomplete = [
        (report["file_name"], report["missing_columns"])
        for report in reports
        if not report["is_complete"]
    ]
    assert sorted(rejected_df.collect()) == sorted(incomplete)


def test_quarantine_reports_rejection_reason(spark, tmp_path):
    # Synthetic test records; all but the last are deliberately malformed.
    records = [
        make_csv_record(city='"Open'),
        make_csv_record() + ",",
        make_csv_record(quantity="two"),
        make_csv_record(order_date="tbd"),
        make_csv_record(),
    ]
    files = export_files(
        {"a.csv": "\n".join([CSV_HEADER, *records]), "b.csv": "Sales\n1"}
    )
    parsed_df = exports.parse_lines(
        read_table(spark, write_tables(tmp_path, export_files=files), "export_files")
    )
    reasons = [
        row.reason
        for row in parsed_df.filter("line_no > 1")
        .orderBy("file_name", "line_no")
        .collect()
    ]
    assert reasons == [
        "broken_quote",
        "wrong_field_count",
        "bad_number",
        "bad_order_date",
        None,
        "incomplete_file",
    ]


def test_preprocess_export_to_features(spark, data_dir, tmp_path):
    _, accepted = reference_read_exports(data_dir)
    lines = [
        {**row, "order_date": f"{row['order_date']:%m/%d/%Y}", "ship_date": None}
        for row in accepted
    ]
    expected = run_sql(
        features_sql.COMPANY_MONTHLY_FEATURES,
        write_tables(tmp_path / "lines", order_lines=lines),
    )
    assert_same_rows(
        stages.preprocess_export_to_features(spark, data_dir, str(tmp_path)),
        expected.to_pylist(),
    )
    (part_file,) = (tmp_path / "features").glob("part-*.csv")
    assert part_file.read_text("latin-1").splitlines()[0] == ",".join(
        expected.schema.names
    )


def test_stream_export_ingest(spark, data_dir):
    def get_month_end(day):
        return day.replace(day=calendar.monthrange(day.year, day.month)[1])

    lines = [
        {**row, "month_end": get_month_end(row["order_date"])}
        for row in reference_read_exports(data_dir)[1]
    ]
    expected = [
        {
            "month_end": month,
            "sub_category": category,
            "n_records": len(rows),
            "quantity": sum(row["quantity"] or 0 for row in rows),
            "sales": float(sum(row["sales"] or 0 for row in rows)),
        }
        for (month, category), rows in group_rows(
            lines, "month_end", "sub_category"
        ).items()
    ]
    assert_same_rows(stream_export_ingest(spark, data_dir), expected)


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark, tmp_path):
    text = "\n".join(
        [
            CSV_HEADER,
            *(make_csv_record(row_id=str(line_no)) for line_no in range(2, 30_001)),
        ]
    )
    files_df = read_table(
        spark,
        write_tables(tmp_path, export_files=export_files({"huge.csv": text})),
        "export_files",
    )
    counts_df = (
        exports.parse_lines(files_df)
        .groupBy(spark_partition_id())
        .agg(expr("count_if(row_id = line_no) AS n"))
    )
    partition_sizes = [row.n for row in counts_df.collect()]
    assert sum(partition_sizes) == 29_999 and max(partition_sizes) < 30_000 / 4
