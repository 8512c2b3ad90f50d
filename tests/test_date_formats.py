"""Tests for parsing order dates in alternative formats. The malformed dates are synthetic test data."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows, collect_rows, read_json_output
from tests.tables import make_order_line, make_linear_sales_lines, write_tables
from tillcast.functions.dates import parse_date_as
from tillcast.plans.features import company_monthly_features
from tillcast.plans.ingest import normalize_order_dates
from tillcast.sources.stage_files import read_features_csv

VALID_DATES = {
    "3/4/2021": ("M/d/yyyy", date(2021, 3, 4)),
    "2020-02-29": ("yyyy-MM-dd", date(2020, 2, 29)),
    "0001-01-01": ("yyyy-MM-dd", date(1, 1, 1)),
    "1582-10-10": ("yyyy-MM-dd", date(1582, 10, 10)),
    "12/31/68": ("M/d/yy", date(2068, 12, 31)),
    "01/01/69": ("M/d/yy", date(1969, 1, 1)),
    "2/29/00": ("M/d/yy", date(2000, 2, 29)),
}
INVALID_DATES = "tbd| |2/30/21|2021-3-04|0000-01-01|1900-02-29|2021-03-04\n| 3/4/21|3/4/021|٣/4/21".split(
    "|"
)


def make_lines_with_dates(date_strings):
    return [
        make_order_line(index, 0, 1, order_date=text)
        for index, text in enumerate(date_strings)
    ]


def test_assigns_status_and_first_matching_format_to_every_line(spark, tmp_path):
    expected = {
        **{
            text: ("parsed", *format_and_date)
            for text, format_and_date in VALID_DATES.items()
        },
        **dict.fromkeys(INVALID_DATES, ("unreadable", None, None)),
        **dict.fromkeys([None, ""], ("missing", None, None)),
    }
    data_dir = write_tables(
        tmp_path / "tables", order_lines=make_lines_with_dates(expected) * 2
    )
    actual = normalize_order_dates(spark, data_dir, str(tmp_path)).collect()
    assert len(actual) == 2 * len(expected) and all(
        row[2:] == expected[row.date_text] for row in actual
    )
    report = {
        row["date_format"] or row["status"]: row["n_lines"]
        for row in read_json_output(tmp_path / "date_report")
    }
    assert report == {
        "M/d/yyyy": 2,
        "yyyy-MM-dd": 6,
        "M/d/yy": 6,
        "unreadable": 20,
        "missing": 4,
    }


def test_format_order_resolves_ambiguous_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_lines=make_lines_with_dates(
            ["3.4.2021", "3.14.2021", "3x4x2021", "20210304"]
        ),
    )
    actual = normalize_order_dates(
        spark, data_dir, date_formats=["d.M.yyyy", "M.d.yyyy", "yyyyMMdd"]
    ).collect()
    assert [row.order_date for row in sorted(actual)] == [
        date(2021, 4, 3),
        date(2021, 3, 14),
        None,
        date(2021, 3, 4),
    ]


def test_iso_dates_produce_same_features(spark, tmp_path):
    lines = make_linear_sales_lines(range(1, 3), 20)
    iso_lines = [
        {
            **row,
            "order_date": f"{datetime.strptime(row['order_date'], '%m/%d/%Y'):%Y-%m-%d}",
        }
        for row in lines
    ]
    expected = collect_rows(
        company_monthly_features(
            spark, write_tables(tmp_path / "usual", order_lines=lines)
        )
    )
    data_dir = write_tables(tmp_path / "iso", order_lines=iso_lines)
    assert len(expected) == 14
    assert_same_rows(
        company_monthly_features(spark, data_dir, ["yyyy-MM-dd"]), expected
    )
    normalize_order_dates(spark, data_dir, str(tmp_path))
    assert_same_rows(read_features_csv(spark, f"{tmp_path}/features"), expected)


def test_job_fails_if_no_date_can_be_parsed(spark, tmp_path):
    with pytest.raises(ValueError, match="No order date fits .* '04.03.2021'"):
        normalize_order_dates(
            spark,
            write_tables(
                tmp_path, order_lines=make_lines_with_dates(["04.03.2021", None])
            ),
        )


@pytest.mark.parametrize(
    "date_format", ["", "M/yyyy", "MMM d yyyy", "M/d/yyy", "yyyy-MM-dd HH", "d/d/yyyy"]
)
def test_rejects_unsupported_format(date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_date_as("text", date_format)
