"""Tests for running jobs directly on CSV and JSON directories and through the CLI."""

import json

import pytest

from tests.comparing import assert_same_rows, collect_rows, read_json_output
from tests.tables import (
    CSV_HEADER,
    make_linear_sales_lines,
    make_csv_record,
    write_tables,
)
from tillcast import cli
from tillcast.models.settings import BoostingSettings
from tillcast.operators.columns import MissingColumns
from tillcast.plans import features, ingest, stages
from tillcast.sources.settings import load_settings
from tillcast.sources.tables import read_order_lines

SETTINGS = {
    "n_estimators": 3,
    "learning_rate": 0.5,
    "max_depth": 2,
    "random_state": 1,
    "result_graphname": "été.png",
}


def write_lines(folder, relative_path, lines, line_end="\n", encoding="latin-1"):
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (folder / relative_path).write_bytes(line_end.join([*lines, ""]).encode(encoding))
    return str(folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("table", ["order_lines", "export_files"])
def test_csv_readers_preserve_accents_and_quotes(spark, tmp_path, table, line_end):
    fields = {
        "product_name": '"café, 36"" x"',
        "state": " Île ",
        "city": "NA",
        "discount": "N/A",
        "profit": "1.5",
    }
    data_dir = write_lines(
        tmp_path,
        f"{table}/orders.csv",
        [CSV_HEADER, make_csv_record(**fields)],
        line_end,
    )
    reader = read_order_lines if table == "order_lines" else ingest.ingest_order_export
    assert reader(spark, data_dir).select(*fields).collect() == [
        ('café, 36" x', " Île ", None, None, 1.5)
    ]


def test_features_match_across_parquet_trusted_csv_and_exports(spark, tmp_path):
    lines = make_linear_sales_lines(range(1, 3), 20)
    expected = collect_rows(
        features.company_monthly_features(
            spark, write_tables(tmp_path / "typed", order_lines=lines)
        )
    )
    csv_lines = [
        CSV_HEADER,
        *(
            make_csv_record(**{name: str(value) for name, value in row.items()})
            for row in lines
        ),
    ]
    assert_same_rows(
        features.company_monthly_features(
            spark, write_lines(tmp_path, "order_lines/a.csv", csv_lines)
        ),
        expected,
    )
    assert_same_rows(
        stages.preprocess_export_to_features(
            spark, write_lines(tmp_path, "export_files/a.csv", csv_lines)
        ),
        expected,
    )


def test_trusted_csv_requires_all_columns(spark, tmp_path):
    with pytest.raises(MissingColumns, match="Sub-Category"):
        read_order_lines(
            spark,
            write_lines(
                tmp_path,
                "order_lines/a.csv",
                [CSV_HEADER.replace("Sub-Category", "Kind"), make_csv_record()],
            ),
        )


def test_settings_name_is_derived_from_filename(spark, tmp_path):
    data_dir = write_lines(
        tmp_path,
        "model_settings/default.json",
        [json.dumps(SETTINGS, indent=2)],
        encoding="utf-8",
    )
    assert load_settings(spark, data_dir) == BoostingSettings(**SETTINGS)


def test_cli_runs_job_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "run_all_stages",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--run-id",
            "nightly",
        ]
    )
    assert "baseline_mae" in capsys.readouterr().out
    (scores,) = read_json_output(tmp_path / "nightly" / "scores")
    assert spark.read.parquet(f"{tmp_path}/result").first().mae == scores["MAE"]


def test_cli_exposes_job_parameters_as_options(spark, awkward_dir, tmp_path, capsys):
    dir_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    cli.main(["top_states_by_lines", *dir_args, "--n", "2"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2

    fit_args = [
        "fit_pooled_boosted_model",
        *dir_args,
        "--run-id",
        "small",
        "--settings",
        f"{tmp_path}/settings.json",
    ]
    write_lines(tmp_path, "settings.json", [json.dumps(SETTINGS)])
    cli.main([*fit_args, "--max-bins", "8"])
    assert (
        read_json_output(tmp_path / "small" / "manifest")[0].items()
        >= {**SETTINGS, "max_bins": 8}.items()
    )

    write_lines(tmp_path, "settings.json", [json.dumps({**SETTINGS, "max_depth": 0})])
    with pytest.raises(SystemExit):
        cli.main(fit_args)
    assert "max_depth must be" in capsys.readouterr().err
