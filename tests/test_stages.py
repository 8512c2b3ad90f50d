"""Tests for the two-stage pipeline, its settings and its intermediate files."""

import json
import random

import pytest

from tests import by_hand
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    read_json_output,
)
from tests.tables import (
    make_order_line,
    make_linear_sales_lines,
    read_rows,
    write_tables,
)
from tillcast.models.settings import BoostingSettings, InvalidSettings, parse_settings
from tillcast.plans import features, stages
from tillcast.sources.settings import load_settings

VALID_SETTINGS = {
    "n_estimators": 5,
    "learning_rate": 1,
    "max_depth": 30,
    "random_state": -3,
    "result_graphname": "",
}


def test_parse_settings_ignores_extra_fields():
    assert parse_settings(
        json.dumps({**VALID_SETTINGS, "remark": [1]})
    ) == BoostingSettings(5, 1.0, 30, -3, "")


@pytest.mark.parametrize(
    ("field", "value"),
    [
        *(("n_estimators", value) for value in (0, 2.5, "5", True, None)),
        *(("learning_rate", value) for value in (0, 1.01, "0.1")),
        *(("max_depth", value) for value in (0, 31)),
        ("random_state", 0.5),
        ("result_graphname", 1),
    ],
)
def test_parse_settings_reports_invalid_field(field, value):
    with pytest.raises(InvalidSettings, match=field):
        parse_settings(json.dumps({**VALID_SETTINGS, field: value}))


# Synthetic settings documents that are deliberately invalid.
@pytest.mark.parametrize(
    "body",
    [
        "",
        "null",
        "{}",
        json.dumps(VALID_SETTINGS)[:-1],
        json.dumps(VALID_SETTINGS) + "}",
        "[" * 100_000,
    ],
)
def test_invalid_or_missing_settings_fall_back_to_defaults(spark, tmp_path, body):
    data_dir = write_tables(
        tmp_path, model_settings=[{"settings_name": "default", "body": body}]
    )
    for name in ("default", "absent"):
        assert load_settings(spark, data_dir, name) == BoostingSettings(
            3500, 0.03, 19, 42
        )


def test_feature_checkpoint_round_trips_all_latin1_characters(spark, tmp_path):
    states = [text for code in range(256) for text in (chr(code), f"a{chr(code)}b")] + [
        "\r\n",
        '""',
        "null",
        '\\"',
    ]
    lines = [
        make_order_line(0, month, 1 / 3, state=state)
        for state in [*states, "Łódź"]
        for month in range(7)
    ]
    data_dir = write_tables(tmp_path / "tables", order_lines=lines)
    features.state_feature_checkpoint(spark, data_dir, str(tmp_path))
    feature_rows = features.state_feature_checkpoint(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert sorted(row.state for row in feature_rows) == sorted(states)
    assert read_json_output(tmp_path / "unwritable_states") == [
        {"state": "Łódź", "n_lines": 7}
    ]
    assert any(
        b'"a\xe9b"' in part_file.read_bytes()
        for part_file in (tmp_path / "features").glob("part-*")
    )


def test_model_stage_saves_prediction_scores(spark, sample_dir, tmp_path):
    predictions = collect_rows(
        stages.forecast_from_saved_features(spark, sample_dir, str(tmp_path)).orderBy(
            "month_end"
        )
    )
    features_pdf = (
        features.company_monthly_features(spark, sample_dir)
        .orderBy("month_end")
        .toPandas()
    )
    n_train = len(features_pdf) - len(features_pdf) // 7
    assert [(row["n_train"], row["actual"]) for row in predictions] == [
        (n_train, sales) for sales in features_pdf.sales[n_train:]
    ]
    assert (
        by_hand.scores(predictions)["MAE"]
        < (features_pdf.sales[n_train:] - features_pdf.sales[:n_train].median())
        .abs()
        .mean()
    )
    assert_same_rows(
        read_json_output(tmp_path / "scores"), [by_hand.scores(predictions)]
    )


def test_run_resumed_without_exports_matches_uninterrupted_run(
    spark, sample_dir, tmp_path
):
    (full_run,) = stages.run_all_stages(
        spark, sample_dir, str(tmp_path), "unbroken"
    ).collect()
    assert full_run.mae <= full_run.rmse and full_run.mae < full_run.baseline_mae

    stages.Run.named(spark, str(tmp_path), "stopped").resume(
        sample_dir, stop_after_features=True
    )
    # Simulate a partially written output.
    (tmp_path / "stopped" / "scores").mkdir()
    (tmp_path / "stopped" / "scores" / "part-0.json").write_text('{"MAE": 1')
    no_exports_dir = write_tables(
        tmp_path / "tables", model_settings=read_rows(sample_dir, "model_settings")
    )
    resumed_rows = collect_rows(
        stages.resume_run_from_checkpoint(
            spark, no_exports_dir, str(tmp_path), "stopped"
        )
    )
    test_rows = [row for row in resumed_rows if row["role"] == "test"]
    assert (len(resumed_rows) - len(test_rows), len(test_rows)) == (
        full_run.n_train,
        full_run.n_test,
    )
    assert sum(row["actual"] for row in test_rows) == pytest.approx(
        full_run.actual_total
    )
    assert by_hand.scores(test_rows)["MAE"] == pytest.approx(full_run.mae)
    assert read_json_output(tmp_path / "stopped" / "scores") == read_json_output(
        tmp_path / "unbroken" / "scores"
    )

    mtimes_before = get_file_mtimes(tmp_path / "stopped")
    assert_same_rows(
        stages.resume_run_from_checkpoint(
            spark, no_exports_dir, str(tmp_path), "stopped"
        ),
        resumed_rows,
    )
    assert get_file_mtimes(tmp_path / "stopped") == mtimes_before


def test_resume_rebuilds_partially_written_features(spark, awkward_dir, tmp_path):
    # Simulate a truncated feature file.
    (tmp_path / "run" / "features").mkdir(parents=True)
    (tmp_path / "run" / "features" / "part-0.csv").write_text("month_end,qty_")
    assert (
        stages.resume_run_from_checkpoint(
            spark, awkward_dir, str(tmp_path), "run"
        ).count()
        == 64
    )


def test_interrupted_rerun_discards_stale_scores(
    spark, awkward_dir, sample_dir, tmp_path
):
    (previous_run,) = stages.run_all_stages(
        spark, awkward_dir, str(tmp_path), "run"
    ).collect()
    stages.Run.named(spark, str(tmp_path), "run").preprocess(sample_dir)
    test_rows = collect_rows(
        stages.resume_run_from_checkpoint(
            spark, sample_dir, str(tmp_path), "run"
        ).where("role = 'test'")
    )
    assert_same_rows(
        read_json_output(tmp_path / "run" / "scores"), [by_hand.scores(test_rows)]
    )
    assert by_hand.scores(test_rows)["MAE"] != pytest.approx(previous_run.mae)


def test_fixed_settings_backtest_reports_folds_and_saves_predictions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", order_lines=make_linear_sales_lines(range(3, 4), 48)
    )
    folds_pdf = (
        stages.backtest_fixed_settings(spark, data_dir, str(tmp_path))
        .orderBy("fold")
        .toPandas()
    )
    assert list(folds_pdf.n_train) == [6, 12, 18, 24, 30, 36] and set(
        folds_pdf.n_test
    ) == {6}
    assert list(folds_pdf.mean_rmse) == pytest.approx([folds_pdf.rmse.mean()] * 6)
    assert folds_pdf.mae.mean() < folds_pdf.baseline_mae.mean()
    predictions = collect_rows(spark.read.parquet(f"{tmp_path}/predictions"))
    assert by_hand.scores(predictions)["MAE"] == pytest.approx(folds_pdf.mae[5])


def test_fixed_settings_backtest_beats_median_baseline_on_sample_data(
    spark, sample_dir
):
    folds_pdf = stages.backtest_fixed_settings(spark, sample_dir).toPandas()
    assert (
        len(folds_pdf) == 6
        and folds_pdf.mae.mean() < 0.5 * folds_pdf.baseline_mae.mean()
    )


def test_extra_sub_category_becomes_feature_regardless_of_name(spark, tmp_path):
    # Use random 0/1 values so that neither lags nor seasonality can proxy for the fifth sub-category's quantity.
    rng = random.Random(1)
    quantities = [rng.randrange(2) for _ in range(48)]

    def run_backtest(name):
        extra_lines = [
            make_order_line(0, month, 10**6 * qty, sub_category=name, quantity=qty)
            for month, qty in enumerate(quantities)
        ]
        settings = [{"settings_name": "default", "body": json.dumps(VALID_SETTINGS)}]
        tables = {
            "order_lines": make_linear_sales_lines(range(1, 2), 48) + extra_lines,
            "model_settings": settings,
        }
        return collect_rows(
            stages.backtest_all_categories(
                spark, write_tables(tmp_path / name, **tables), str(tmp_path)
            )
        )

    predictions = run_backtest("Wardrobes")
    assert {
        (row["fold"], row["n_train"], row["n_features"]) for row in predictions
    } == {(f, 6 * f, 14) for f in range(1, 7)}
    last_fold_scores = by_hand.scores([row for row in predictions if row["fold"] == 6])
    assert last_fold_scores["MAE"] < 10**4
    assert_same_rows(read_json_output(tmp_path / "scores"), [last_fold_scores])
    assert_same_rows(run_backtest("tables.` é"), predictions)


def test_all_categories_backtest_beats_median_baseline(spark, sample_dir):
    predictions = collect_rows(stages.backtest_all_categories(spark, sample_dir))
    pivot_pdf = features.pivot_all_categories(spark, sample_dir).toPandas()
    monthly_pdf = pivot_pdf.groupby("month_end").agg(
        {"quantity": "sum", "month_sales": "max"}
    )[6:]
    assert len(predictions) == 6 * (len(monthly_pdf) // 7)
    for row in predictions:
        assert (row["quantity"], row["actual"]) == tuple(
            monthly_pdf.loc[row["month_end"]]
        )
        assert row["n_features"] == pivot_pdf.sub_category.nunique() + 9
    baseline = [
        {**row, "predicted": monthly_pdf.month_sales[: row["n_train"]].median()}
        for row in predictions
    ]
    assert by_hand.scores(predictions)["MAE"] < 0.7 * by_hand.scores(baseline)["MAE"]
