"""Tests for the CLI, settings files and CSV input."""

import json
import re
from pathlib import Path

import numpy as np
import pytest

from lagwise import BoostSettings, Settings
from lagwise.cli import jobs, main
from lagwise.sources.csv_file import read_csv_series
from lagwise.sources.outputs import OutputFolder
from tests.compare import assert_same_rows


@pytest.fixture
def wave_csv(tmp_path) -> str:
    lines = [
        f"day {n},{np.sin(n / 3):.4f},{'NA' if n == 5 else n % 4},note"
        for n in range(300)
    ]
    (tmp_path / "wave.csv").write_text(
        "\n".join(["label,wave.height,beat,remark", *lines]), encoding="utf-8"
    )
    return str(tmp_path / "wave.csv")


def test_csv_row_order_is_preserved_across_input_splits(spark, wave_csv):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        series = read_csv_series(spark, wave_csv, expected_columns=3, index_column=0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (series.names, series.other_columns) == (("wave.height", "beat"), ["remark"])
    expected = [(n, None if n == 5 else float(n % 4)) for n in range(300)]
    assert_same_rows(series.indexed.to_frame().select("row_index", "beat"), expected)


def test_csv_forecast_and_predict_end_to_end(
    spark, wave_csv, tmp_path, a_task_per_model
):
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "out"
    settings_path.write_text(
        json.dumps({"preprocessing": {"window_size": 5}, "model": {"max_iter": 40}})
    )
    options = [
        "--csv",
        wave_csv,
        "--index-column",
        "0",
        "--settings",
        str(settings_path),
        "--output",
        str(output_dir),
    ]
    assert main(["forecast", *options]) == 0
    snapshot = OutputFolder(spark, output_dir).current()
    forecasts_df = snapshot.read("forecasts").select(
        "column_name", "row_index", "prediction"
    )
    assert_same_rows(
        forecasts_df,
        [("wave.height", 301, np.sin(100)), ("beat", 301, 0.0)],
        tolerance=0.15,
    )
    issues_df = snapshot.read("issues").select("check", "column_name")
    assert_same_rows(issues_df, [("non_numeric", "remark"), ("missing_values", "beat")])

    options = [
        "--csv",
        wave_csv,
        "--model",
        str(output_dir),
        "--confidence-level",
        "0.9",
    ]
    assert main(["predict", *options, "--output", str(tmp_path / "next")]) == 0
    predictions_df = OutputFolder(spark, tmp_path / "next").current().read("statuses")
    assert_same_rows(predictions_df.select(forecasts_df.columns), forecasts_df)
    assert all(
        row.margin_of_error == 1.645 * row.historical_rmse
        for row in predictions_df.collect()
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "other, message",
    [("b,a\n3,4\n", "headers differ"), ("a,b\n3,4,5\n", "record longer")],
)
def test_rejects_csv_files_with_mismatched_headers_or_extra_fields(
    spark, tmp_path, multi_line, other, message
):
    (tmp_path / "one.csv").write_text('a,b\n1,"2"\n7\n')
    (tmp_path / "two.csv").write_text(other)
    with pytest.raises(ValueError, match=message):
        read_csv_series(spark, tmp_path, multi_line=multi_line)
    single_file_series = read_csv_series(
        spark, tmp_path / "one.csv", multi_line=multi_line
    )
    assert_same_rows(
        single_file_series.to_frame().select("a", "b"), [(1.0, 2.0), (7.0, None)]
    )


@pytest.mark.parametrize(
    "options, message",
    [
        (["--expected-columns", "6"], "should have 6 data columns"),
        (["--csv", "absent"], "No such"),
    ],
)
def test_invalid_input_is_reported(spark, wave_csv, tmp_path, capsys, options, message):
    assert (
        main(
            ["forecast", "--csv", wave_csv, "--output", str(tmp_path / "out"), *options]
        )
        == 1
    )
    assert message in capsys.readouterr().err


def test_job_runs_by_name_and_writes_result(spark, odd_tables, tmp_path):
    assert (
        main(
            ["job", "crawl_calendar", "--tables", odd_tables, "--output", str(tmp_path)]
        )
        == 0
    )
    assert OutputFolder(spark, tmp_path).current().read("bad_requests").count() == 6
    assert (
        not OutputFolder(spark, tmp_path / "result")
        .current()
        .read("crawl_calendar")
        .isEmpty()
    )


def test_documentation_lists_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(jobs())


def test_settings_file_overrides_only_specified_defaults(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "settings.yaml"
    path.write_text(
        "preprocessing:\n  normalize: false\nmodel:\n  max_depth: 4\nlogging:\n  level: INFO\n"
    )
    assert Settings.from_file(str(path)) == Settings(
        15, False, 0.9, BoostSettings(max_depth=4)
    )
