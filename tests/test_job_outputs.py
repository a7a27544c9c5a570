"""Tests for the side outputs that jobs write, and for how reruns update them."""

from bisect import bisect
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from lagwise.operators.windows import build_lag_windows
from lagwise.plans import assess, explore, prepare
from lagwise.settings import ExploreSettings
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import read_series
from lagwise.specs import sql_specs
from tests.compare import assert_same_rows, read_json_records, run_sql
from tests.odd_tables import START, holdout_pairs, readings, write_table


def test_preprocessing_saves_state_and_lists_short_series(spark, odd_tables, tmp_path):
    prepare.preprocess_run(spark, odd_tables, tmp_path)
    version = OutputFolder(spark, tmp_path).current()
    assert {path.name for path in Path(version.path("windows")).glob("split=*")} == {
        "split=train",
        "split=test",
    }
    assert (
        version.notes["settings"]["window_size"],
        version.notes["feature_names"][-1],
    ) == (15, "col_6_lag_1")
    assert sorted(row.n_rows for row in version.read("short_series").collect()) == [
        1,
        2,
        3,
        8,
        14,
        15,
    ]
    assert version.read("final_windows").count() == 6


def test_eda_report_applies_explore_settings(spark, odd_tables, tmp_path):
    explore.eda_report_run(
        spark,
        odd_tables,
        tmp_path,
        ExploreSettings("spearman", 0.9, max_lag=3, rolling_rows=2),
    )
    version = OutputFolder(spark, tmp_path).current()
    matrix = run_sql(sql_specs()["spearman_matrix"], odd_tables)
    assert_same_rows(version.read("spearman_matrix"), matrix)
    assert version.read("strong_correlations").dropna().count() == sum(
        matrix.to_pandas()["rho"].abs().round(9) >= 0.9
    )
    assert version.read("autocorrelation").agg({"lag": "max"}).first()[0] == 3
    assert (
        version.read("rolling_statistics").dropna().agg({"row_index": "min"}).first()[0]
        == 1
    )


def make_input_batches() -> list[list[tuple]]:
    """Split the readings at two mid-quarter cutoffs. The last batch also has a few late-arriving first-quarter rows."""
    cutoffs = [datetime(2024, 3, 20), datetime(2024, 5, 1)]
    batch_ids = [
        2 if row[0] % 50 == 0 else bisect(cutoffs, row[3]) for row in readings()
    ]
    return [
        [row for row, batch_id in zip(readings(), batch_ids) if batch_id == i]
        for i in range(3)
    ]


def test_incremental_windows_match_full_rebuild_after_each_batch(spark, tmp_path):
    table = KeyedTable(OutputFolder(spark, tmp_path / "out"), ["row_id"])
    columns = ["row_id", "features", "targets"]
    for part, rows in enumerate(make_input_batches()):
        write_table(tmp_path, "readings", rows, part)
        prepare.incremental_window_refresh(spark, tmp_path, tmp_path / "out")
        assert_same_rows(
            table.read().select(columns),
            build_lag_windows(read_series(spark, tmp_path)).select(columns),
        )


def test_series_repair_fixes_injected_defects(spark, tmp_path):
    hours = [*range(31), 30, 33, 34, 36.5, 100, 101, 102]
    values = [
        *[1.0, 2.0] * 5,
        1e6,
        *[2.0, 1.0] * 9,
        2.0,
        9.0,
        3.0,
        6.0,
        None,
        13.0,
        None,
        5.0,
        None,
    ]
    rows = [
        (n, 1, START + timedelta(hours=h), START, v, *[None] * 6)
        for n, (h, v) in enumerate(zip(hours, values))
    ]
    write_table(tmp_path, "readings", rows)
    repaired = (
        prepare.series_repair_run(spark, tmp_path, tmp_path / "out")
        .orderBy("ts")
        .toPandas()
    )
    assert list((repaired["ts"] - START) / timedelta(hours=1)) == [
        *range(36),
        36.5,
        100,
        101,
        102,
    ]
    assert list(repaired["segment_no"]) == [1] * 37 + [2] * 3
    assert list(repaired["col_1"][30:].fillna(-1)) == pytest.approx(
        [3, 4, 5, 6, 8, 10, 13, -1, 5, -1]
    )
    assert list(repaired.loc[10, ["col_1", "n_outliers", "n_filled"]]) == [2, 1, 1]
    quarantine = OutputFolder(spark, tmp_path / "out").current().read("quarantine")
    assert_same_rows(
        quarantine.select("row_id", "reason", "value"),
        [(10, "outlier", 1e6), (30, "superseded", None)],
    )


def test_window_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    assert not prepare.incremental_window_refresh(spark, odd_tables, tmp_path).isEmpty()
    assert prepare.incremental_window_refresh(spark, odd_tables, tmp_path).isEmpty()
    stored = KeyedTable(OutputFolder(spark, tmp_path), ["row_id"]).read()
    columns = ["row_id", "features", "targets"]
    assert_same_rows(
        stored.select(columns),
        build_lag_windows(read_series(spark, odd_tables)).select(columns),
    )


@pytest.fixture
def rerun_tables(tmp_path) -> Path:
    """Write a rerun of one run from the edge-case tables, with a different forecast and fewer holdout pairs."""
    write_table(
        tmp_path / "rerun",
        "forecast_runs",
        [(2, 2**33 + 10, 1, START, 50, None, ["a"], [7.0])],
    )
    write_table(
        tmp_path / "rerun",
        "holdout_pairs",
        [pair for pair in holdout_pairs() if pair[0:3:2] == (2, 1)],
    )
    return tmp_path / "rerun"


def test_rerun_replaces_only_its_own_metrics_report(
    spark, odd_tables, rerun_tables, tmp_path
):
    for data_dir in (odd_tables, rerun_tables):
        assess.evaluation_report(spark, data_dir, tmp_path / "out")
    reports = read_json_records(
        OutputFolder(spark, tmp_path / "out").current(), "metrics_reports"
    )
    columns = sorted(
        (report["run_id"], list(report["per_column"])) for report in reports
    )
    assert columns == [(1, ["a", "b, c"]), (2, ["a"]), (99, ["target_0"])]


def test_rerun_replaces_only_its_own_prediction_report(
    spark, odd_tables, rerun_tables, tmp_path
):
    for data_dir in (odd_tables, rerun_tables):
        assess.prediction_report_export(spark, data_dir, tmp_path / "out")
    reports = read_json_records(
        OutputFolder(spark, tmp_path / "out").current(), "prediction_reports"
    )
    by_row = {report["row_index"]: report for report in reports}
    assert len(reports) == 3 and by_row.keys() == {1, 51, 61}
    assert by_row[51]["summary"] == {
        "n_columns_predicted": 1,
        "column_names": ["a"],
        "values": [7.0],
    }
    assert by_row[1]["predictions"] == {"no readings": {"predicted_value": 5.0}}
