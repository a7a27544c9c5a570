"""Tests for the model jobs: check counts and baselines against pandas, and holdout accuracy against the baselines."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lagwise import BoostSettings, Settings
from lagwise.models.pooled import ColumnModels
from lagwise.operators.preprocess import Preprocessed
from lagwise.operators.windows import feature_names
from lagwise.plans import draw_forecast
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import read_series
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_tables import read_rows, readings, write_table

pytestmark = pytest.mark.usefixtures("a_task_per_model")

COLUMN_KEYS = ["series_id", "column_name"]
FAST_SETTINGS = Settings(boosting=BoostSettings(max_iter=3, max_depth=2))


def target_cells(
    data_dir, window_size: int = 15, train_split: float = 0.9
) -> pd.DataFrame:
    """Return one row per window and non-null target."""
    parts = []
    for key, frame in brute_force.read_series_frames(data_dir).items():
        windows = max(len(frame) - window_size, 0)
        for name, scaled in brute_force.scaled(frame).items():
            cells = (
                pd.DataFrame({"actual": frame[name], "scaled": scaled})
                .iloc[window_size:]
                .reset_index()
            )
            span = frame[name].max() - frame[name].min() or 1.0
            labels = {
                "series_id": key,
                "column_name": name,
                "span": span,
                "window": range(windows),
                "windows": windows,
            }
            parts.append(
                cells.assign(**labels, n_training=int(windows * train_split)).dropna()
            )
    cells = pd.concat(parts, ignore_index=True)
    return cells.assign(training=cells["window"] < cells["n_training"])


def holdout_baselines(cells: pd.DataFrame) -> pd.DataFrame:
    """Return the train/test counts, value range and training-mean baseline RMSE per series column with a holdout."""
    train_stats = (
        cells[cells["training"]]
        .groupby(COLUMN_KEYS)["actual"]
        .agg(n_train="size", guess="mean")
    )
    test = cells[~cells["training"]].join(train_stats, on=COLUMN_KEYS)
    grouped = test.assign(squared=(test["actual"] - test["guess"]) ** 2).groupby(
        COLUMN_KEYS
    )
    counts = grouped.agg(
        n_train=("n_train", "first"), n_test=("actual", "size"), span=("span", "first")
    )
    return counts.assign(baseline_rmse=grouped["squared"].mean() ** 0.5)


def pooled_scaled_rmse(rmse: pd.Series, expected: pd.DataFrame) -> float:
    valid = expected.dropna()
    return (
        np.average((rmse[valid.index] / valid["span"]) ** 2, weights=valid["n_test"])
        ** 0.5
    )


def indexed(df, keys) -> pd.DataFrame:
    return df.toPandas().set_index(keys, verify_integrity=True).sort_index()


def columns_with_values(data_dir, min_rows: int) -> dict:
    frames = brute_force.read_series_frames(data_dir).items()
    return {
        (key, name): frame[name]
        for key, frame in frames
        for name in frame.dropna(axis=1, how="all")
        if len(frame) >= min_rows
    }


def test_holdout_does_not_leak_into_training(spark, odd_tables, tmp_path):
    holdout_ids = set(target_cells(odd_tables).query("not training")["row_id"])
    corrupted_rows = [
        (*row[:4], *[1e6] * 6, None) if row[0] in holdout_ids else row
        for row in readings()
    ]
    write_table(tmp_path, "readings", corrupted_rows)
    unscaled = Settings(use_scaling=False, boosting=FAST_SETTINGS.boosting)
    original, altered = (
        ColumnModels.train(Preprocessed.fit(read_series(spark, folder), unscaled))
        for folder in (odd_tables, tmp_path)
    )
    assert original.models == altered.models


def test_draw_forecast(spark, any_tables):
    latest = {}
    for record in sorted(
        read_rows(any_tables, "draws"),
        key=lambda record: (record["saved_at"], record["record_id"]),
    ):
        if record["game"] is not None and (
            day := brute_force.parse_strict_date(record["date_text"])
        ):
            latest[record["game"], day] = (record["winning_numbers"] or [])[:6]
    valid_draws = {
        key: list(map(int, balls))
        for key, balls in latest.items()
        if sum(bool(b and b.isdigit() and len(b) < 10) for b in balls) == 6
    }
    expected = []
    for game, slots in pd.DataFrame(valid_draws).T.sort_index().groupby(level=0):
        split = 15 + int(0.9 * (len(slots) - 15))
        errors = ((slots[split:] - slots[15:split].mean()) ** 2).mean() ** 0.5
        expected += [
            (game, slot + 1, len(slots) + 1, len(slots) - split, errors[slot])
            for slot in slots
            if len(slots) >= 17
        ]
    result = draw_forecast.draws_to_forecast_run(spark, any_tables)
    assert_same_rows(
        result.select("game", "slot", "row_index", "n_test", "baseline_rmse"), expected
    )
    errors = result.toPandas()
    model_mse, baseline_mse = (
        np.average(errors[name] ** 2, weights=errors["n_test"])
        for name in ("historical_rmse", "baseline_rmse")
    )
    assert model_mse <= 1.25**2 * baseline_mse


def test_page_forecast_resumes_from_failed_stage(spark, odd_tables, tmp_path):
    with pytest.raises(ValueError, match="must be trained"):
        draw_forecast.pages_to_forecast_run(
            spark, odd_tables, tmp_path, Settings(window_size=500)
        )
    result = draw_forecast.pages_to_forecast_run(
        spark, odd_tables, tmp_path, FAST_SETTINGS
    )
    assert [
        OutputFolder(spark, tmp_path / stage).current().number
        for stage in ("crawl", "store", "forecast")
    ] == [1, 1, 1]
    stored_draws = OutputFolder(spark, tmp_path / "store").current().read("draws")
    assert {row.origin for row in stored_draws.collect()} == {"log", "file", "page"}
    log_only_forecast = draw_forecast.draws_to_forecast_run(
        spark, odd_tables, settings=FAST_SETTINGS
    ).first()
    assert result.where("game = 'Pick'").first().row_index > log_only_forecast.row_index
