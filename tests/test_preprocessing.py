"""Tests for scaling, lag windows and train/test splits on a simple six-column table."""

import numpy as np
import pandas as pd
import pytest

from lagwise import SeriesFrame, Settings
from lagwise.operators import windows
from lagwise.operators.preprocess import Preprocessed
from lagwise.operators.scaling import Scaler
from lagwise.sources.outputs import OutputFolder
from tests.compare import assert_same_rows

COLUMNS = [f"col_{number}" for number in range(1, 7)]


def noise(n_rows: int) -> pd.DataFrame:
    return pd.DataFrame(
        np.random.default_rng(5).normal(np.arange(10, 70, 10), size=(n_rows, 6)),
        columns=COLUMNS,
    )


def as_series(spark, pdf: pd.DataFrame) -> SeriesFrame:
    return SeriesFrame.of(
        spark.createDataFrame(pdf.reset_index().iloc[::-1]), order_by=["index"]
    )


def values(series: SeriesFrame) -> np.ndarray:
    return series.to_frame().toPandas().sort_values("index")[COLUMNS].to_numpy()


def test_scaling_maps_to_unit_range_and_is_invertible(spark):
    series = as_series(spark, noise(100))
    scaler = Scaler.fit(series)
    scaled = values(scaler.transform(series))
    assert (
        scaled.shape == (100, 6)
        and (scaled.min(axis=0) == 0).all()
        and (scaled.max(axis=0) == 1).all()
    )
    np.testing.assert_allclose(
        values(scaler.inverse_transform(scaler.transform(series))),
        noise(100),
        rtol=1e-13,
    )


def test_disabled_scaler_leaves_values_unchanged(spark):
    series = as_series(spark, noise(20))
    assert (
        values(Scaler.fit(series, enabled=False).transform(series))
        == noise(20).to_numpy()
    ).all()


@pytest.mark.parametrize(
    "n_rows, settings, n_train, n_test",
    [
        (100, Settings(), 76, 9),
        (200, Settings(window_size=10, train_split=0.8), 152, 38),
        (100, Settings(train_split=1.0), 85, 0),
        (16, Settings(), 0, 1),
        (15, Settings(), 0, 0),
    ],
)
def test_windows_contain_preceding_rows_and_are_split_chronologically(
    spark, n_rows, settings, n_train, n_test
):
    pdf, size = noise(n_rows), settings.window_size
    scaled = ((pdf - pdf.min()) / (pdf.max() - pdf.min())).to_numpy()
    expected = [
        (i, scaled[i - size : i].ravel().tolist(), scaled[i].tolist())
        for i in range(size, n_rows)
    ]
    preprocessed = Preprocessed.fit(as_series(spark, pdf), settings)
    assert len(expected) == n_train + n_test
    assert_same_rows(
        preprocessed.train.select("row_index", "features", "targets"),
        expected[:n_train],
    )
    assert_same_rows(
        preprocessed.test.select("row_index", "features", "targets"), expected[n_train:]
    )
    final_windows = preprocessed.final_windows.select("next_row_index", "features")
    assert_same_rows(final_windows, [(n_rows + 1, scaled[-size:].ravel().tolist())])


def test_feature_names_start_with_oldest_lag():
    names = windows.feature_names(COLUMNS)
    assert (len(names), names[0], names[1], names[-1]) == (
        90,
        "col_1_lag_15",
        "col_2_lag_15",
        "col_6_lag_1",
    )


def test_saved_state_resolves_columns_by_name(spark, tmp_path):
    pdf = noise(30)
    folder = OutputFolder(spark, tmp_path)
    settings = Settings(window_size=4, train_split=0.5)
    with folder.publish() as draft:
        fitted = Preprocessed.fit(as_series(spark, pdf), settings).save(draft)
    loaded = Preprocessed.load(
        folder.current(), as_series(spark, pdf[COLUMNS[::-1]].assign(extra=1.0))
    )
    assert loaded.settings == settings
    assert_same_rows(
        loaded.windows.select("row_index", "features"),
        fitted.windows.select("row_index", "features"),
    )
    with pytest.raises(ValueError, match="lacks the columns .'col_3'."):
        Preprocessed.load(folder.current(), as_series(spark, pdf.drop(columns="col_3")))


def test_loading_unfitted_scaler_raises(spark, tmp_path):
    with OutputFolder(spark, tmp_path).publish() as empty_version:
        pass
    with pytest.raises(ValueError, match="must be fitted"):
        Scaler.load(empty_version)


def test_value_columns_default_to_numeric_columns(spark):
    df = spark.createDataFrame(
        [], "t int, `a.b` float, note string, n decimal(5,1), flag boolean"
    )
    assert SeriesFrame.of(df, ["t"]).names == ("a.b", "n")
    with pytest.raises(ValueError, match="no numeric value column"):
        SeriesFrame.of(df.select("t", "note"), ["t"])
