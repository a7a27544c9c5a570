"""Tests for converting input rows into training batches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from lagwise import BoostSettings, SeriesFrame, Settings
from lagwise.models import training
from tests.test_boosting import WINDOW

SETTINGS = Settings(WINDOW, boosting=BoostSettings(max_iter=2, max_depth=2))


def make_series(spark, rows: np.ndarray) -> SeriesFrame:
    return SeriesFrame.of(
        spark.createDataFrame(pd.DataFrame(rows, columns=list("abc")).reset_index()),
        ["index"],
    )


def train_first_model(series: SeriesFrame, values, weight) -> dict:
    return training.train_models(series, values, weight, lit(False), SETTINGS)[0, 1, 0]


def test_chunks_transfer_to_python_losslessly_as_text(spark):
    codes = np.arange(256, dtype=np.uint8)
    targets = np.append(np.linspace(-1, 1, 255), np.nan)
    chunk = 0, 0, codes.tobytes(), targets.tobytes(), b"", bytes(256)
    df = training._partition_chunks(
        spark.createDataFrame([chunk], training._to_ddl(training._CHUNK_FIELDS)), [256]
    )
    assert "binary" not in dict(df.dtypes).values()
    ((_, windows),) = training._iter_batches(df.collect(), [256], WINDOW)
    np.testing.assert_array_equal(windows.codes[:, 0], codes)
    np.testing.assert_array_equal(windows.residuals, targets[WINDOW:])
