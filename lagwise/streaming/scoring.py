"""Streaming jobs that maintain the latest window and forecast for each series.

The state of a series is its *tail*: its row count, min/max values and last rows. Each batch is aggregated
into tails before the shuffle and merged with the stored state, so a skewed series cannot overload one task
and late rows are still ordered by event time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    least,
    reverse,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from lagwise.models.forecaster import Forecaster, unpivot_predictions
from lagwise.operators.series import SeriesFrame
from lagwise.operators.windows import series_lengths, get_series_tails, tail_features
from lagwise.settings import WINDOW_SIZE, Settings
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import as_series, read_series, stream_table
from lagwise.streaming.runner import run_stream, read_stored_rows


def stream_final_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Maintain the ``windows`` table with each series' latest window, scaled by its running min and max."""
    folder = OutputFolder(spark, output_dir)
    table = KeyedTable(folder.child("windows"), ["series_id"])

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        window_columns = {
            "last_ts": element_at("last_rows", -1)["ts"],
            "features": when(col("n_rows") >= window_size, tail_features(scaled=True)),
        }
        table.upsert(
            _merge_tails(table, as_series(readings), window_size).withColumns(
                window_columns
            ),
            batch_id,
        )

    run_stream(_stream_readings(spark, data_dir, files_per_batch), folder, write_batch)
    return read_stored_rows(
        table,
        "series_id bigint, n_rows bigint, last_ts timestamp_ntz, "
        "data_min array<double>, data_max array<double>, features array<double>",
    )


def stream_next_step_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = Settings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain a one-step-ahead forecast per series in ``forecasts``, refreshed when new readings arrive.

    The scaler and models are loaded from ``model_dir`` and never refitted. If it is omitted, the first call
    fits them on all readings with ``settings`` and saves them in the output's ``model`` folder. Series the
    scaler was not fitted on get no forecast and are recorded in the ``unfitted_series`` table.
    """
    folder = OutputFolder(spark, output_dir)
    history = read_series(spark, data_dir)
    model_folder = (
        OutputFolder(spark, model_dir) if model_dir else folder.child("model")
    )
    if not model_dir and model_folder.latest() is None:
        with model_folder.publish() as draft:
            Forecaster.train(draft, history, replace(settings, train_split=1.0))
    model = Forecaster.load(model_folder.current(), history)
    window_size = model.data.settings.window_size
    tails = KeyedTable(folder.child("tails"), ["series_id"])
    forecasts = KeyedTable(folder.child("forecasts"), ["series_id", "column_name"])
    unfitted = KeyedTable(folder.child("unfitted_series"), ["series_id"])

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        tails.upsert(_merge_tails(tails, as_series(readings), window_size), batch_id)
        windows = model.data.windows_of(tails.last_changes())
        predictions = unpivot_predictions(
            model.data, windows.withColumn("outputs", model.models.predict("features"))
        )
        forecasts.upsert(
            predictions.withColumn("last_row_id", col("last.row_id")).drop("last"),
            batch_id,
        )
        row_counts = tails.last_changes().select("series_id", "n_rows")
        unfitted.upsert(
            row_counts.join(model.data.scaler.extremes, "series_id", "left_anti"),
            batch_id,
        )

    run_stream(_stream_readings(spark, data_dir, files_per_batch), folder, write_batch)
    return read_stored_rows(
        forecasts,
        "series_id bigint, column_name string, row_index bigint, last_row_id bigint, prediction double",
    )


def _stream_readings(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "readings", files_per_batch).drop(
        "arrived_at", "remark"
    )


def _merge_tails(
    table: KeyedTable, batch_series: SeriesFrame, window_size: int
) -> DataFrame:
    """Merge the tail of each series in ``batch_series`` with its stored tail from ``table``."""
    keys = list(batch_series.keys)
    batch_tails = get_series_tails(batch_series, window_size)
    stored_df = table.read(wanted=series_lengths(batch_series))
    if stored_df is None:
        return batch_tails
    previous_tails = stored_df.select(
        *keys, struct(*batch_tails.drop(*keys).columns).alias("before")
    )
    newest_first = sort_array(
        concat("last_rows", coalesce("before.last_rows", array())), asc=False
    )
    merged_columns = {
        "n_rows": col("n_rows") + zeroifnull("before.n_rows"),
        "data_min": zip_with(
            "data_min",
            coalesce("before.data_min", "data_min"),
            lambda a, b: least(a, b),
        ),
        "data_max": zip_with(
            "data_max",
            coalesce("before.data_max", "data_max"),
            lambda a, b: greatest(a, b),
        ),
        "last_rows": reverse(F.slice(newest_first, 1, window_size)),
    }
    return (
        batch_tails.join(previous_tails, keys, "left")
        .withColumns(merged_columns)
        .drop("before")
    )
