"""Pipelines that forecast each game's next winning numbers from stored draws or raw pages.

Fair draws cannot be predicted; ``baseline_rmse`` is included to show how little a model gains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall, isnotnull, isnull

from lagwise.draws import crawl, records
from lagwise.functions.columns import alias_columns
from lagwise.functions.dates import parse_day
from lagwise.models import phases
from lagwise.operators import validation
from lagwise.operators.preprocess import Preprocessed
from lagwise.operators.series import SeriesFrame
from lagwise.plans.collect import merge_into_store
from lagwise.settings import Settings
from lagwise.sources.outputs import PendingSnapshot, Snapshot, OutputFolder
from lagwise.sources.storage import materialize
from lagwise.sources.tables import read_table


def draws_to_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast the six winning numbers of each game's next draw from the stored draws, with prediction intervals."""
    log_df = read_table(spark, data_dir, "draws")
    with OutputFolder(spark, output_dir).publish() as snapshot:
        snapshot.json(
            "undated_records",
            log_df.filter(isnull("game") | parse_day("date_text").isNull()),
        )
        return _forecast(
            snapshot,
            _write_series(snapshot, records.get_latest_draws(log_df)),
            settings,
        )


def pages_to_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Crawl the pages, merge the draws into the store, then export, validate, train, evaluate and forecast.

    The stages publish to the folders ``crawl``, ``store`` and ``forecast``. After an interruption, the next
    call resumes the run from its first incomplete stage; after a success it starts a new run.
    """
    folder = OutputFolder(spark, output_dir)
    last_success = folder.child("forecast").latest()
    run_number = last_success.number + 1 if last_success else 1

    def run_stage(name: str, stage_fn: Callable[[PendingSnapshot], object]) -> Snapshot:
        latest_snapshot = folder.child(name).latest()
        if latest_snapshot and latest_snapshot.notes["run"] == run_number:
            return latest_snapshot
        with folder.child(name).publish() as snapshot:
            snapshot.notes["run"] = run_number
            stage_fn(snapshot)
        return snapshot

    def crawl_pages(snapshot: PendingSnapshot) -> None:
        targets_df = read_table(spark, data_dir, "crawl_targets")
        snapshot.json("bad_requests", crawl.bad_requests(targets_df))
        snapshot.parquet(
            "draws",
            crawl.crawl_draws(targets_df, read_table(spark, data_dir, "result_pages")),
        )

    crawled_df = run_stage("crawl", crawl_pages).read("draws")
    store_snapshot = run_stage(
        "store", lambda snapshot: merge_into_store(snapshot, data_dir, crawled_df)
    )
    store_df = records.from_json_records(store_snapshot.read("draws"))
    with folder.child("forecast").publish() as snapshot:
        snapshot.csv_lines(
            "draws_csv", records.flatten(store_df), ["game"], ["draw_date"]
        )
        series = _write_series(snapshot, store_df)
        validation.write_validation(snapshot, series)
        return _forecast(snapshot, series, settings)


def _write_series(snapshot: PendingSnapshot, draws: DataFrame) -> SeriesFrame:
    """Write draws that have six winning numbers to ``series``, and the rest to ``dropped_draws``."""
    numbers_df = materialize(
        draws.select(
            *records.DRAW_KEY,
            "winning_numbers",
            *alias_columns(**records.winning_slots()),
        )
    )
    is_complete = forall(array(*records.WINNING_SLOTS), isnotnull)
    snapshot.json(
        "dropped_draws", numbers_df.filter(~is_complete).drop(*records.WINNING_SLOTS)
    )
    complete_df = snapshot.keep(
        "series", numbers_df.filter(is_complete).drop("winning_numbers")
    )
    return SeriesFrame.of(complete_df, order_by=["draw_date"], keys=["game"])


def _forecast(
    snapshot: PendingSnapshot, series: SeriesFrame, settings: Settings
) -> DataFrame:
    preprocessed = Preprocessed.fit(series, settings).save(snapshot)
    # At least two windows are required: one for training and one for testing.
    forecasts_df = phases.forecast_with_bands(
        snapshot, preprocessed, charts=False, least_windows=2
    )
    result_columns = [
        "prediction",
        "historical_rmse",
        "baseline_rmse",
        "lower_bound",
        "upper_bound",
    ]
    return forecasts_df.select(
        "game", col("target_no").alias("slot"), "row_index", "n_test", *result_columns
    )
