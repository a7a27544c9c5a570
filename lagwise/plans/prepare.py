"""Preprocessing of readings into model input: imputation, scaling, lag windows and train/test splits."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    inline,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from lagwise.functions.columns import finite_or_null, alias_columns
from lagwise.functions.dates import hour_start, is_late
from lagwise.operators import impute, incremental, repair, scaling, windows
from lagwise.operators.preprocess import Preprocessed
from lagwise.operators.scaling import Scaler
from lagwise.operators.series import SeriesFrame
from lagwise.operators.versions import get_latest_versions
from lagwise.session import union_all
from lagwise.settings import HORIZONS, TRAIN_SPLIT, WINDOW_SIZE, Settings
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.storage import materialize
from lagwise.sources.tables import READING_COLUMNS, as_series, read_series, read_table

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")
_CONFIGS_PER_SCAN = 100


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing readings with the last known value in each column."""
    filled_series = impute.forward_fill(read_series(spark, data_dir))
    return filled_series.to_frame().select(
        "row_id", "series_id", *READING_COLUMNS, "n_filled"
    )


def linear_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing value, linearly interpolated between its known neighbours."""
    interpolated_df = impute.interpolate_missing_values(read_series(spark, data_dir))
    return interpolated_df.select(
        "row_id", "column_name", "series_id", "row_index", "filled_value", "gap_length"
    )


def series_repair_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample each series: deduplicate, null out outliers, insert missing time steps, impute and split at gaps.

    Writes the evenly spaced series to ``repaired``, and superseded readings and outliers to ``quarantine``
    with a reason.
    """
    readings_df = read_table(spark, data_dir, "readings")
    dedup_keys = ["series_id", "ts"]
    latest_df = get_latest_versions(
        readings_df.drop("remark"),
        dedup_keys,
        ["arrived_at", "row_id"],
        _resent=count("*") > 1,
    )
    deduplicated_df = materialize(latest_df.drop("arrived_at"), compact=True)
    resampled_df = repair.regularise(
        repair.nullify_outliers(as_series(deduplicated_df).narrowed())
    ).to_frame()
    id_columns = [*dedup_keys, "row_id"]
    duplicates_df = repair.find_superseded_rows(
        readings_df, deduplicated_df.filter("_resent"), dedup_keys, "row_id"
    )
    with OutputFolder(spark, output_dir).publish() as pending:
        repaired_df = pending.keep(
            "repaired",
            resampled_df.withColumn("n_outliers", zeroifnull(array_size("outliers"))),
        )
        superseded_df = duplicates_df.withColumn("reason", lit("superseded"))
        outliers_df = repaired_df.select(
            *id_columns, lit("outlier").alias("reason"), inline("outliers")
        )
        pending.parquet(
            "quarantine",
            outliers_df.unionByName(superseded_df, allowMissingColumns=True),
        )
    return repaired_df.select(
        "series_id",
        "ts",
        "segment_no",
        "row_id",
        *READING_COLUMNS,
        "n_outliers",
        "n_filled",
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the readings to [0, 1] per series and write the fitted ``scaler``."""
    series = read_series(spark, data_dir)
    with OutputFolder(spark, output_dir).publish() as pending:
        scaler = Scaler.fit(series).save(pending)
    return (
        scaler.transform(series)
        .to_frame()
        .select("row_id", "series_id", *READING_COLUMNS)
    )


def saved_scaler_on_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on the training period, then reload it to scale and inverse-transform the holdout rows."""
    folder = OutputFolder(spark, output_dir)
    series = read_series(spark, data_dir)
    with folder.publish() as pending:
        Preprocessed.fit(series, fit_on="train").save(pending)

    loaded = Preprocessed.load(folder.current(), series)
    holdout_df = loaded.series.with_rows(
        loaded.series.indexed.rows.filter(~loaded.is_training)
    ).cells(loaded.scaler.by_column())
    data_min = col("data_min")
    data_max = col("data_max")
    scaled = scaling.scale(col("value"), data_min, data_max)
    value_columns = alias_columns(
        scaled=scaled, restored=scaling.unscale(scaled, data_min, data_max)
    )
    return holdout_df.select(
        "row_id", "column_name", "series_id", data_min, data_max, *value_columns
    )


def preprocess_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Scale each series, build lag windows, split them chronologically and write the results."""
    with OutputFolder(spark, output_dir).publish() as pending:
        windows_df = (
            Preprocessed.fit(read_series(spark, data_dir), settings)
            .save(pending)
            .write_windows(pending)
        )
    return windows_df.select(
        "row_id", "series_id", "row_index", "split", "features", "targets"
    )


def horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled windows with targets 1, 3 and 7 rows ahead for direct multi-step forecasting."""
    windows_df = windows.build_lag_windows(
        read_series(spark, data_dir), horizons=HORIZONS
    )
    return windows_df.withColumnsRenamed(
        {"row_id": "target_row_id", "row_index": "target_index"}
    ).select(
        "target_row_id", "horizon", "series_id", "target_index", "features", "targets"
    )


def final_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each series' latest scaled window. Series shorter than one window are listed in ``short_series``."""
    tails_df = materialize(
        windows.get_series_tails(read_series(spark, data_dir), WINDOW_SIZE)
    )
    with OutputFolder(spark, output_dir).publish() as pending:
        pending.parquet(
            "short_series",
            tails_df.filter(col("n_rows") < WINDOW_SIZE).select("series_id", "n_rows"),
        )
    latest_df = windows.final_windows(tails_df, ["series_id"], WINDOW_SIZE, scaled=True)
    return latest_df.select(
        "series_id", "next_row_index", col("last.ts").alias("last_ts"), "features"
    )


def split_plan_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' window counts and first holdout row for every valid run config."""
    window_size = coalesce("window_size", lit(WINDOW_SIZE))
    train_split = coalesce("train_split", lit(TRAIN_SPLIT))
    valid_df = read_table(spark, data_dir, "run_configs").filter(
        (window_size >= 1) & train_split.between(0, 1)
    )
    configs_df = valid_df.select("config_id", window_size, train_split)
    series = read_series(spark, data_dir)
    batches = list(batched(configs_df.toLocalIterator(), _CONFIGS_PER_SCAN)) or [()]
    plan_df = union_all(windows.split_plan(series, batch) for batch in batches)
    first_test_columns = {
        "first_test_row_id": col("first_test.row_id"),
        "first_test_ts": col("first_test.ts"),
    }
    return plan_df.withColumns(first_test_columns).drop("first_test")


def event_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the event log into one hourly series with a column per event type, then scale, window and split it."""
    events_df = read_table(spark, data_dir, "events").filter(
        col("event_type").isin(*EVENT_TYPES)
    )
    valid_df = events_df.select(
        *alias_columns(hour_start=hour_start("ts"), value=finite_or_null("value")),
        "event_type",
    ).dropna()
    sum_exprs = [
        F.sum(when(col("event_type") == event_type, col("value")).otherwise(0.0)).alias(
            event_type
        )
        for event_type in EVENT_TYPES
    ]
    hourly_df = materialize(
        valid_df.groupBy("hour_start")
        .agg(*sum_exprs)
        .withColumn("source", lit("events"))
    )
    preprocessed = Preprocessed.fit(
        SeriesFrame.of(hourly_df, order_by=["hour_start"], keys=["source"])
    )
    return preprocessed.windows.select(
        "hour_start", "row_index", "split", "features", "targets"
    )


def incremental_window_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and late-arriving readings into the window table and return the inserted or updated windows.

    If the table does not exist yet, it is first initialized from the on-time readings.
    """
    table = KeyedTable(
        OutputFolder(spark, output_dir),
        ["row_id"],
        part=unix_date(col("ts").cast("date")),
    )
    series = as_series(read_table(spark, data_dir, "readings").drop("remark"))
    if table.folder.latest() is None:
        incremental.refresh_windows(
            table, series.with_rows(series.rows.filter(~is_late()))
        )
    changes_df = incremental.refresh_windows(table, series)
    return changes_df.select("row_id", "series_id", "change", "features", "targets")
