"""Forecast evaluation: naive baselines, plus metrics, prediction intervals and reports for external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from lagwise.operators import bands, metrics
from lagwise.operators.diagnostics import Diagnostics
from lagwise.operators.versions import deduplicate_rows, get_latest_versions
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.storage import materialize
from lagwise.sources.tables import read_series, read_table

PAIR_IDENTITY = ("run_id", "target_no", "step_no")
_TARGET_KEYS = ("run_id", "target_no")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out errors of naive forecasts for every series, as a baseline for trained models."""
    metrics_df = metrics.naive_forecast_metrics(read_series(spark, data_dir))
    return metrics_df.select(
        "series_id",
        "column_name",
        "method",
        col("n").alias("n_scored"),
        "rmse",
        "mae",
        "r2",
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute eight error metrics per run and target, and upsert one JSON record per run."""
    pairs_df = _read_holdout_pairs(spark, data_dir)
    names_df = read_table(spark, data_dir, "forecast_runs").select(
        "run_id", "column_names"
    )
    column_name = bands.target_name(col("column_names"), col("target_no")).alias(
        "column_name"
    )
    labelled_df = metrics.error_metrics(pairs_df, _TARGET_KEYS).join(
        names_df, "run_id", "left"
    )
    with OutputFolder(spark, output_dir).publish() as snapshot:
        target_metrics_df = snapshot.keep(
            "metrics",
            labelled_df.select(
                *_TARGET_KEYS, column_name, "n", *metrics.COLUMN_METRICS, "r2_band"
            ),
        )
        overall_metrics_df = metrics.overall_metrics(
            target_metrics_df, pairs_df, ["run_id"], "step_no"
        )
        reports_df = metrics.metrics_report(
            target_metrics_df, overall_metrics_df, ["run_id"]
        )
        snapshot.replace_records(
            "metrics_reports",
            reports_df,
            ["run_id"],
            replaced=target_metrics_df,
            form="json",
        )
    return target_metrics_df


def overall_metrics_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's error metrics across its targets and rate the model."""
    pairs_df = _read_holdout_pairs(spark, data_dir)
    return metrics.overall_metrics(
        metrics.error_metrics(pairs_df, _TARGET_KEYS), pairs_df, ["run_id"], "step_no"
    )


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin residual histogram per run and target, with a smoothed curve, mean and spread."""
    return _load_diagnostics(spark, data_dir).residual_histograms()


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual autocorrelation per run and target. A good model has uncorrelated residuals."""
    return _load_diagnostics(spark, data_dir).residual_autocorrelation()


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted values per run and target."""
    return _load_diagnostics(spark, data_dir).scatter_grid()


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual value, prediction and error for the last 100 hold-out steps of every run."""
    pairs_df = deduplicate_rows(
        read_table(spark, data_dir, "holdout_pairs"), PAIR_IDENTITY
    )
    return Diagnostics(pairs_df, ["run_id"], "step_no").timeline()


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a prediction interval for each point forecast from its run's hold-out RMSE."""
    cells_df = _build_forecast_cells(
        _read_runs_with_confidence(spark, data_dir), data_dir
    )
    intervals_df = bands.with_band(
        cells_df, col("band_rmse"), bands.z_score(col("confidence_level"))
    )
    return intervals_df.select(
        *_TARGET_KEYS,
        "prediction",
        "confidence_level",
        "margin_of_error",
        "lower_bound",
        "upper_bound",
    )


def empirical_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction intervals at the exact requested confidence level from each run's ranked errors."""
    return bands.empirical_bands(
        _read_runs_with_confidence(spark, data_dir),
        materialize(_read_holdout_pairs(spark, data_dir)),
    )


def prediction_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest forecast per series and row, with 95% prediction intervals, as CSV and JSON."""
    runs_df = read_table(spark, data_dir, "forecast_runs").filter(
        size("next_values") > 0
    )
    latest_df = get_latest_versions(
        runs_df.withColumn("row_index", col("rows_seen") + 1),
        ["series_id", "row_index"],
        ["issued_at", "run_id"],
    )
    intervals_df = bands.with_band(
        _build_forecast_cells(latest_df, data_dir), col("band_rmse")
    )
    with OutputFolder(spark, output_dir).publish() as snapshot:
        forecasts_df = snapshot.keep(
            "forecasts",
            bands.nest_predictions(intervals_df, ["series_id", "row_index", "run_id"]),
        )
        bands.export_predictions(snapshot, forecasts_df, ["series_id"])
    return forecasts_df


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare issued forecasts with the next observation and measure 95% prediction interval coverage."""
    series = read_series(spark, data_dir)
    runs_df = bands.with_outcomes(read_table(spark, data_dir, "forecast_runs"), series)
    return bands.band_coverage(
        _build_forecast_cells(runs_df, data_dir).filter(
            col("target_no") <= len(series.names)
        ),
        series.keys,
    )


def _read_runs_with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    confidence_level = coalesce("confidence_level", lit(bands.DEFAULT_LEVEL))
    return read_table(spark, data_dir, "forecast_runs").withColumn(
        "confidence_level", confidence_level
    )


def _read_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_pairs(
        read_table(spark, data_dir, "holdout_pairs"), PAIR_IDENTITY
    )


def _load_diagnostics(spark: SparkSession, data_dir: str) -> Diagnostics:
    # Each diagnostic reads the pairs several times, so materialize them to deduplicate only once.
    return Diagnostics(
        materialize(_read_holdout_pairs(spark, data_dir)), ["run_id"], "step_no"
    )


def _build_forecast_cells(runs_df: DataFrame, data_dir: str) -> DataFrame:
    return bands.forecast_cells(
        runs_df,
        metrics.error_metrics(
            _read_holdout_pairs(runs_df.sparkSession, data_dir), _TARGET_KEYS
        ),
    )
