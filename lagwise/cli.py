"""Command-line interface: ``python -m lagwise forecast|predict|explore|crawl|job ...``, or via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lagwise.models.phases import PHASES, forecast_from_saved, run_phase
from lagwise.operators.bands import DEFAULT_LEVEL
from lagwise.operators.series import SeriesFrame
from lagwise.plans import (
    assess,
    collect,
    draw_forecast,
    draws,
    explore,
    forecast,
    prepare,
    quality,
    uploads,
)
from lagwise.settings import CORRELATION_METHODS, ExploreSettings, Settings
from lagwise.sources.csv_file import read_csv_series
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import read_series
from lagwise.streaming import monitors, scoring, upserts

_JOB_MODULES = (
    quality,
    explore,
    prepare,
    forecast,
    assess,
    uploads,
    collect,
    draws,
    draw_forecast,
    upserts,
    monitors,
    scoring,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a directory of tables, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        builder = SparkSession.builder.appName(f"lagwise {options.command}")
        spark = builder.config("spark.ui.enabled", options.spark_ui).getOrCreate()
        options.run(spark, options).show(truncate=60)
    except (FileNotFoundError, ValueError) as error:
        print(f"lagwise: {error}", file=sys.stderr)
        return 1
    return 0


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = Settings.from_file(options.settings) if options.settings else Settings()
    if options.tables:
        return forecast.forecast_full_run(
            spark, options.tables, options.output, settings, options.phase
        )
    series = _read_series(spark, options)
    return run_phase(
        series,
        OutputFolder(spark, options.output),
        options.phase,
        settings,
        series.other_columns,
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model_state = OutputFolder(spark, options.model).current()
    with OutputFolder(spark, options.output).publish() as staging:
        return forecast_from_saved(
            staging, model_state, _read_series(spark, options), options.confidence_level
        )


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = ExploreSettings(
        options.method, options.threshold, options.max_lag, options.rolling_rows
    )
    if options.tables:
        return explore.eda_report_run(spark, options.tables, options.output, settings)
    source = options.csv_folder or options.uploads
    return uploads.csv_exploration_run(
        spark, source, options.output, bool(options.csv_folder), settings
    )


def _read_series(spark: SparkSession, options: argparse.Namespace) -> SeriesFrame:
    if options.tables:
        return read_series(spark, options.tables)
    return read_csv_series(
        spark,
        options.csv,
        options.expected_columns,
        options.index_column,
        options.multi_line,
        options.key_column,
    )


def _crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return collect.crawl_backfill_run(
        spark, options.tables, options.output, options.start_date, options.end_year
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.name]
    output_folder = OutputFolder(spark, options.output)
    job_params = inspect.signature(job).parameters
    job_kwargs = (
        {"output_dir": output_folder.path} if "output_dir" in job_params else {}
    )
    if options.settings:
        if "settings" not in job_params:
            raise ValueError(f"The job {options.name} takes no settings")
        job_kwargs["settings"] = Settings.from_file(options.settings)
    result = job(spark, options.tables, **job_kwargs)
    with output_folder.child("result").publish() as staging:
        return staging.keep(options.name, result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lagwise", description="Analyse and forecast series with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.add_argument(
            "--output", required=True, help="folder to publish the outputs in"
        )
        command.add_argument(
            "--spark-ui",
            action="store_true",
            help="serve Spark's web page during the run",
        )
        command.set_defaults(run=handler)
        return command

    def add_series_args(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--csv", help="a CSV file, or a folder of CSV files with the same header"
        )
        source_group.add_argument("--tables", help="folder that holds readings.parquet")
        command.add_argument(
            "--expected-columns",
            type=int,
            help="fail unless the CSV has so many data columns",
        )
        command.add_argument(
            "--index-column",
            type=int,
            help="position, from 0, of a CSV column that labels the rows",
        )
        command.add_argument(
            "--key-column",
            help="name of a CSV column that tells several series in one file apart",
        )
        command.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted CSV fields",
        )
        return command

    command = add_series_args(
        add_command(
            "forecast", _forecast, "Run the forecasting job, or its phases up to one."
        )
    )
    command.add_argument("--phase", choices=PHASES, default="all")
    command.add_argument("--settings", help="JSON or YAML settings file")

    command = add_series_args(
        add_command(
            "predict", _predict, "Forecast each series' next row from saved models."
        )
    )
    command.add_argument(
        "--model", required=True, help="output folder of an earlier training run"
    )
    command.add_argument(
        "--confidence-level", type=float, default=DEFAULT_LEVEL, help="of the bands"
    )

    command = add_command(
        "explore", _explore, "Write the data behind all exploratory charts."
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder that holds readings.parquet")
    source_group.add_argument("--uploads", help="folder that holds csv_files.parquet")
    source_group.add_argument(
        "--csv-folder", help="folder of CSV files, each with its own columns"
    )
    command.add_argument(
        "--method", choices=CORRELATION_METHODS, default=ExploreSettings.method
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=ExploreSettings.threshold,
        help="of a strong correlation",
    )
    command.add_argument(
        "--max-lag",
        type=int,
        default=ExploreSettings.max_lag,
        help="of the autocorrelation",
    )
    command.add_argument(
        "--rolling-rows",
        type=int,
        default=ExploreSettings.rolling_rows,
        help="in a rolling frame",
    )

    command = add_command(
        "crawl", _crawl, "Collect draws from fetched pages, walking back in time."
    )
    command.add_argument(
        "--tables", required=True, help="folder that holds the requests and pages"
    )
    command.add_argument(
        "--start-date", help="dd-MM-yyyy; overrides the requests' start dates"
    )
    command.add_argument(
        "--end-year", type=int, help="overrides the requests' earliest year"
    )

    command = add_command("job", _job, "Run any job by name and store its result.")
    command.add_argument(
        "name", choices=sorted(jobs()), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--tables", required=True, help="folder that holds the input tables"
    )
    command.add_argument("--settings", help="JSON or YAML settings file")
    return parser
