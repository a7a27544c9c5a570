"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, xxhash64

from lagwise.operators.series import SeriesFrame
from lagwise.sources.storage import require_path

READING_COLUMNS = tuple(f"col_{number}" for number in range(1, 7))

SCHEMAS = {
    "readings": """
        row_id bigint, series_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, col_1 double,
        col_2 double, col_3 double, col_4 double, col_5 double, col_6 double, remark string""",
    "csv_files": "file_id bigint, uploaded_at timestamp_ntz, file_path string, body string",
    "run_configs": """
        config_id bigint, config_name string, window_size int, use_scaling boolean, train_split double,
        max_iter int, max_depth int, learning_rate double, min_samples_leaf int,
        l2_regularization double""",
    "forecast_runs": """
        run_id bigint, series_id bigint, config_id bigint, issued_at timestamp_ntz, rows_seen bigint,
        confidence_level double, column_names array<string>, next_values array<double>""",
    "holdout_pairs": """
        run_id bigint, step_no bigint, target_no int, actual double, predicted double,
        scored_at timestamp_ntz""",
    "crawl_targets": "target_id bigint, site_id bigint, game string, start_date string, end_year int",
    "result_pages": """
        fetch_id bigint, fetched_at timestamp_ntz, site_id bigint, page_date date, url string,
        http_status int, html string""",
    "draws": """
        record_id bigint, saved_at timestamp_ntz, date_text string, day_of_week string, game string,
        winning_numbers array<string>, special_numbers array<struct<value:string,type:string>>""",
    "draw_files": "file_id bigint, saved_at timestamp_ntz, file_path string, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, inferring the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(require_path(spark, f"{data_dir}/{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    require_path(spark, f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob matches a single file as well as a folder, whereas a plain path must be a folder.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def as_series(readings: DataFrame, columns: Sequence[str] | None = None) -> SeriesFrame:
    """Convert readings to a ``SeriesFrame`` keyed by ``series_id`` and ordered by ``ts``, then ``row_id``."""
    return SeriesFrame.of(
        readings, order_by=["ts", "row_id"], keys=["series_id"], columns=columns
    )


def read_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> SeriesFrame:
    """Load the readings table as series of ``columns`` (default: all numeric value columns)."""
    return as_series(read_table(spark, data_dir, "readings"), columns).narrowed()


def read_text_files(
    spark: SparkSession, path: str, pattern: str, time_column: str
) -> DataFrame:
    """Read each matching file as a row of ``file_id``, modification time, ``file_path`` and ``body``.

    The ID is a hash of the path, so it is stable across loads.
    """
    files = spark.read.text(
        require_path(spark, path),
        wholetext=True,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        convert_timezone(None, lit("UTC"), "_metadata.file_modification_time").alias(
            time_column
        ),
        "_metadata.file_path",
        col("value").alias("body"),
    )
