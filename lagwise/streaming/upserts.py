"""Streaming jobs that upsert the latest version of each record.

The queries are stateless: each batch writes its own latest versions, and the table merges them on read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from lagwise.draws import pages
from lagwise.draws.records import DRAW_KEY
from lagwise.functions.dates import is_draw_day
from lagwise.operators.versions import get_latest_versions
from lagwise.sources import draw_json
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import READING_COLUMNS, as_series, read_table, stream_table
from lagwise.streaming.runner import run_stream, read_stored_rows

_BALLS_SCHEMA = f"winning_numbers array<string>, special_numbers array<{draw_json.SPECIAL_BALL_TYPE}>"


def stream_readings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming readings into the ``readings`` table. A resent row replaces the earlier version."""
    folder = OutputFolder(spark, output_dir)
    keys = ["series_id", "ts"]
    merge_versions = _make_version_merger(keys, ["arrived_at", "row_id"])
    table = KeyedTable(
        folder.child("readings"),
        keys,
        merge_versions,
        part=unix_date(col("ts").cast("date")),
    )
    cleaned_df = as_series(
        stream_table(spark, data_dir, "readings", files_per_batch).drop("remark")
    ).to_frame()
    versions = cleaned_df.withColumn("n_versions", lit(1))
    run_stream(
        versions,
        folder,
        lambda batch_df, batch_id: table.upsert(merge_versions(batch_df), batch_id),
    )
    value_ddl = ", ".join(f"{name} double" for name in READING_COLUMNS)
    return read_stored_rows(
        table,
        f"series_id bigint, ts timestamp_ntz, row_id bigint, {value_ddl}, n_versions bigint",
    )


def stream_draw_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert draw files into ``draws``, keeping the latest saved version. Invalid files go to ``quarantine``."""
    folder = OutputFolder(spark, output_dir)
    merge_versions = _make_version_merger(DRAW_KEY, ["saved_at", "file_id"])
    draws = KeyedTable(
        folder.child("draws"), DRAW_KEY, merge_versions, part=unix_date("draw_date")
    )
    quarantine = KeyedTable(folder.child("quarantine"), ["file_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = draw_json.parse_draw_files(batch_df)
        draws.upsert(
            merge_versions(
                draw_json.select_valid_files(files).withColumn("n_versions", lit(1))
            ),
            batch_id,
        )
        quarantine.upsert(draw_json.select_invalid_files(files), batch_id)

    run_stream(
        stream_table(spark, data_dir, "draw_files", files_per_batch),
        folder,
        write_batch,
    )
    return read_stored_rows(
        draws,
        f"game string, draw_date date, file_id bigint, saved_at timestamp_ntz, {_BALLS_SCHEMA}, n_versions bigint",
    )


def stream_page_draws(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Extract draws from incoming pages into ``draws``, keeping the latest fetch that yielded each draw."""
    folder = OutputFolder(spark, output_dir)
    keys = ["site_id", "game", "page_date"]

    def merge_versions(versions: DataFrame) -> DataFrame:
        return get_latest_versions(versions, keys, ["fetched_at", "fetch_id"])

    table = KeyedTable(
        folder.child("draws"), keys, merge_versions, part=unix_date("page_date")
    )

    def write_batch(fetches: DataFrame, batch_id: int) -> None:
        attempts = pages.extract_draws(
            fetches, read_table(fetches.sparkSession, data_dir, "crawl_targets")
        )
        table.upsert(
            merge_versions(attempts.filter(col("status") == "success").drop("status")),
            batch_id,
        )

    page_stream = stream_table(spark, data_dir, "result_pages", files_per_batch)
    run_stream(
        page_stream.filter(pages.is_successful_fetch() & is_draw_day("page_date")),
        folder,
        write_batch,
    )
    return read_stored_rows(
        table,
        f"site_id bigint, game string, page_date date, fetch_id bigint, {_BALLS_SCHEMA}",
    )


def _make_version_merger(
    keys: Sequence[str], order: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda versions: get_latest_versions(
        versions, keys, order, n_versions=F.sum("n_versions")
    )
