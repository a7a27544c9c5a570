"""Ingest draws into the draw store from crawl requests, fetched pages and draw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lagwise.draws import crawl, pages, records
from lagwise.functions.columns import alias_columns
from lagwise.functions.dates import format_day, parse_day, weekday_name
from lagwise.sources import draw_json
from lagwise.sources.outputs import PendingSnapshot, OutputFolder, distinct_partitions
from lagwise.sources.storage import materialize
from lagwise.sources.tables import read_table, read_text_files


def crawl_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the draw dates to crawl per request, newest first. Write invalid requests to ``bad_requests``."""
    targets_df = read_table(spark, data_dir, "crawl_targets")
    with OutputFolder(spark, output_dir).publish() as snapshot:
        snapshot.json("bad_requests", crawl.bad_requests(targets_df))
        date_columns = alias_columns(
            date_text=format_day("page_date"), day_of_week=weekday_name("page_date")
        )
        return crawl.build_crawl_schedule(targets_df).select(
            "target_id", "page_date", "site_id", "visit_no", *date_columns
        )


def page_draw_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the drawn numbers of each requested game from every fetched page, with a status per attempt."""
    fetches_df = read_table(spark, data_dir, "result_pages")
    targets_df = read_table(spark, data_dir, "crawl_targets")
    draws_df = pages.extract_draws(fetches_df, targets_df)
    return draws_df.select(
        "fetch_id",
        "game",
        "site_id",
        "page_date",
        "status",
        "winning_numbers",
        "special_numbers",
    )


def page_draw_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draws that differ between fetches of the same page because it was corrected, stale or truncated."""
    fetches_df = read_table(spark, data_dir, "result_pages")
    targets_df = read_table(spark, data_dir, "crawl_targets")
    return pages.find_draw_conflicts(fetches_df, targets_df)


def page_game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games on each site with their date ranges and ball counts."""
    return pages.build_game_catalog(read_table(spark, data_dir, "result_pages"))


def crawl_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each backward crawl stops after 12 consecutive misses, and summarize its visits."""
    return crawl.find_stop_points(
        read_table(spark, data_dir, "crawl_targets"),
        read_table(spark, data_dir, "result_pages"),
    )


def crawl_resume_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the pages still to be fetched, overwriting the previous ``worklist``."""
    targets_df, fetches_df, log_df = (
        read_table(spark, data_dir, name)
        for name in ("crawl_targets", "result_pages", "draws")
    )
    with OutputFolder(spark, output_dir).publish() as snapshot:
        return snapshot.keep(
            "worklist",
            crawl.worklist(targets_df, fetches_df, records.parse_valid_records(log_df)),
        )


def crawl_backfill_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: str | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Crawl every request's fetched pages, and save the ``draws`` as JSON records and as CSV.

    ``start_date`` (dd-MM-yyyy) and ``end_year`` override the values in the requests. JSON records are
    upserted by target and date. The CSV and the returned DataFrame contain only this crawl's draws.
    """
    overrides = {"start_date": start_date, "end_year": end_year}
    targets_df = read_table(spark, data_dir, "crawl_targets").withColumns(
        {name: lit(value) for name, value in overrides.items() if value is not None}
    )
    crawled_df = crawl.crawl_draws(
        targets_df, read_table(spark, data_dir, "result_pages")
    ).drop("fetched_at", "fetch_id")
    with OutputFolder(spark, output_dir).publish() as snapshot:
        snapshot.json("bad_requests", crawl.bad_requests(targets_df))
        crawled_df = snapshot.keep("crawled", crawled_df)
        _upsert_by_year(snapshot, crawled_df, "target_id")
        snapshot.csv_lines(
            "draws_csv",
            records.flatten(crawled_df, ["target_id"]),
            ["target_id"],
            ["draw_date"],
        )
    return crawled_df


def draw_json_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Ingest single-draw JSON files into the ``draws`` table, and write invalid files to ``quarantine``.

    If ``from_folder`` is set, the JSON files are read directly from ``data_dir``. Returns every file's status.
    """
    files_df = (
        read_text_files(spark, data_dir, "*.json", "saved_at")
        if from_folder
        else read_table(spark, data_dir, "draw_files")
    )
    parsed_df = draw_json.parse_draw_files(files_df)
    with OutputFolder(spark, output_dir).publish() as snapshot:
        snapshot.parquet("draws", draw_json.select_valid_files(parsed_df))
        snapshot.parquet("quarantine", draw_json.select_invalid_files(parsed_df))
    valid_df = snapshot.read("draws").withColumn("status", lit("ok"))
    invalid_df = snapshot.read("quarantine").select(
        "file_id", col("reason").alias("status")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "file_id",
        "status",
        "game",
        "draw_date",
        "day_of_week",
        "winning_numbers",
        "special_numbers",
    )


def merge_into_store(
    snapshot: PendingSnapshot, data_dir: str, crawled_df: DataFrame | None = None
) -> DataFrame:
    """Upsert draws from the log, the draw files and the optional ``crawled_df`` into the ``draws`` store.

    Invalid files are listed in ``skipped_files``. Returns the reloaded store.
    """
    log_df = records.parse_valid_records(read_table(snapshot.spark, data_dir, "draws"))
    files_df = draw_json.parse_draw_files(
        read_table(snapshot.spark, data_dir, "draw_files")
    )
    incoming_df = records.to_versioned_draws(log_df, "log", "record_id")
    incoming_df = incoming_df.unionByName(
        records.to_versioned_draws(
            draw_json.select_valid_files(files_df), "file", "file_id"
        )
    )
    if crawled_df is not None:
        incoming_df = incoming_df.unionByName(
            records.to_versioned_draws(crawled_df, "page", "fetch_id", "fetched_at")
        )
    if snapshot.previous:
        existing_df = snapshot.previous.read(
            "draws", distinct_partitions(incoming_df, F.year("draw_date"))
        )
        merged_df = materialize(
            records.merge_versions(incoming_df, records.from_json_records(existing_df))
        )
    else:
        merged_df = records.merge_versions(incoming_df)
    _upsert_by_year(snapshot, merged_df, "game")
    snapshot.json(
        "skipped_files", draw_json.select_invalid_files(files_df).drop("body")
    )
    return records.from_json_records(snapshot.read("draws"))


def draw_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming draw files into the JSON draw store, keeping the latest saved version per game and date."""
    with OutputFolder(spark, output_dir).publish() as snapshot:
        store_df = merge_into_store(snapshot, data_dir)
    return store_df.select(
        *records.DRAW_KEY, "saved_at", "winning_numbers", "special_numbers", "change"
    )


def _upsert_by_year(
    snapshot: PendingSnapshot, draws: DataFrame, key_column: str
) -> None:
    """Upsert JSON records by ``key_column`` and date, rewriting only the year partitions that change."""
    year = F.year(parse_day("date"))
    snapshot.replace_records(
        "draws",
        records.to_json_records(draws),
        [key_column, "date"],
        part=year,
        form="json",
    )
