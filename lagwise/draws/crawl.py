"""Backfill crawl over fetched pages.

Each target specifies a site, a game, a start date and the earliest year to visit. The crawl visits draw days
in reverse chronological order and treats a game as discontinued once it is missing from twelve consecutive pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_date,
    sequence,
    when,
    year,
)

from lagwise.draws import pages
from lagwise.functions import dates
from lagwise.functions.columns import clip, alias_columns
from lagwise.operators.groups import Groups
from lagwise.operators.versions import get_latest_versions
from lagwise.session import shuffle_partition_count
from lagwise.sources.storage import materialize

DEFAULT_END_YEAR = 2006
MAX_CONSECUTIVE_MISSES = 12


def bad_requests(targets: DataFrame) -> DataFrame:
    """Return targets whose start date cannot be parsed, with a ``reason`` column."""
    invalid_targets = targets.filter(dates.parse_day("start_date").isNull())
    return invalid_targets.withColumn(
        "reason", lit("start_date is not a date written as dd-MM-yyyy")
    )


def resolve_crawl_ranges(targets: DataFrame) -> DataFrame:
    """Return the ``newest`` and ``oldest`` draw day numbers for each target with a valid start date."""
    year_start = make_date(
        clip(coalesce("end_year", lit(DEFAULT_END_YEAR)), 1, 10_000), lit(1), lit(1)
    )
    newest = dates.draw_day_number("_start")
    oldest = dates.draw_day_number(date_sub(year_start, 1)) + 1
    valid_targets = targets.withColumn("_start", dates.parse_day("start_date")).filter(
        isnotnull("_start")
    )
    return valid_targets.select(
        "target_id", "site_id", "game", *alias_columns(newest=newest, oldest=oldest)
    )


def build_crawl_schedule(targets: DataFrame) -> DataFrame:
    """Return one row per target and ``page_date`` to visit; ``visit_no`` is 1 for the most recent date."""
    day = col("_day")
    return _explode_draw_days(resolve_crawl_ranges(targets)).select(
        "target_id",
        "site_id",
        "game",
        *alias_columns(
            page_date=dates.draw_day_from_number(day), visit_no=col("newest") - day + 1
        ),
    )


def walk(targets: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return one row per target and crawled date that has a page, with the match result and ``stop_date``.

    Each date uses its latest successful fetch. Dates without one neither increment nor reset the miss
    count, so the join only needs the pages rather than the full calendar. A target has at most one row per
    draw day. Fetches are filtered before parsing, so only the pages to visit are parsed.
    """
    valid_fetches = fetches.filter(
        pages.is_successful_fetch() & dates.is_draw_day("page_date")
    )
    page_key = ["site_id", "page_date"]
    order_cols = ["fetched_at", "fetch_id"]
    latest = get_latest_versions(
        valid_fetches.select(*page_key, *order_cols), page_key, order_cols
    )
    years = sequence(
        *(
            year(dates.draw_day_from_number(col(bound)))
            for bound in ("oldest", "newest")
        )
    )
    target_years = resolve_crawl_ranges(targets).withColumn(
        "_year", explode(when(col("oldest") <= col("newest"), years))
    )
    visits = materialize(
        Groups.measure(targets, ["site_id"])
        .join(
            target_years,
            latest.withColumn("_year", year("page_date")),
            salt_by=["target_id"],
            also_on=["_year"],
        )
        .filter(
            dates.draw_day_number("page_date").between(col("oldest"), col("newest"))
        )
    )
    parsed = pages.with_parsed_blocks(
        valid_fetches.select("fetch_id", "html"), wanted=visits.select("fetch_id")
    )
    crawl_window = Window.partitionBy("target_id").orderBy(desc("page_date"))
    recent_misses = count_if(~col("found")).over(
        crawl_window.rowsBetween(1 - MAX_CONSECUTIVE_MISSES, 0)
    )
    unbounded_window = crawl_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pages.match_game_block(visits.join(parsed, "fetch_id"))
        .withColumn(
            "stop_date", when(recent_misses == MAX_CONSECUTIVE_MISSES, col("page_date"))
        )
        .withColumn("stop_date", F.max("stop_date").over(unbounded_window))
        .filter(isnull("stop_date") | (col("page_date") >= col("stop_date")))
        .drop("_year", "oldest", "newest")
    )


def crawl_draws(targets: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the draws collected for each target, along with their source fetch."""
    draws = (
        walk(targets, fetches)
        .filter(isnotnull("winning_numbers"))
        .withColumnRenamed("page_date", "draw_date")
    )
    weekday = dates.weekday_name("draw_date").alias("day_of_week")
    ball_cols = ["winning_numbers", "special_numbers"]
    return draws.select(
        "target_id", "draw_date", "game", weekday, *ball_cols, "fetched_at", "fetch_id"
    )


def find_stop_points(targets: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each crawl's stop date and its counts of dates with a match, no match or no usable page."""
    agg_exprs = alias_columns(
        stop_date=F.max("stop_date"),
        n_found=count_if("found"),
        n_not_found=count_if(~col("found")),
    )
    crawl_stats = walk(targets, fetches).groupBy("target_id").agg(*agg_exprs)
    last_day = coalesce(dates.draw_day_number("stop_date"), "oldest")
    n_crawled_days = greatest(col("newest") - last_day + 1, lit(0))
    return (
        resolve_crawl_ranges(targets)
        .join(crawl_stats, "target_id", "left")
        .fillna({"n_found": 0, "n_not_found": 0})
        .select(
            *crawl_stats.columns,
            (n_crawled_days - col("n_found") - col("n_not_found")).alias("n_error"),
        )
    )


def worklist(
    targets: DataFrame, fetches: DataFrame, stored_draws: DataFrame
) -> DataFrame:
    """Return pages with no successful fetch that a target needs for a draw missing from ``stored_draws``."""
    distinct_requests = (
        resolve_crawl_ranges(targets)
        .groupBy("site_id", "game", "oldest", "newest")
        .count()
    )
    stored_days = stored_draws.filter(dates.is_draw_day("draw_date")).select(
        "game", dates.draw_day_number("draw_date").alias("_day")
    )
    required_pages = (
        _explode_draw_days(distinct_requests)
        .join(stored_days.distinct(), ["game", "_day"], "left_anti")
        .groupBy("site_id", dates.draw_day_from_number(col("_day")).alias("page_date"))
        .agg(F.sum("count").alias("n_targets"))
    )
    page_key = ["site_id", "page_date"]
    order_cols = ["fetched_at", "fetch_id"]
    attempts = fetches.select(
        *page_key,
        *order_cols,
        "http_status",
        pages.is_successful_fetch().alias("_done"),
    )
    latest_attempts = get_latest_versions(
        attempts, page_key, order_cols, n_attempts=count("*"), _done=F.max("_done")
    )
    return (
        required_pages.join(latest_attempts, page_key, "left")
        .fillna({"n_attempts": 0, "_done": False})
        .filter(~col("_done"))
        .select(
            *required_pages.columns,
            "n_attempts",
            *alias_columns(
                last_attempt_at=col("fetched_at"), last_http_status=col("http_status")
            ),
        )
    )


def _explode_draw_days(ranges: DataFrame) -> DataFrame:
    days = when(col("oldest") <= col("newest"), sequence("oldest", "newest"))
    # Each range can explode into thousands of rows, so repartition even when the input is small.
    return ranges.repartition(shuffle_partition_count(ranges.sparkSession)).withColumn(
        "_day", explode(days)
    )
