"""Extract draws and games from fetched results pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from lagwise.draws.markup import game_blocks
from lagwise.functions.columns import alias_columns
from lagwise.functions.dates import is_draw_day
from lagwise.operators.groups import MAX_BROADCAST_VALUES, Groups
from lagwise.session import ensure_min_partitions


def is_successful_fetch() -> Column:
    """Return whether a fetch has an HTML body and a non-error HTTP status."""
    return isnotnull("html") & isnotnull("http_status") & (col("http_status") < 400)


def with_parsed_blocks(
    fetches: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Replace ``html`` with the much smaller ``blocks`` column, parsing each page once.

    If ``wanted`` is given, fetches are first semi-joined on its columns so only matching pages are kept and parsed.
    """
    fetches = ensure_min_partitions(fetches)
    if wanted is not None:
        can_broadcast = wanted.count() * len(wanted.columns) <= MAX_BROADCAST_VALUES
        fetches = fetches.join(
            broadcast(wanted) if can_broadcast else wanted.distinct(),
            wanted.columns,
            "left_semi",
        )
    return fetches.withColumn("blocks", game_blocks("html")).drop("html")


def match_game_block(df: DataFrame) -> DataFrame:
    """Look up each row's ``game`` in its ``blocks``.

    ``found`` is true if any block title contains the game name. ``winning_numbers`` and ``special_numbers``
    come from the first matching block with a scores container, and are null if there is none.
    """
    matches = F.filter("blocks", lambda block: block["title"].contains(col("game")))
    balls = get(array_compact("_matches.balls"), 0)
    draw_cols = {
        "found": size("_matches") > 0,
        "winning_numbers": F.filter(balls, lambda ball: ball["type"].isNull())["value"],
        "special_numbers": F.filter(balls, lambda ball: ball["type"].isNotNull()),
    }
    return (
        df.withColumn("_matches", matches)
        .withColumns(draw_cols)
        .drop("blocks", "_matches")
    )


def extract_draws(fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per fetch and target game on its site, with a ``status`` and the extracted balls.

    The status is the first that applies of 'skipped' (not a draw day), 'error', 'not_found', 'no_scores' or 'success'.
    """
    fetch_status = when(~is_draw_day("page_date"), "skipped").when(
        ~is_successful_fetch(), "error"
    )
    precheck_cols = alias_columns(
        status=fetch_status, html=when(fetch_status.isNull(), col("html"))
    )
    pages = fetches.select(
        "fetch_id", "fetched_at", "site_id", "page_date", *precheck_cols
    )
    target_games = targets.select("site_id", "game").distinct()
    parsed = with_parsed_blocks(pages, wanted=targets.select("site_id"))
    candidates = Groups.measure(fetches, ["site_id"]).join(
        parsed, target_games, salt_by=["fetch_id"]
    )
    match_status = (
        when(~col("found"), "not_found")
        .when(isnull("winning_numbers"), "no_scores")
        .otherwise("success")
    )
    return (
        match_game_block(candidates)
        .withColumn("status", coalesce("status", match_status))
        .drop("found")
    )


def find_draw_conflicts(fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Return dates with conflicting draws for the same site and target game, with the first and last versions."""
    draws = extract_draws(fetches, targets).filter(col("status") == "success")
    keys = ["site_id", "game", "page_date"]
    ball_cols = ["winning_numbers", "special_numbers"]
    version = struct("fetched_at", "fetch_id", *ball_cols)
    versions = draws.groupBy(*keys, *ball_cols).agg(
        *alias_columns(n=count("*"), first=F.min(version), last=F.max(version))
    )
    agg_exprs = alias_columns(
        n_fetches=F.sum("n"),
        n_versions=count("*"),
        first=F.min("first"),
        last=F.max("last"),
    )
    first_last_cols = [
        col(prefix)[name].alias(f"{prefix}_{name}")
        for prefix in ("first", "last")
        for name in ("fetch_id", *ball_cols)
    ]
    conflicts = versions.groupBy(*keys).agg(*agg_exprs).filter(col("n_versions") > 1)
    return conflicts.select(*keys, "n_fetches", "n_versions", *first_last_cols)


def build_game_catalog(fetches: DataFrame) -> DataFrame:
    """Summarize each site's block titles with occurrence counts, date range and maximum ball count."""
    pages = with_parsed_blocks(
        fetches.filter(is_successful_fetch()).select("site_id", "page_date", "html")
    )
    # inline_outer prevents Spark from inferring a filter on the array, which would parse every page twice.
    blocks = pages.select("site_id", "page_date", inline_outer("blocks")).filter(
        isnotnull("title")
    )
    return blocks.groupBy("site_id", "title").agg(
        *alias_columns(
            n_blocks=count("*"),
            n_without_scores=count_if(isnull("balls")),
            n_dates=count_distinct("page_date"),
            first_date=F.min("page_date"),
            last_date=F.max("page_date"),
            max_balls=coalesce(F.max(array_size("balls")), lit(0)),
        )
    )
