"""Deduplicate stored draws to one current record per game and date, and convert them to export formats.

A game has at most one current draw per calendar day, so per-game window partitions over current draws
stay bounded no matter how many versions were saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    row_number,
    size,
    transform,
    when,
)

from lagwise.draws.markup import SPECIAL_TYPES
from lagwise.functions.columns import evaluate_once, alias_columns
from lagwise.functions.dates import format_day, parse_day
from lagwise.functions.text import csv_line, parse_ball
from lagwise.operators.versions import get_latest_versions

DRAW_KEY = ("game", "draw_date")
WINNING_SLOTS = tuple(f"winning_{number}" for number in range(1, 7))
# Version sources in increasing order of precedence, used to break ties on saved_at.
ORIGINS = ("log", "file", "page")

_BALL_ARRAY_COLUMNS = ("winning_numbers", "special_numbers")


def parse_valid_records(draw_log: DataFrame) -> DataFrame:
    """Parse ``draw_date`` and keep records with a game and a valid date. Null ball arrays become empty arrays."""
    array_cols = {name: coalesce(name, array()) for name in _BALL_ARRAY_COLUMNS}
    parsed = draw_log.withColumn(
        "draw_date", evaluate_once(parse_day("date_text"))
    ).drop("date_text")
    return parsed.withColumns(array_cols).dropna(subset=list(DRAW_KEY))


def get_latest_draws(draw_log: DataFrame) -> DataFrame:
    """Return the latest record for each game and date."""
    return get_latest_versions(
        parse_valid_records(draw_log), DRAW_KEY, ["saved_at", "record_id"]
    )


def to_versioned_draws(
    draws: DataFrame, origin: str, origin_id_col: str, saved_at_col: str = "saved_at"
) -> DataFrame:
    """Convert draws from one of the ``ORIGINS`` to the schema expected by :func:`merge_versions`."""
    metadata_cols = alias_columns(
        saved_at=col(saved_at_col), origin=lit(origin), origin_id=col(origin_id_col)
    )
    return draws.select(*DRAW_KEY, "day_of_week", *_BALL_ARRAY_COLUMNS, *metadata_cols)


def merge_versions(incoming: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return each draw's latest version and its ``change`` relative to the log: 'kept', 'replaced' or 'inserted'.

    ``existing`` is a previous result of this function. The result depends only on the set of versions, so
    the merge is idempotent.
    """
    is_from_log = col("origin") == "log"
    versions = incoming.withColumn("_logged", is_from_log)
    if existing is not None:
        versions = versions.unionByName(
            existing.withColumn("_logged", col("change") != "inserted").drop("change")
        )
    ranked = versions.withColumn(
        "_precedence", array_position(lit(list(ORIGINS)), col("origin"))
    )
    latest = get_latest_versions(
        ranked,
        DRAW_KEY,
        ["saved_at", "_precedence", "origin_id"],
        _logged=F.max("_logged"),
    )
    change_type = (
        when(is_from_log, "kept").when(col("_logged"), "replaced").otherwise("inserted")
    )
    return latest.withColumn("change", change_type).drop("_precedence", "_logged")


def to_json_records(draws: DataFrame) -> DataFrame:
    """Convert draws to the JSON storage schema, replacing ``draw_date`` with a dd-MM-yyyy ``date`` string."""
    return draws.withColumn("draw_date", format_day("draw_date")).withColumnRenamed(
        "draw_date", "date"
    )


def from_json_records(records: DataFrame) -> DataFrame:
    return records.withColumn("date", parse_day("date")).withColumnRenamed(
        "date", "draw_date"
    )


def flatten(draws: DataFrame, keys: Sequence[str] = ("game",)) -> DataFrame:
    """Format each draw as a ``csv_line`` and ``csv_header``, padded to the maximum ball counts in its ``keys`` group.

    Special balls are numbered by position; :func:`to_numeric_series` assigns them to columns by type instead.
    """
    group_window = Window.partitionBy(*keys)
    balls = {"winning": col("winning_numbers"), "special": col("special_numbers.value")}
    with_slot_counts = draws.withColumns(
        {
            f"_{kind}": F.max(size(values)).over(group_window)
            for kind, values in balls.items()
        }
    )

    def map_slots(kind: str, field_fn) -> Column:
        return transform(
            array_repeat(lit(0), col(f"_{kind}")),
            lambda _, index: field_fn(kind, index),
        )

    headers = [
        map_slots(kind, lambda kind, index: concat(lit(f"{kind}_"), index + 1))
        for kind in balls
    ]
    values = [
        map_slots(kind, lambda kind, index: get(balls[kind], index)) for kind in balls
    ]
    return with_slot_counts.select(
        *keys,
        "draw_date",
        concat_ws(",", lit("date,day_of_week,game"), *headers).alias("csv_header"),
        csv_line(
            concat(array(format_day("draw_date"), "day_of_week", "game"), *values)
        ).alias("csv_line"),
    )


def winning_slots() -> dict[str, Column]:
    """Return numeric columns for the first six winning balls; missing or non-numeric balls are null."""
    return {
        name: parse_ball(get("winning_numbers", index))
        for index, name in enumerate(WINNING_SLOTS)
    }


def to_numeric_series(draws: DataFrame) -> DataFrame:
    """Convert each game's draws to numeric rows indexed in date order, with one column per special ball type."""

    def get_special_ball(kind: str) -> Column:
        return parse_ball(
            get(F.filter("special_numbers", lambda ball: ball["type"] == kind), 0)[
                "value"
            ]
        ).alias(kind)

    row_index = (
        row_number()
        .over(Window.partitionBy("game").orderBy("draw_date"))
        .cast("bigint")
        - 1
    )
    numeric_cols = alias_columns(
        **winning_slots(), n_winning=size("winning_numbers")
    ) + list(map(get_special_ball, SPECIAL_TYPES))
    numeric_draws = draws.select(*DRAW_KEY, *numeric_cols)
    return numeric_draws.select(
        *DRAW_KEY, row_index.alias("row_index"), *numeric_draws.columns[len(DRAW_KEY) :]
    )
