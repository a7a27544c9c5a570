"""Parse and validate draw records delivered as one JSON object per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from lagwise.functions.columns import evaluate_once
from lagwise.functions.dates import parse_day
from lagwise.session import ensure_min_partitions
from lagwise.sources.storage import materialize

# Read fields as variants so that type mismatches are detected instead of silently coerced.
DRAW_FILE_SCHEMA = "date variant, day_of_week variant, game variant, winning_numbers variant, special_numbers variant"
SPECIAL_BALL_TYPE = "struct<value:string,type:string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variant types for strings, nulls and integers. Integers wider than 64 bits are parsed as decimals.
_BALL_TYPE_PATTERN = r"^(STRING|VOID|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"


def parse_draw_files(files_df: DataFrame) -> DataFrame:
    """Parse each file and add a ``status``. For 'ok' files, populate the draw columns and set ``body`` to null.

    Otherwise the status is the first failed check: 'bad_json', 'bad_game', 'bad_date' or 'bad_numbers'.
    The result is materialized so that valid and invalid files come from a single parse.
    """
    # Spark stops parsing after the first JSON value. Wrap the body in an array followed by a sentinel,
    # which is the second element only if the body is exactly one complete value.
    sentinel = xxhash64("body")
    wrapped_json = concat(lit("["), "body", lit(',{"seal":'), sentinel, lit("}]"))
    parsed_values = from_json(
        wrapped_json,
        f"array<struct<{DRAW_FILE_SCHEMA}, seal bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = ensure_min_partitions(files_df).withColumn(
        "_values", evaluate_once(parsed_values)
    )

    record = get("_values", 0)
    is_single_object = col("body").rlike(r"\A[ \t\r\n]*\{") & (
        get("_values", 1)["seal"] == sentinel
    )
    winning_numbers, special_numbers = (
        record[name].try_cast("array<variant>")
        for name in ("winning_numbers", "special_numbers")
    )
    draw_fields = {
        "game": _string_or_null(record["game"]),
        "draw_date": parse_day(_string_or_null(record["date"])),
        "day_of_week": record["day_of_week"].try_cast("string"),
        "winning_numbers": record["winning_numbers"].try_cast("array<string>"),
        "special_numbers": coalesce(
            transform(special_numbers, lambda ball: ball.try_cast(SPECIAL_BALL_TYPE)),
            array(),
        ),
    }
    has_valid_ball_types = forall(
        winning_numbers,
        lambda ball: ball.isNull() | schema_of_variant(ball).rlike(_BALL_TYPE_PATTERN),
    )
    status = (
        when(~coalesce(is_single_object, lit(False)), "bad_json")
        .when(draw_fields["game"].isNull(), "bad_game")
        .when(draw_fields["draw_date"].isNull(), "bad_date")
        .when(~coalesce(has_valid_ball_types, lit(False)), "bad_numbers")
        .otherwise("ok")
    )
    valid_columns = {
        name: when(col("status") == "ok", value) for name, value in draw_fields.items()
    }
    quarantine_columns = {"body": when(col("status") != "ok", col("body"))}
    return materialize(
        parsed_df.withColumn("status", status)
        .withColumns(valid_columns | quarantine_columns)
        .drop("_values")
    )


def select_valid_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") == "ok").select(
        "game",
        "draw_date",
        "file_id",
        "saved_at",
        "day_of_week",
        "winning_numbers",
        "special_numbers",
    )


def select_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files to quarantine, each with its raw body and rejection ``reason``."""
    return parsed_df.filter(col("status") != "ok").select(
        "file_id", "saved_at", "file_path", "body", col("status").alias("reason")
    )


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
