"""Exports, audits and statistics for the stored draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from lagwise.draws import audit, records
from lagwise.session import shuffle_partition_count
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.storage import materialize
from lagwise.sources.tables import read_table


def draw_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each draw as a CSV line with as many ball columns as its game needs, replacing the previous export."""
    lines = materialize(records.flatten(_read_current_draws(spark, data_dir)))
    with OutputFolder(spark, output_dir).publish() as pending:
        pending.csv_lines("draws_csv", lines, ["game"], ["draw_date"])
    return lines


def draw_numeric_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_per_game: bool = True,
) -> DataFrame:
    """Convert each game's draws to a date-ordered numeric series.

    Writes ``series_csv`` in the layout the CSV loader expects: one file per game, in a directory named by the
    game's MD5 hash, with the date as the index followed by six winning numbers. If ``file_per_game`` is False,
    games share files and the game is the index; read those by passing ``key_column`` to ``read_csv_series``.
    """
    with OutputFolder(spark, output_dir).publish() as pending:
        series = pending.keep(
            "series", records.to_numeric_series(_read_current_draws(spark, data_dir))
        )
        keyed_df = series.withColumn("game_key", md5("game"))
        slot_columns = records.WINNING_SLOTS
        if file_per_game:
            pending.csv_per_key(
                "series_csv",
                keyed_df.select("draw_date", *slot_columns, "game_key"),
                "game_key",
                ["draw_date"],
            )
        else:
            sorted_df = keyed_df.repartition(
                shuffle_partition_count(spark), "game_key"
            ).sortWithinPartitions("game_key", "draw_date")
            pending.csv("series_csv", sorted_df.select("game", *slot_columns))
    return series


def draw_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slot counts, irregular ball counts, invalid balls and weekday mismatches per game."""
    return audit.audit_ball_counts(_read_current_draws(spark, data_dir))


def draw_stale_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draws that repeat the previous draw's numbers, which a duplicate-row check would miss."""
    return audit.find_stale_draws(_read_current_draws(spark, data_dir))


def draw_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing draw dates in each game's history."""
    return audit.find_calendar_gaps(
        records.parse_valid_records(read_table(spark, data_dir, "draws"))
    )


def draw_ball_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and recency of each ball per game."""
    return audit.ball_frequencies(_read_current_draws(spark, data_dir))


def draw_fairness_test(
    spark: SparkSession, data_dir: str, ball_range: tuple[int, int] | None = None
) -> DataFrame:
    """Run a chi-square uniformity test on each game's winning numbers."""
    return audit.chi_square_uniformity(_read_current_draws(spark, data_dir), ball_range)


def draw_slot_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of draws per game and winning slot."""
    return audit.slot_autocorrelation(_read_current_draws(spark, data_dir))


def _read_current_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_latest_draws(read_table(spark, data_dir, "draws"))
