"""Data quality checks and statistics for current draws (at most one per game and calendar day)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    cbrt,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    mode,
    posexplode,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lagwise.draws.crawl import MAX_CONSECUTIVE_MISSES
from lagwise.draws.markup import SPECIAL_TYPES
from lagwise.draws.records import DRAW_KEY
from lagwise.functions import dates
from lagwise.functions.columns import alias_columns
from lagwise.functions.statistics import Z_90
from lagwise.functions.text import parse_ball
from lagwise.operators.autocorrelation import autocorrelation
from lagwise.operators.series import SeriesFrame
from lagwise.sources.storage import materialize

# Minimum expected count per ball for the chi-square approximation to be valid.
MIN_EXPECTED_FREQUENCY = 5


def audit_ball_counts(draws: DataFrame) -> DataFrame:
    """Report each game's most common ball counts and how many draws deviate from them or fail validation."""
    winning = array_compact("winning_numbers")
    all_balls = concat("winning_numbers", "special_numbers.value")
    violations = {
        "n_bad_balls": exists(all_balls, lambda text: parse_ball(text).isNull()),
        "n_repeated_balls": size(array_distinct(winning)) < size(winning),
        "n_wrong_weekday": ~col("day_of_week").eqNullSafe(
            dates.weekday_name("draw_date")
        ),
        "n_off_day": ~dates.is_draw_day("draw_date"),
    }
    size_counts = draws.groupBy(
        "game",
        *alias_columns(
            winning=size("winning_numbers"), special=size("special_numbers")
        ),
    ).agg(
        count("*").alias("n"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    modal_sizes = F.min(struct(-col("n"), "winning", "special"))
    return size_counts.groupBy("game").agg(
        *alias_columns(
            n_draws=F.sum("n"),
            max_winning=F.max("winning"),
            max_special=F.max("special"),
            usual_winning=modal_sizes["winning"],
            usual_special=modal_sizes["special"],
            n_irregular=F.sum("n") - F.max("n"),
            **{name: F.sum(name) for name in violations},
        )
    )


def find_stale_draws(draws: DataFrame) -> DataFrame:
    """Return draws whose numbers are identical to the game's previous draw, which indicates a stale page."""
    date_window = Window.partitionBy("game").orderBy("draw_date")
    numbers = struct("winning_numbers", "special_numbers")
    flagged = draws.withColumns(
        {
            "_stale": (size("winning_numbers") > 0)
            & numbers.eqNullSafe(lag(numbers).over(date_window)),
            "_number": row_number().over(date_window),
            "previous_date": lag("draw_date").over(date_window),
        }
    )

    def last_non_stale(name: str) -> Column:
        return F.max(when(~col("_stale"), col(name))).over(date_window)

    with_original = flagged.withColumns(
        {
            "original_date": last_non_stale("draw_date"),
            "repeat_no": col("_number") - last_non_stale("_number"),
        }
    )
    return with_original.filter("_stale").select(
        *DRAW_KEY, "previous_date", "original_date", "repeat_no", "winning_numbers"
    )


def find_calendar_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of consecutive draw days missing between each game's first and last record."""
    on_draw_days = records.filter(dates.is_draw_day("draw_date"))
    recorded_days = on_draw_days.select(
        "game", dates.draw_day_number("draw_date").alias("_day")
    ).distinct()
    day = col("_day")
    previous_day = col("_previous")
    gap_size = day - previous_day - 1
    return (
        recorded_days.withColumn(
            "_previous", lag(day).over(Window.partitionBy("game").orderBy(day))
        )
        .filter(gap_size > 0)
        .select(
            "game",
            *alias_columns(
                gap_start=dates.draw_day_from_number(previous_day + 1),
                gap_end=dates.draw_day_from_number(day - 1),
                missed_days=gap_size,
                would_stop_crawl=gap_size >= MAX_CONSECUTIVE_MISSES,
            ),
        )
    )


def ball_frequencies(draws: DataFrame) -> DataFrame:
    """Compute each ball's frequency and recency per game and ``kind`` ('winning' or a special type)."""
    draws_since = (
        row_number()
        .over(Window.partitionBy("game").orderBy(desc("draw_date")))
        .cast("bigint")
        - 1
    )
    balls = concat(
        transform(
            "winning_numbers",
            lambda text: struct(*alias_columns(value=text, type=lit("winning"))),
        ),
        F.filter("special_numbers", lambda ball: ball["type"].isin(*SPECIAL_TYPES)),
    )
    counts = (
        draws.withColumn("_later", draws_since)
        .select(*DRAW_KEY, "_later", inline(balls))
        .groupBy(
            "game", *alias_columns(kind=col("type"), ball=parse_ball(col("value")))
        )
        .agg(
            *alias_columns(
                n_times=count("*"),
                last_date=F.max("draw_date"),
                draws_since=F.min("_later"),
            )
        )
        .filter(isnotnull("ball"))
    )
    share = col("n_times") / F.sum("n_times").over(Window.partitionBy("game", "kind"))
    return counts.select(
        "game",
        "kind",
        "ball",
        "n_times",
        share.alias("share"),
        "last_date",
        "draws_since",
    )


def chi_square_uniformity(
    draws: DataFrame, ball_range: tuple[int, int] | None = None
) -> DataFrame:
    """Run Pearson's chi-square test for uniformity over each game's ``n_numbers``, at the 5% significance level.

    ``ball_range`` sets the possible numbers. It defaults to the range from 1 (or 0, if drawn) to the highest
    number drawn. Numbers never drawn have an observed count of zero. Only draws with the game's most common
    number of distinct balls are included, and repeats of the previous draw are excluded. ``chi_square`` is
    corrected for sampling without replacement (Joe, 1993). ``z_score`` is its normal approximation (Wilson and
    Hilferty, 1931) and is null if the sample is too small.
    """
    numbers = col("winning_numbers")
    game_window = Window.partitionBy("game")
    is_stale = numbers.eqNullSafe(lag(numbers).over(game_window.orderBy("draw_date")))
    balls = array_distinct(array_compact(transform(numbers, parse_ball)))
    if ball_range:
        balls = F.filter(balls, lambda ball: ball.between(*ball_range))
    flagged = draws.select(
        "game", *alias_columns(_balls=balls, _size=size(numbers), _stale=is_stale)
    )
    valid_draws = flagged.filter(
        ~col("_stale") & (size("_balls") == col("_size")) & (col("_size") > 0)
    )
    regular_draws = valid_draws.withColumn(
        "_usual", mode("_size", deterministic=True).over(game_window)
    ).filter("_size = _usual")
    counts = (
        regular_draws.withColumn("_ball", explode("_balls"))
        .groupBy("game", "_size", "_ball")
        .count()
    )

    min_ball, max_ball = map(
        lit, ball_range or (least(F.min("_ball"), lit(1)), F.max("_ball"))
    )
    n_balls = F.sum("count")
    n_numbers = (max_ball - min_ball + 1).cast("bigint")
    raw_chi_square = n_numbers * F.sum(F.pow("count", 2)) / n_balls - n_balls
    chi_square = try_divide(
        raw_chi_square * (n_numbers - 1), n_numbers - F.max("_size")
    )
    dof = when(
        (n_numbers > 1) & (n_balls >= MIN_EXPECTED_FREQUENCY * n_numbers), n_numbers - 1
    )
    variance = 2 / (9 * dof)
    z_score = (cbrt(chi_square / dof) - 1 + variance) / sqrt(variance)
    count_cols = alias_columns(
        n_balls=n_balls, n_numbers=n_numbers, n_never_drawn=n_numbers - count("*")
    )
    result_cols = alias_columns(
        chi_square=chi_square, z_score=z_score, looks_fair=z_score <= Z_90
    )
    return counts.groupBy("game").agg(*count_cols, *result_cols)


def slot_autocorrelation(draws: DataFrame) -> DataFrame:
    """Compute the autocorrelation of each winning ``slot``. Lags skip draws with no number in that slot."""
    balls = draws.select(
        *DRAW_KEY, posexplode("winning_numbers").alias("_index", "_text")
    )
    numbers = balls.select(
        *DRAW_KEY, *alias_columns(slot=col("_index") + 1, ball=parse_ball(col("_text")))
    ).dropna()
    series = SeriesFrame.of(
        materialize(numbers), order_by=["draw_date"], keys=["game", "slot"]
    )
    return (
        autocorrelation(series)
        .filter(col("lag") > 0)
        .select("game", "slot", "lag", "n", "acf", "significant")
    )
