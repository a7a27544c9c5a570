"""Date, draw calendar and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    pmod,
    trunc,
    unix_date,
    when,
)

from lagwise.functions.columns import as_column

# Draws are held on Wednesdays and Sundays (Monday = 0).
DRAW_WEEKDAYS = (2, 6)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH_WEEKDAY = 3


def parse_day(text: Column | str) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format, returning null for invalid input."""
    text = as_column(text)
    iso = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"), iso.try_cast("date")
    )


def format_day(day: Column | str) -> Column:
    """Format a date as ``dd-MM-yyyy``."""
    iso = as_column(day).cast("string")
    return concat_ws("-", iso.substr(9, 2), iso.substr(6, 2), iso.substr(1, 4))


def weekday_name(day: Column | str) -> Column:
    return lit(list(WEEKDAY_NAMES))[F.weekday(day)]


def is_draw_day(day: Column | str) -> Column:
    return F.weekday(day).isin(*DRAW_WEEKDAYS)


def draw_day_number(day: Column | str) -> Column:
    """Return the sequence number of the last draw day on or before ``day``; consecutive draw days differ by one."""
    week = floor((unix_date(day) + _EPOCH_WEEKDAY) / 7)
    week_to_date_draws = sum(
        (F.weekday(day) >= weekday).cast("int") for weekday in DRAW_WEEKDAYS
    )
    return (week * len(DRAW_WEEKDAYS) + week_to_date_draws - 1).cast("int")


def draw_day_from_number(day_number: Column) -> Column:
    """Convert a :func:`draw_day_number` back to its draw date."""
    week = floor(day_number / len(DRAW_WEEKDAYS))
    weekday = lit(list(DRAW_WEEKDAYS))[pmod(day_number, len(DRAW_WEEKDAYS))]
    return date_from_unix_date((week * 7 + weekday - _EPOCH_WEEKDAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    elapsed = (as_column(end) - as_column(start)).cast("interval second")
    return elapsed.cast("decimal(18,6)").cast("double")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp without time zone to integer microseconds since the Unix epoch."""
    elapsed = (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "interval second"
    )
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def is_late(
    event_time: Column | str = "ts", arrival_time: Column | str = "arrived_at"
) -> Column:
    """Return whether a reading arrived more than an hour after its event time."""
    return as_column(arrival_time) > as_column(event_time) + expr("INTERVAL 1 HOUR")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(as_column(timestamp).cast("date"), "week")


def quarter_start(timestamp: Column | str) -> Column:
    return trunc(as_column(timestamp).cast("date"), "quarter")
