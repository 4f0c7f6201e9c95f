"""Time stamps in the producer's formats, computed without the session time zone.

All conversions go through epoch microseconds or days, so a job gives the
same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range
# a payload timestamp may take.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

EPOCH_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _floor_div(value: Column, unit: int) -> Column:
    return (value - F.pmod(value, F.lit(unit))) / F.lit(unit)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(ts)


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down."""
    return F.unix_millis(ts)


def epoch_text(ts: Column) -> Column:
    """The producer's timestamp text: epoch seconds as decimal digits."""
    return epoch_seconds(ts).cast("string")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(_floor_div(micros, MICROS_PER_DAY).cast("int"))


def date_text(ts: Column) -> Column:
    """The UTC date of a timestamp as yyyy-MM-dd text."""
    return utc_date(ts).cast("string")


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def event_time(ts_raw: Column) -> Column:
    """Event time of a payload timestamp text.

    Accepts epoch seconds (optional sign, ASCII digits, years 1 to 9999)
    and plain ``yyyy-MM-dd`` calendar dates, read as midnight UTC.  Any
    other text, including millisecond values and NULL, gives NULL.
    """
    seconds = ts_raw.try_cast("bigint")
    is_epoch = (
        ts_raw.rlike(EPOCH_TEXT_PATTERN)
        & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    )
    day = F.try_to_date(ts_raw, "yyyy-MM-dd")
    # The parser accepts year 0000, which is no calendar year: require 1 or later.
    is_date = ts_raw.rlike(DATE_TEXT_PATTERN) & day.isNotNull() & (F.year(day) >= 1)
    return (
        F.when(is_epoch, F.timestamp_seconds(seconds))
        .when(is_date, F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400))
    )


def stamp(clock: Column | None = None, style: str = "epoch") -> Column:
    """The producer's time stamp of ``clock`` (default: the query's current time).

    ``style="epoch"`` gives epoch-seconds text, ``style="date"`` yyyy-MM-dd
    text of the UTC date.
    """
    clock = F.current_timestamp() if clock is None else clock
    if style == "epoch":
        return epoch_text(clock)
    if style == "date":
        return date_text(clock)
    raise ValueError("style must be 'epoch' or 'date'")
