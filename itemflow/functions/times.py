"""Timestamp helpers based on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    try_subtract,
    unix_micros,
    weekday,
    when,
)

from itemflow.functions.numbers import floor_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of years 1 to 9999, in epoch microseconds.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999

_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_TIME = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_HOURS_MINUTES}:[0-5]\d(?:\.\d{{1,6}})?"
_ISO_TIME = rf"\A({_LOCAL_TIME})(?:Z|[+-]{_HOURS_MINUTES})\z"


def is_in_date_range(micros: Column) -> Column:
    """Return whether the timestamp falls within years 1 to 9999."""
    return micros.between(MIN_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS)


def utc_day(micros: Column) -> Column:
    """Return the UTC date, or null outside years 1 to 9999."""
    return when(
        is_in_date_range(micros),
        date_from_unix_date(floor_divide(micros, DAY).cast("int")),
    )


def event_day() -> Column:
    """Return the UTC date of ``event_timestamp``, aliased as ``event_day``."""
    return utc_day(col("event_timestamp")).alias("event_day")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def hour_start(micros: Column) -> Column:
    """Truncate a timestamp to the hour, returning null outside years 1 to 9999."""
    return when(is_in_date_range(micros), micros - pmod(micros, lit(HOUR)))


def is_within_interval(start: Column, end: Column, interval_micros: int) -> Column:
    """Return whether ``end - start`` is between 0 and ``interval_micros`` inclusive. Never null, never overflows."""
    return coalesce(try_subtract(end, start).between(0, interval_micros), lit(False))


def is_iso_time(text: Column) -> Column:
    """Check for a valid ISO timestamp with an offset and at most six fractional digits. Null input returns null."""
    return when(text.isNotNull(), _local_micros(text).isNotNull())


def parse_iso_micros(text: Column) -> Column:
    """Parse an ISO timestamp to epoch microseconds, returning null for invalid input.

    The offset is applied manually because a cast rejects offsets over 18 hours.
    """
    signed_hhmm = replace(substring(text, -6, 6), lit(":")).try_cast("bigint")
    offset = (
        call_function("div", signed_hhmm, lit(100)) * HOUR + signed_hhmm % 100 * MINUTE
    )
    return _local_micros(text) - when(text.endswith("Z"), 0).otherwise(offset)


def format_utc_timestamp(micros: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, which sorts chronologically. Null outside years 1 to 9999."""
    fraction = pmod(micros, lit(SECOND))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = timestamp_add(
        "MICROSECOND", when(is_in_date_range(micros), micros - fraction), epoch
    ).cast("string")
    fraction_digits = lpad(fraction.cast("string"), 6, "0")
    return concat(
        overlay(whole_seconds, lit("T"), 11), lit("."), fraction_digits, lit("+00:00")
    )


def _local_micros(text: Column) -> Column:
    """Parse an ISO timestamp to epoch microseconds, ignoring its offset. Invalid input returns null."""
    return unix_micros(
        concat(regexp_extract(text, _ISO_TIME, 1), lit("Z")).try_cast("timestamp")
    )
