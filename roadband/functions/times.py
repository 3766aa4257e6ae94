"""Timestamp parsing, formatting and truncation, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Date, "T" or a single space, time, and up to nine fractional digits. Year 0000 is rejected as an invalid year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def parse_time(text: Column) -> Column:
    """Parse a string as a UTC timestamp, returning null for unsupported formats and invalid dates."""
    return when(
        text.rlike(TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(timestamp: Column) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def hour_start(timestamp: Column) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def second_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1)


def iso_text(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless the fraction is zero."""
    fraction = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    suffix = when(fraction == 0, "").otherwise(
        concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    )
    return concat(translate(second_text(timestamp), " ", "T"), suffix)
