"""Decode and validate accident messages, separating storable messages from dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, octet_length, when

from roadband.functions.payloads import MESSAGE_COLUMNS, decode_message
from roadband.functions.structs import expand_struct_once
from roadband.functions.times import parse_time
from roadband.operators.latest import latest_per_key

# Maps each required column to the reject reason reported when it is null.
REQUIRED_FIELDS = {
    "accident_id": "id",
    "latitude": "latitude",
    "longitude": "longitude",
    "severity": "severity",
}

DEAD_LETTER_SCHEMA = "seq bigint, received_at timestamp, reason string, accident_id string, payload_size bigint, payload binary"


def decode(messages: DataFrame) -> DataFrame:
    """Add the six fields decoded from ``payload``, plus the parsed ``accident_time`` and ``event_time`` timestamps.

    No rows are dropped, even for malformed payloads. Supports streaming DataFrames.
    """
    return messages.select(
        "*", expand_struct_once(decode_message(col("payload"))).alias(*MESSAGE_COLUMNS)
    ).withColumns(
        {
            "accident_time": parse_time(col("start_time_text")),
            "event_time": parse_time(col("event_time_text")),
        }
    )


def is_storable() -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_FIELDS))


def filter_storable(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with an ID, coordinates and a severity. Value ranges are not validated."""
    return decode(messages).where(is_storable()).drop("payload")


def latest_per_accident(decoded_df: DataFrame) -> DataFrame:
    """Return the message with the highest ``seq`` for each accident."""
    return latest_per_key(decoded_df, ["accident_id"], "seq")


def with_reject_reason(decoded_df: DataFrame) -> DataFrame:
    """Add the reject ``reason``, which is null for storable messages. Only rejected messages retain their payload."""
    is_unreadable = expr(
        " AND ".join(f"{column} IS NULL" for column in MESSAGE_COLUMNS)
    )
    missing_field_reasons = (
        when(isnull(column), reason) for column, reason in REQUIRED_FIELDS.items()
    )
    return decoded_df.withColumns(
        {
            "reason": coalesce(
                when(is_unreadable, "unreadable"), *missing_field_reasons
            ),
            "payload_size": octet_length("payload").cast("bigint"),
            "payload": when(~is_storable(), col("payload")),
        }
    )


def select_dead_letters(validated_df: DataFrame) -> DataFrame:
    """Return rejected messages with their reject reason and original payload."""
    return validated_df.where("reason IS NOT NULL").select(
        "seq", "received_at", "reason", "accident_id", "payload_size", "payload"
    )
