"""JSON serialization of accident messages and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, struct, to_json

# Message fields as (JSON field name, data type, DataFrame column name).
# "timestamp" is when the accident happened, and "event_time" is when the message was sent.
MESSAGE_FIELDS = (
    ("id", "string", "accident_id"),
    ("timestamp", "string", "start_time_text"),
    ("latitude", "double", "latitude"),
    ("longitude", "double", "longitude"),
    ("severity", "int", "severity"),
    ("event_time", "string", "event_time_text"),
)
MESSAGE_COLUMNS = [column for _, _, column in MESSAGE_FIELDS]
*ACCIDENT_COLUMNS, SENT_AT_COLUMN = MESSAGE_COLUMNS


def encode_message(sent_at: Column | None = None) -> Column:
    """Serialize the six message columns as UTF-8 JSON, including nulls. ``sent_at`` overrides ``event_time``."""
    overrides = {} if sent_at is None else {SENT_AT_COLUMN: sent_at}
    fields = struct(
        *(
            overrides.get(column, col(column)).alias(name)
            for name, _, column in MESSAGE_FIELDS
        )
    )
    return to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def decode_message(payload: Column) -> Column:
    """Parse a payload into a struct. Mistyped fields are null; all are null unless it is a single JSON object."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type, _ in MESSAGE_FIELDS)
    return from_json(payload.cast("string"), schema, {"allowSingleQuotes": "false"})


def encode_prediction(band: Column, risk_score: Column) -> Column:
    return to_json(struct(band.alias("category"), risk_score.alias("value")))
