"""Message log audits: sequence gaps, outages, redeliveries and messages that were never stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    pmod,
    struct,
    unix_micros,
)

from roadband.functions.times import MICROS_PER_SECOND
from roadband.operators.ordered import prefix_scan, with_range_blocks
from roadband.sources.messages import filter_storable
from roadband.sources.predictions import with_uuid
from roadband.workspace import materialize


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per gap in the sequence numbers, with the messages before and after it."""
    blocked_messages = with_range_blocks(messages.select("seq", "received_at"), "seq")
    with_previous = prefix_scan(
        blocked_messages, [], "seq", previous={"last": struct("seq", "received_at")}
    )
    return with_previous.select(
        col("last.seq").alias("after_seq"),
        col("seq").alias("before_seq"),
        (col("seq") - col("last.seq") - 1).alias("missing"),
        col("last.received_at").alias("last_received_at"),
        col("received_at").alias("next_received_at"),
    ).where("missing > 0")


def find_outages(messages: DataFrame, min_gap_minutes: int = 30) -> DataFrame:
    """Return intervals of at least ``min_gap_minutes`` with no messages, bounded by the arrivals before and after.

    Such a gap cannot fit inside a time bucket of the same length, so only each bucket's first and last arrival
    are needed. The number of buckets stays small regardless of message volume.
    """
    min_gap_micros = min_gap_minutes * 60 * MICROS_PER_SECOND
    arrival_micros = unix_micros("received_at")
    time_buckets = messages.groupBy(
        arrival_micros - pmod(arrival_micros, lit(min_gap_micros))
    ).agg(
        F.min("received_at").alias("silent_until"),
        F.max("received_at").alias("last_arrival"),
    )
    previous_arrival = lag("last_arrival").over(Window.orderBy("silent_until"))
    gaps = time_buckets.select(previous_arrival.alias("silent_from"), "silent_until")
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")
    return gaps.where(gap_micros >= min_gap_micros).withColumn(
        "silent_seconds", gap_micros / MICROS_PER_SECOND
    )


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Return accidents delivered more than once, with counts of deliveries, distinct payloads and payload changes."""
    payload = struct("latitude", "longitude", "severity").alias("content")
    # Materialize first: the prefix scan reads its input twice, and the parsed columns are much smaller than the JSON.
    deliveries = materialize(
        filter_storable(messages).select("accident_id", "seq", payload), "deliveries"
    ).rows
    key_columns = ["accident_id"]
    with_previous = prefix_scan(
        with_range_blocks(deliveries, "seq", key_columns),
        key_columns,
        "seq",
        previous={"last_content": col("content")},
    )
    delivery_stats = with_previous.groupBy(key_columns).agg(
        count("*").alias("deliveries"),
        count_distinct(
            "content.latitude", "content.longitude", "content.severity"
        ).alias("versions"),
        count_if(col("content") != col("last_content")).alias("changes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return delivery_stats.where("deliveries > 1")


def unstored(
    storable_messages: DataFrame, writes: DataFrame | None, stored: DataFrame
) -> DataFrame:
    """Return accidents with a storable message but no band-keyed row or write, with the sequence range to replay."""
    accidents = storable_messages.groupBy("accident_id").agg(
        count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    if writes is not None:
        accidents = accidents.join(
            writes.select("accident_id").distinct(), "accident_id", "left_anti"
        )
    missing_accidents = with_uuid(accidents).join(
        stored.select("accident_uuid").distinct(), "accident_uuid", "left_anti"
    )
    return missing_accidents.select(
        "accident_id", "accident_uuid", "messages", "first_seq", "last_seq"
    )
