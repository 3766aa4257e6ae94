"""Publish accidents to the message log and merge incoming files into the history table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit, when

from roadband.functions.numbers import is_finite
from roadband.functions.payloads import ACCIDENT_COLUMNS, encode_message
from roadband.functions.times import iso_text, parse_time, second_text
from roadband.operators.latest import latest_per_key
from roadband.operators.skew import lookup_join
from roadband.reports.deliveries import manifest
from roadband.sources import records
from roadband.sources.csv_files import open_deliveries
from roadband.sources.folders import Location
from roadband.sources.history import (
    normalize_coordinate_names,
    with_history_column_names,
)
from roadband.sources.logs import MESSAGE_SCHEMA, MessageSink, ProducerBatch
from roadband.workspace import cached, materialize, store

log = logging.getLogger(__name__)

# Logs populated from files include lineage columns that identify each message's source record.
TRACED_MESSAGE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, file_id bigint, file_name string, record_no bigint"
)


@dataclass(frozen=True)
class PublishReport:
    files: int
    incomplete_files: int
    records: int
    messages: int


def publish_files(
    spark: SparkSession, source: str, sink: MessageSink, audit_dir: str
) -> PublishReport:
    """Publish one JSON message per valid record in the CSV files at ``source``, in delivery order.

    Writes the ``manifest`` (one row per file) and ``rejects`` tables to ``audit_dir``, which must be a new directory.
    """
    audit_dir = Location(spark, audit_dir).require_new("the audit").path
    metrics = {
        "incomplete_files": count_if(~records.has_required_columns()),
        "records": F.sum("records"),
        "messages": F.sum("valid_records"),
    }
    with cached(
        records.validate_records(open_deliveries(spark, source).records())
    ) as validated:
        stored_manifest = store(manifest(validated), f"{audit_dir}/manifest", **metrics)
        store(records.rejects(validated), f"{audit_dir}/rejects")
        send_records(validated, sink)
    report = PublishReport(
        stored_manifest.size,
        **{name: stored_manifest.measures[name] or 0 for name in metrics},
    )
    log.info("published %s: %s", source, report)
    return report


def send_records(
    validated: DataFrame, sink: MessageSink, once_as: ProducerBatch | None = None
) -> None:
    """Publish the valid records with the current timestamp as their send time."""
    messages = validated.where("valid").select(*records.RECORD_KEY, *ACCIDENT_COLUMNS)
    sink.send(
        messages,
        records.RECORD_KEY,
        once_as,
        encode_message(iso_text(current_timestamp())),
    )


def backfill_history(
    history: DataFrame, sink: MessageSink, sent_at: str | None = None
) -> None:
    """Publish history rows with finite coordinates and a severity. ``sent_at`` is a timestamp string (default: now)."""
    valid_rows = normalize_coordinate_names(history).where(
        is_finite(col("latitude"))
        & is_finite(col("longitude"))
        & col("severity").isNotNull()
    )
    send_time = iso_text(current_timestamp()) if sent_at is None else lit(sent_at)
    messages = valid_rows.withColumn(
        "start_time_text", second_text(col("start_time"))
    ).select(ACCIDENT_COLUMNS)
    sink.send(messages, payload=encode_message(send_time))


def merge_into_history(
    validated: DataFrame, history: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert each accident's latest delivered record, replacing all its earlier rows, and write ``output_dir/history``.

    ``origin`` marks each row as ``kept``, ``updated`` or ``inserted``. Invalid records, records without an id and
    incomplete files are written to ``output_dir/rejects``. The input history table is not modified.
    """
    columns = ["accident_id", "start_time", "latitude", "longitude", "severity"]
    missing_id = col("valid") & col("accident_id").isNull()
    with cached(
        validated.withColumn("reason", when(missing_id, "id").otherwise(col("reason")))
    ) as flagged:
        store(records.rejects(flagged), f"{output_dir}/rejects")
        valid = flagged.where(col("valid") & ~missing_id).withColumn(
            "start_time", parse_time(col("start_time_text"))
        )
        latest = latest_per_key(
            valid, ["accident_id"], f"struct({', '.join(records.RECORD_KEY)})"
        )
        latest = materialize(latest.select(columns), "corrections")

    existing = normalize_coordinate_names(history).select(columns)
    unchanged = lookup_join(
        existing,
        latest.rows.select("accident_id"),
        ["accident_id"],
        "left_anti",
        latest.size,
    )
    existing_ids = existing.select(
        "accident_id", lit("updated").alias("origin")
    ).distinct()
    upserts = latest.rows.join(existing_ids, "accident_id", "left").fillna(
        "inserted", "origin"
    )
    merged = unchanged.withColumn("origin", lit("kept")).unionByName(upserts)
    return store(with_history_column_names(merged), f"{output_dir}/history").rows
