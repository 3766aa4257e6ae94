"""Ingest CSV files and historical data into the message log, and audit the inputs and the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadband.functions.payloads import MESSAGE_COLUMNS
from roadband.jobs import publishing
from roadband.jobs.chain import run_band_count_pipeline
from roadband.reports import deliveries, history, message_log
from roadband.sources import messages, records
from roadband.sources.dataset import Dataset
from roadband.sources.logs import ParquetLog
from roadband.workspace import new_scratch_path, store

BACKFILL_SENT_AT = "2024-04-01T00:00:00"


def publish_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid CSV record and return the decoded messages read back from the log."""
    scratch_dir = new_scratch_path(spark, "publish")
    log = ParquetLog(
        spark, f"{scratch_dir}/messages", publishing.TRACED_MESSAGE_SCHEMA
    ).create()
    publishing.publish_files(
        spark, Dataset(spark, data_dir).files.path, log, f"{scratch_dir}/audit"
    )
    return _read_decoded_messages(log, "file_id", "record_no", *MESSAGE_COLUMNS).drop(
        "event_time_text"
    )


def files_to_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return each band's message count, stored row count and share."""
    data = Dataset(spark, data_dir)
    return run_band_count_pipeline(
        spark, data.files.path, data.models_path, new_scratch_path(spark, "chain")
    )


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file before loading: encoding, missing columns, and total and valid record counts."""
    return deliveries.manifest(_load_validated_records(Dataset(spark, data_dir))).drop(
        "file_name"
    )


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records and files that fail validation, so the reasons can be reported to their senders."""
    rejected_df = records.rejects(_load_validated_records(Dataset(spark, data_dir)))
    return store(rejected_df, new_scratch_path(spark, "quarantine")).rows.drop(
        "file_name"
    )


def csv_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier files, which would republish all of their records."""
    return deliveries.find_duplicate_files(Dataset(spark, data_dir).files.files())


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file, as a load without an explicit schema would."""
    return deliveries.infer_column_types(Dataset(spark, data_dir).files.records()).drop(
        "file_name"
    )


def merge_files_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and new accidents from the CSV files into the training history."""
    data = Dataset(spark, data_dir)
    return publishing.merge_into_history(
        _load_validated_records(data), data.history, new_scratch_path(spark, "history")
    )


def history_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a message log from the history and return the decoded messages read back from it."""
    log = ParquetLog(spark, new_scratch_path(spark, "backfill")).create()
    publishing.backfill_history(Dataset(spark, data_dir).history, log, BACKFILL_SENT_AT)
    return _read_decoded_messages(log, *MESSAGE_COLUMNS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message log into a flat, typed table with one row per message, including malformed ones."""
    decoded_df = messages.decode(Dataset(spark, data_dir).messages)
    return decoded_df.select("seq", *MESSAGE_COLUMNS, "accident_time", "event_time")


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that cannot be stored to a dead-letter table, including their payloads."""
    dead_letters_df = messages.select_dead_letters(
        messages.with_reject_reason(messages.decode(Dataset(spark, data_dir).messages))
    )
    return store(dead_letters_df, new_scratch_path(spark, "dead-letters")).rows.drop(
        "payload"
    )


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, out-of-range and duplicate data in the history by month."""
    return history.quality_profile(Dataset(spark, data_dir).history)


def reconcile_files_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accident's CSV records reached the message log unchanged."""
    data = Dataset(spark, data_dir)
    return deliveries.reconcile(
        _load_validated_records(data), messages.filter_storable(data.messages)
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that were sent more than once and report whether the redeliveries changed any values."""
    return message_log.find_redeliveries(Dataset(spark, data_dir).messages)


def log_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the message log's sequence numbers, which a scorer would silently skip."""
    return message_log.find_sequence_gaps(Dataset(spark, data_dir).messages)


def log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least 30 minutes with no messages, during which the dashboard was not updated."""
    return message_log.find_outages(Dataset(spark, data_dir).messages)


def unstored_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that were sent but never stored, so that lost batches can be replayed."""
    data = Dataset(spark, data_dir)
    return message_log.unstored(
        messages.filter_storable(data.messages), data.writes, data.stored
    )


def _load_validated_records(data: Dataset) -> DataFrame:
    return records.validate_records(data.files.records())


def _read_decoded_messages(log: ParquetLog, *columns: str) -> DataFrame:
    return messages.decode(log.read()).select(*columns, col("payload").cast("string"))
