"""Build and maintain the prediction tables."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from roadband.jobs import tables
from roadband.reports.deliveries import get_known_ids
from roadband.reports.message_log import unstored
from roadband.sources import messages, records
from roadband.sources.dataset import Dataset
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    ID_KEYED_LAYOUT,
    REPORT_COLUMNS,
)
from roadband.workspace import materialize, new_scratch_path

AUDITED_AT = datetime(2024, 3, 15, tzinfo=UTC)


def create_and_load_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both layouts twice to simulate a redeployment, then compare their row counts per band.

    The namespace and its directory are specific to this run and are dropped when it finishes.
    """
    writes_df = Dataset(spark, data_dir).writes
    namespace = f"accidents_{uuid.uuid4().hex}"
    scratch_dir = new_scratch_path(spark, "layouts")
    for _ in range(2):
        tables.apply_write_log(
            writes_df, *tables.create_tables(spark, namespace, scratch_dir).values()
        )
    views = (
        spark.table(f"{namespace}.predictions_{layout.name}")
        for layout in (BAND_KEYED_LAYOUT, ID_KEYED_LAYOUT)
    )
    comparison_df = materialize(
        tables.compare_layouts(writes_df, *views), "layout-counts"
    ).rows
    spark.sql(f"DROP DATABASE {namespace} CASCADE")
    return comparison_df


def upsert_by_band_and_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the band-keyed table from the write log."""
    table = KeyedTable(
        spark, new_scratch_path(spark, "by-band"), BAND_KEYED_LAYOUT
    ).create()
    tables.apply_write_log(Dataset(spark, data_dir).writes, table)
    return table.read().select(BAND_KEYED_LAYOUT.columns)


def compact_writes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log to one row per accident."""
    return tables.compact_log(
        Dataset(spark, data_dir).writes, new_scratch_path(spark, "by-id")
    )


def merge_writes_into_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to the stored band-keyed table."""
    data = Dataset(spark, data_dir)
    return tables.merge_writes(
        data.stored, data.writes, new_scratch_path(spark, "merged")
    )


def rescore_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored table with the current model, removing stale rows in outdated bands."""
    data = Dataset(spark, data_dir)
    return tables.rescore(
        data.stored, data.current_model(), new_scratch_path(spark, "rescored")
    )


def replay_unstored_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lost batches by building band-keyed rows for accidents that were sent but never stored."""
    data = Dataset(spark, data_dir)
    table = KeyedTable(
        spark, new_scratch_path(spark, "replayed"), BAND_KEYED_LAYOUT
    ).create()
    storable_df = materialize(messages.filter_storable(data.messages), "storable").rows
    tables.replay_missing_accidents(
        storable_df,
        unstored(storable_df, data.writes, data.stored),
        data.current_model(),
        table,
    )
    return table.read().select(BAND_KEYED_LAYOUT.columns)


def repair_predictions_table(
    spark: SparkSession, data_dir: str, audited_at: datetime = AUDITED_AT
) -> DataFrame:
    """Audit the live table for missing accidents, apply the post-audit writes, then replay the missing accidents."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "repaired")
    table = KeyedTable(spark, f"{scratch_dir}/table", BAND_KEYED_LAYOUT).create()
    storable_df = materialize(messages.filter_storable(data.messages), "storable").rows
    is_before_audit = coalesce(col("event_time") < lit(audited_at), lit(False))

    tables.import_legacy_table(data.stored, table)
    tables.apply_write_log(data.writes.where(is_before_audit), table)
    missing_df = tables.audit(storable_df, table, f"{scratch_dir}/unstored")
    tables.apply_write_log(data.writes.where(~is_before_audit), table)
    repaired_df = tables.replay_missing_accidents(
        storable_df, missing_df, data.current_model(), table
    )
    return repaired_df.select(*BAND_KEYED_LAYOUT.key, *REPORT_COLUMNS, "outcome")


def migrate_to_id_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored table to the ID-keyed layout, recovering IDs from the files and the message log."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "migrated")
    known_ids_df = get_known_ids(
        records.validate_records(data.files.records()), messages.decode(data.messages)
    )
    table = KeyedTable(spark, f"{scratch_dir}/by-id", ID_KEYED_LAYOUT).create()
    return tables.migrate_to_id_keyed(
        data.stored, known_ids_df, table, f"{scratch_dir}/unmatched"
    )


def clustered_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table sorted by key to enable data skipping by band and UUID range."""
    return tables.export_snapshot(
        Dataset(spark, data_dir).stored, new_scratch_path(spark, "snapshot")
    )
