"""Jobs that create and maintain the predictions tables. Existing files are never overwritten."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    size,
    when,
)

from roadband.model.bundle import SeverityModel
from roadband.model.scoring import predict, probabilities
from roadband.operators.latest import latest_per_key
from roadband.operators.skew import lookup_join
from roadband.reports.message_log import unstored
from roadband.sources.folders import Location, PartitionedFolder
from roadband.sources.keyed_table import CompactionReport, KeyedTable
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    ID_KEYED_LAYOUT,
    LAYOUTS,
    REPORT_COLUMNS,
    to_writes,
    band_keyed,
    current_rows,
    id_keyed,
    latest_row_aggregates,
    open_table,
    with_uuid,
)
from roadband.workspace import materialize, store

log = logging.getLogger(__name__)

EXPORT_FILE_ROWS = 4_000_000


def create_tables(
    spark: SparkSession, namespace: str, base_path: str
) -> dict[str, KeyedTable]:
    """Create the namespace and one table per layout if they do not exist, and return the tables by layout name.

    The tables are registered in the catalog as ``predictions_by_band`` and ``predictions_by_id``.
    """
    base_path = Location(spark, base_path).uri()
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": namespace, "folder": base_path},
    )
    tables = {
        name: KeyedTable(spark, f"{base_path}/{name}", layout).create()
        for name, layout in LAYOUTS.items()
    }
    for name, table in tables.items():
        table.register(f"{namespace}.predictions_{name}")
    return tables


def apply_write_log(writes_df: DataFrame, *tables: KeyedTable) -> None:
    """Upsert a write log into tables of either layout. The operation is idempotent."""
    for table in tables:
        table.upsert(current_rows(writes_df, table.layout), one_per_key=True)


def compact(spark: SparkSession, path: str) -> CompactionReport:
    """Compact the predictions table at ``path``, of either layout. Safe to run concurrently with the table's writer."""
    report = open_table(spark, path).compact()
    log.info(
        "compacted %s from %d to %d files",
        path,
        report.files_before,
        report.files_after,
    )
    return report


def compare_layouts(
    writes_df: DataFrame, band_keyed_df: DataFrame, id_keyed_df: DataFrame
) -> DataFrame:
    """Count the distinct writes and the resulting rows in each layout, per band."""
    inputs = {
        "writes": writes_df.select("predicted_risk", "write_seq").distinct(),
        "band_keyed_rows": band_keyed_df,
        "id_keyed_rows": id_keyed_df,
    }
    tagged_dfs = (
        df.select("predicted_risk", lit(name).alias("input"))
        for name, df in inputs.items()
    )
    count_columns = (count_if(col("input") == name).alias(name) for name in inputs)
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("predicted_risk")
        .agg(*count_columns)
    )


def compact_log(writes_df: DataFrame, path: str) -> DataFrame:
    """Save the latest write for each accident, with the number of earlier writes it supersedes."""
    # Counting shuffles every write, so it runs as a separate aggregation over just two columns.
    counts_df = writes_df.groupBy("accident_id").agg(
        (count_distinct("write_seq") - 1).alias("superseded_writes")
    )
    return store(id_keyed(writes_df).join(counts_df, "accident_id"), path).rows


def merge_writes(stored_df: DataFrame, writes_df: DataFrame, path: str) -> DataFrame:
    """Merge newer writes with a stored band-keyed table and write the result to ``path``.

    The ``outcome`` column records whether each key was ``kept``, ``updated`` or ``inserted``.
    """
    existing_df = _with_null_write_seq(stored_df).withColumn("is_stored", lit(True))
    updates_df = band_keyed(writes_df).withColumn("is_stored", lit(False))
    outcome = (
        when(bool_and("is_stored"), "kept")
        .when(bool_or("is_stored"), "updated")
        .otherwise("inserted")
    )
    merged_df = (
        existing_df.unionByName(updates_df)
        .groupBy(*BAND_KEYED_LAYOUT.key)
        .agg(
            *(min_by(column, "is_stored").alias(column) for column in REPORT_COLUMNS),
            outcome.alias("outcome"),
        )
    )
    return store(merged_df, path).rows


def import_legacy_table(legacy_df: DataFrame, table: KeyedTable) -> None:
    """Upsert a legacy band-keyed table into a keyed table. Imported rows are treated as older than any write."""
    table.upsert(_with_null_write_seq(legacy_df))


def audit(storable_df: DataFrame, table: KeyedTable, path: str) -> DataFrame:
    """Write the accidents that have a decoded message in ``storable_df`` but no row in ``table`` (either layout)."""
    stored_df = (
        table.read() if table.layout == BAND_KEYED_LAYOUT else with_uuid(table.read())
    )
    return store(unstored(storable_df, writes=None, stored=stored_df), path).rows


def replay_missing_accidents(
    storable_df: DataFrame,
    missing_df: DataFrame,
    model: SeverityModel,
    table: KeyedTable,
) -> DataFrame:
    """Rescore the decoded messages of the accidents in ``missing_df`` and upsert them into a table of either layout.

    The replay is the table's latest writer, so it replaces any rows stored under the same keys since the audit. An
    accident's rows in other bands are left in place. Returns the repaired table with an ``outcome`` column that
    records whether the replay ``inserted``, ``updated`` or ``kept`` each row.
    """
    missing_ids = materialize(missing_df.select("accident_id"), "lost")
    messages_df = lookup_join(
        storable_df, missing_ids.rows, ["accident_id"], "left_semi", missing_ids.size
    )
    # Messages from the same location get the same score, so only score the latest one per accident and location.
    latest_df = latest_per_key(
        messages_df, ["accident_id", "latitude", "longitude"], "seq"
    )

    key_columns = list(table.layout.key)
    previous_turn = table.last_turn()
    existing_keys_df = table.read().select(
        *key_columns, lit("updated").alias("outcome")
    )
    table.upsert(with_uuid(to_writes(predict(latest_df, probabilities(model)))))
    outcome = when(
        col("turn") > previous_turn, coalesce("outcome", lit("inserted"))
    ).otherwise("kept")
    return (
        table.read()
        .join(existing_keys_df, key_columns, "left")
        .withColumn("outcome", outcome)
    )


def migrate_to_id_keyed(
    stored_df: DataFrame,
    known_ids_df: DataFrame,
    table: KeyedTable,
    unmatched_path: str,
) -> DataFrame:
    """Migrate each accident's latest band-keyed row to an id-keyed table, mapping its UUID to an ``accident_id``.

    Rows of accidents with no known id are written to ``unmatched_path``. Any write takes precedence over a migrated
    row, and the migration is idempotent. Returns the ``outcome`` and ``stored_rows`` count for each accident.
    """
    id_lookup_df = with_uuid(known_ids_df.select("accident_id").dropna().distinct())
    latest_df = stored_df.groupBy("accident_uuid").agg(
        *latest_row_aggregates("predicted_risk", *REPORT_COLUMNS),
        count("*").alias("stored_rows"),
    )
    outcome = (
        when(col("accident_id").isNull(), "unmatched")
        .otherwise("migrated")
        .alias("outcome")
    )
    joined_df = latest_df.join(id_lookup_df, "accident_uuid", "left")
    report_df = materialize(
        joined_df.select(
            "accident_uuid", "accident_id", outcome, *latest_df.columns[1:]
        ),
        "migration",
    ).rows

    null_columns = {
        "write_seq": lit(None).cast("bigint"),
        "risk_value": lit(None).cast("double"),
    }
    table.upsert(
        report_df.where("outcome = 'migrated'")
        .withColumns(null_columns)
        .select(ID_KEYED_LAYOUT.columns)
    )
    unmatched_df = stored_df.join(
        report_df.where("outcome = 'unmatched'"), "accident_uuid", "left_semi"
    )
    PartitionedFolder(
        stored_df.sparkSession, unmatched_path, stored_df.schema.toDDL()
    ).write_part(0, unmatched_df)
    return report_df


def rescore(stored_df: DataFrame, model: SeverityModel, path: str) -> DataFrame:
    """Rescore each accident's latest row with ``model`` and write a band-keyed table with one row per accident.

    Returns the changes for each accident, including the number of rows removed from other bands.
    """
    latest_df = stored_df.groupBy("accident_uuid").agg(
        *latest_row_aggregates("predicted_risk", *REPORT_COLUMNS),
        collect_set("predicted_risk").alias("bands"),
    )
    scored_df = predict(
        latest_df.withColumnRenamed("predicted_risk", "old_risk"), probabilities(model)
    )
    removed_count = (
        size(array_remove("bands", col("predicted_risk")))
        .cast("bigint")
        .alias("removed_rows")
    )
    changes_df = scored_df.select(
        "accident_uuid",
        "old_risk",
        "predicted_risk",
        "risk_value",
        *REPORT_COLUMNS,
        removed_count,
    )
    changes_df = materialize(changes_df, "rescored").rows
    store(changes_df.select("accident_uuid", "predicted_risk", *REPORT_COLUMNS), path)
    return changes_df.drop("accident_time", "actual_severity", "event_time")


def export_snapshot(
    band_keyed_df: DataFrame, path: str, file_rows: int = EXPORT_FILE_ROWS
) -> DataFrame:
    """Write a snapshot partitioned by band and sorted by UUID, then read it back with a ``row_no`` column.

    Files within a band have non-overlapping UUID ranges. Range partitioning on the full key spreads a large band
    across many tasks. ``row_no`` is a row's position in its file plus the row counts of the band's preceding files,
    which avoids a second sort on read.
    """
    key_columns = list(BAND_KEYED_LAYOUT.key)
    sorted_df = band_keyed_df.repartitionByRange(*key_columns).sortWithinPartitions(
        key_columns
    )
    sorted_df.write.option("maxRecordsPerFile", file_rows).partitionBy(
        "predicted_risk"
    ).parquet(path)

    snapshot_df = band_keyed_df.sparkSession.read.schema(band_keyed_df.schema).parquet(
        path
    )
    snapshot_df = snapshot_df.select(
        "*",
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("index"),
    )
    file_stats_df = snapshot_df.groupBy("predicted_risk", "file").agg(
        F.min("accident_uuid").alias("from"), count("*").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("predicted_risk").orderBy("from")
    )
    offsets_df = file_stats_df.select(
        "file", (running_total - col("size") + 1).alias("start")
    )
    value_columns = [
        column for column in band_keyed_df.columns if column not in key_columns
    ]
    return snapshot_df.join(offsets_df, "file").select(
        *key_columns, (col("start") + col("index")).alias("row_no"), *value_columns
    )


def _with_null_write_seq(df: DataFrame) -> DataFrame:
    return df.withColumn("write_seq", lit(None).cast("bigint")).select(
        BAND_KEYED_LAYOUT.columns
    )
