"""The band-keyed and ID-keyed layouts of the predictions table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, struct, unix_micros

from roadband.functions.keys import accident_uuid
from roadband.operators.latest import latest_per_key, read_log_tail
from roadband.sources.folders import Location
from roadband.sources.keyed_table import KeyedTable, TableLayout, write_order_expr

REPORT_SCHEMA = "accident_time timestamp, latitude double, longitude double, actual_severity int, event_time timestamp"
WRITE_SCHEMA = f"write_seq bigint, accident_id string, predicted_risk string, risk_value double, {REPORT_SCHEMA}"
REPORT_COLUMNS = [
    "accident_time",
    "latitude",
    "longitude",
    "actual_severity",
    "event_time",
]
WRITE_COLUMNS = [
    "write_seq",
    "accident_id",
    "predicted_risk",
    "risk_value",
    *REPORT_COLUMNS,
]

# One row per risk band and accident. When an accident changes band, its row in the previous band remains.
BAND_KEYED_LAYOUT = TableLayout(
    name="by_band",
    schema=f"predicted_risk string, accident_uuid string, write_seq bigint, {REPORT_SCHEMA}",
    key=("predicted_risk", "accident_uuid"),
    position="write_seq",
)

# One row per accident, with its string ID and risk value.
ID_KEYED_LAYOUT = TableLayout(
    name="by_id",
    schema=f"accident_id string, write_seq bigint, predicted_risk string, risk_value double, {REPORT_SCHEMA}",
    key=("accident_id",),
    position="write_seq",
)

# The ID-keyed layout plus the most likely severity, for tables used in model evaluation.
ID_KEYED_SEVERITY_LAYOUT = replace(
    ID_KEYED_LAYOUT,
    name="by_id_graded",
    schema=f"{ID_KEYED_LAYOUT.schema}, predicted_severity int",
)

LAYOUTS = {layout.name: layout for layout in (BAND_KEYED_LAYOUT, ID_KEYED_LAYOUT)}


def open_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open an existing predictions table using the layout it was created with."""
    layout_name = Location(spark, path).require("table").setting("layout")
    if layout_name not in LAYOUTS:
        raise ValueError(f"{path} is not a predictions table")
    return KeyedTable(spark, path, LAYOUTS[layout_name])


def to_writes(scored_df: DataFrame) -> DataFrame:
    """Convert scored messages to table writes, preserving their message log positions."""
    return scored_df.withColumnsRenamed(
        {"seq": "write_seq", "severity": "actual_severity"}
    )


def newest_first_order(df: DataFrame) -> Column:
    """Return the descending write order: by turn and position for a keyed table, or by position for a single log."""
    return expr(
        write_order_expr("write_seq") if "turn" in df.columns else "write_seq"
    ).desc()


def with_uuid(writes: DataFrame) -> DataFrame:
    """Add ``accident_uuid`` so that the writes are compatible with either layout."""
    return writes.withColumn("accident_uuid", accident_uuid(col("accident_id")))


def band_keyed(writes: DataFrame, latest: int | None = None) -> DataFrame:
    """Build the band-keyed table from a write log, or a subset containing its ``latest`` most recent rows.

    UUIDs are computed after deduplication to avoid the cost for superseded writes.
    """
    return with_uuid(
        _latest_writes_per_key(writes, ["predicted_risk", "accident_id"], latest)
    ).select(BAND_KEYED_LAYOUT.columns)


def id_keyed(writes: DataFrame, latest: int | None = None) -> DataFrame:
    """Build the ID-keyed table from a write log, or a subset containing its ``latest`` most recent rows."""
    return _latest_writes_per_key(writes, ["accident_id"], latest).select(
        ID_KEYED_LAYOUT.columns
    )


def current_rows(writes: DataFrame, layout: TableLayout) -> DataFrame:
    """Deduplicate a write log into the current table rows for the given layout."""
    return band_keyed(writes) if layout == BAND_KEYED_LAYOUT else id_keyed(writes)


def latest_row_aggregates(*columns: str) -> list[Column]:
    """Return aggregates that select an accident's latest band-keyed row by ``event_time``.

    Ties go to the first band by name. A null ``event_time`` is treated as the oldest.
    """
    sort_key = struct(
        col("event_time").isNull(), -unix_micros("event_time"), col("predicted_risk")
    )
    return [min_by(column, sort_key).alias(column) for column in columns]


def _latest_writes_per_key(
    writes: DataFrame, key_cols: list[str], latest: int | None
) -> DataFrame:
    return latest_per_key(
        read_log_tail(writes, key_cols, "write_seq", latest) if latest else writes,
        key_cols,
        "write_seq",
    )
