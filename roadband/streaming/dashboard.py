"""Streaming jobs that update dashboard metrics incrementally instead of recomputing them from the table on every poll.

Each job publishes a full snapshot of its result, which is only a few rows, after every micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, desc, lit, max_by, when

from roadband.model.bundle import load_current
from roadband.model.scoring import predict, probabilities
from roadband.operators.latest import (
    top_n_rows,
    latest_per_key,
    read_log_tail,
    share_of_total,
)
from roadband.reports.serving import PANEL_SCHEMA, SUMMARY_ROWS, panels
from roadband.sources.folders import SnapshotOutput, PartitionedFolder
from roadband.sources.keyed_table import write_order_expr
from roadband.sources.logs import stream_new_parts
from roadband.sources.messages import latest_per_accident, filter_storable
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    newest_first_order,
    with_uuid,
)
from roadband.streaming.job import StreamJob
from roadband.streaming.state import (
    LatestBandState,
    aggregate_first_seen_keys,
    aggregate_updated_keys,
)
from roadband.workspace import cached

POINT_SCHEMA = (
    "row_no int, seq bigint, accident_id string, latitude double, longitude double, predicted_risk string, "
    "accident_time timestamp, actual_severity int"
)

# Sentinel turn (writer epoch) that gives streamed writes precedence over every stored row.
MAX_TURN = 2**62


class LiveBandCounts(StreamJob):
    """Maintain per-band row counts for the band-keyed table from a write stream, seeded with the ``stored`` rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = (
            "predicted_risk string, stored_rows bigint, new_rows bigint, share double"
        )
        self.counts = SnapshotOutput(spark, f"{folder}/counts", schema)

        # Seed the state with the stored keys in the first batch, so that later batches never read the table.
        self._stored_keys = _init_seed_batch(
            stored.select(*BAND_KEYED_LAYOUT.key), f"{folder}/stored-keys"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        seed_df = stream_new_parts(self._stored_keys).withColumn("is_write", lit(False))
        writes_df = with_uuid(stream).select(
            *BAND_KEYED_LAYOUT.key, lit(True).alias("is_write")
        )
        return aggregate_first_seen_keys(
            seed_df.unionByName(writes_df),
            BAND_KEYED_LAYOUT.key,
            bool_and("is_write").alias("only_written"),
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        delta_df = batch.select(
            "predicted_risk",
            lit(1).alias("stored_rows"),
            col("only_written").cast("int").alias("new_rows"),
        )
        _publish_running_totals(self.counts, delta_df, batch_no)

    def read(self) -> DataFrame:
        return self.counts.read_last()


class LiveDashboard(StreamJob):
    """Maintain all three panels for a band-keyed table from a write stream, seeded with the ``stored`` rows.

    The state holds the latest row per key. Each batch emits the updated keys, from which both the counts and the latest
    rows are derived. They are published together, so the panels are always consistent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        self.panels = SnapshotOutput(spark, f"{folder}/panels", PANEL_SCHEMA)
        self._newest = SnapshotOutput(
            spark, f"{folder}/newest", f"{BAND_KEYED_LAYOUT.schema}, turn bigint"
        )
        self._stored = _init_seed_batch(
            stored.select(*BAND_KEYED_LAYOUT.columns, "turn"), f"{folder}/stored"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        writes_df = with_uuid(stream).select(
            *BAND_KEYED_LAYOUT.columns, lit(MAX_TURN).alias("turn")
        )
        combined_df = stream_new_parts(self._stored).unionByName(writes_df)
        # Each key has at most one stored row, and any streamed write supersedes it.
        sort_key = when(col("turn") == MAX_TURN, col("write_seq")).otherwise(-(2**63))
        latest_aggs = (
            max_by(name, sort_key).alias(name)
            for name in combined_df.columns
            if name not in BAND_KEYED_LAYOUT.key
        )
        return aggregate_updated_keys(combined_df, BAND_KEYED_LAYOUT.key, *latest_aggs)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            delta_df = batch.groupBy("predicted_risk").agg(
                count_if("is_new").alias("row_count")
            )
            previous_df = (
                self.panels.read_last(before=batch_no)
                .where("panel = 'shares'")
                .select(delta_df.columns)
            )
            counts_df = (
                delta_df.unionByName(previous_df)
                .groupBy("predicted_risk")
                .agg(F.sum("row_count").alias("row_count"))
            )

            updated_df = (
                batch.orderBy(newest_first_order(batch))
                .limit(SUMMARY_ROWS)
                .drop("is_new")
            )
            candidates_df = updated_df.unionByName(
                self._newest.read_last(before=batch_no)
            )
            latest_df = latest_per_key(
                candidates_df, BAND_KEYED_LAYOUT.key, write_order_expr("write_seq")
            )
            self._newest.write(
                latest_df.orderBy(newest_first_order(latest_df)).limit(SUMMARY_ROWS),
                batch_no,
            )
            self.panels.write(
                panels(self._newest.read_batch(batch_no), counts_df), batch_no
            )

    def read(self) -> DataFrame:
        return self.panels.read_last()


class LiveAccidentCounts(StreamJob):
    """Maintain per-band accident counts from the message stream. A newer message can move an accident to another band.

    Only the latest message per accident in each batch is scored and joined with the accident's previous band.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.model = load_current(spark, model_path)
        self.counts = SnapshotOutput(
            spark,
            f"{folder}/counts",
            "predicted_risk string, accidents bigint, share double",
        )
        self.bands = LatestBandState(spark, f"{folder}/bands")
        self.tables = [self.bands]

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_storable(stream).select(
            "accident_id", "seq", "latitude", "longitude"
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        scored_df = predict(latest_per_accident(batch), probabilities(self.model))
        with cached(
            scored_df.selectExpr("accident_id", "seq", "predicted_risk AS band")
        ) as latest_df:
            previous_df = self.bands.lookup(latest_df).selectExpr(
                "accident_id", "seq AS known_seq", "band AS known_band"
            )
            updated_df = latest_df.join(previous_df, "accident_id", "left").where(
                "known_seq IS NULL OR seq > known_seq"
            )
            delta_df = updated_df.selectExpr(
                "stack(2, band, 1, known_band, -1) AS (predicted_risk, accidents)"
            )
            _publish_running_totals(self.counts, delta_df.dropna(), batch_no)
            self.bands.remember(latest_df, batch_no)

    def read(self) -> DataFrame:
        return self.counts.read_last()


class LatestPoints(StreamJob):
    """Maintain the most recent predictions, one per band and accident. The previous snapshot is the only state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        count: int = SUMMARY_ROWS,
    ) -> None:
        super().__init__(spark, folder)
        self.model = load_current(spark, model_path)
        self.count = count
        self.points = SnapshotOutput(spark, f"{folder}/points", POINT_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        # Only the tail of a batch can appear in the top N, so skip scoring the rest.
        tail_df = read_log_tail(
            filter_storable(batch), ["accident_id"], "seq", self.count
        )
        scored_df = predict(tail_df, probabilities(self.model)).withColumnRenamed(
            "severity", "actual_severity"
        )
        previous_df = self.points.read_last(before=batch_no).drop("row_no")
        candidates_df = previous_df.unionByName(scored_df.select(previous_df.columns))
        latest_df = latest_per_key(
            candidates_df, ["predicted_risk", "accident_id"], "seq"
        )
        self.points.write(top_n_rows(latest_df, self.count, desc("seq")), batch_no)

    def read(self) -> DataFrame:
        return self.points.read_last()


def _init_seed_batch(seed_df: DataFrame, path: str) -> PartitionedFolder:
    """Write the seed rows on the job's first run and return their folder. Restarts reuse the existing seed data."""
    folder = PartitionedFolder(seed_df.sparkSession, path, seed_df.schema.toDDL())
    if not folder.parts():
        folder.write_part(0, seed_df)
    return folder


def _publish_running_totals(
    output: SnapshotOutput, delta_df: DataFrame, batch_no: int
) -> None:
    """Add a batch's per-band deltas to the last published totals. ``share`` is computed from the first count column."""
    count_cols = [column for column in delta_df.columns if column != "predicted_risk"]
    totals_df = (
        delta_df.unionByName(output.read_last(before=batch_no).drop("share"))
        .groupBy("predicted_risk")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    output.write(
        totals_df.where(col(count_cols[0]) > 0).withColumn(
            "share", share_of_total(count_cols[0])
        ),
        batch_no,
    )
