"""Streaming jobs, each run by replaying an archived log in several micro-batches."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from roadband.functions.bands import is_valid_severity
from roadband.jobs.live import LivePipeline
from roadband.jobs.publishing import TRACED_MESSAGE_SCHEMA, publish_files
from roadband.jobs.tables import apply_write_log
from roadband.jobs.upkeep import score_and_compact
from roadband.model.bundle import save_next_release
from roadband.model.training import train
from roadband.sources.dataset import Dataset
from roadband.sources.external_store import open_store
from roadband.sources.history import filter_geolocated
from roadband.sources.keyed_table import KeyedTable, TableLayout
from roadband.sources.logs import DEFAULT_BATCH_LIMIT, ParquetLog
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    ID_KEYED_SEVERITY_LAYOUT,
    ID_KEYED_LAYOUT,
    with_uuid,
)
from roadband.sources.records import has_required_columns
from roadband.streaming import dashboard, events, monitors
from roadband.streaming.learning import OnlineLearner
from roadband.streaming.publisher import FilePublisher
from roadband.streaming.replay import Replay, replay_by_period
from roadband.streaming.scorer import (
    LEGACY_OPTIONS,
    JournalScorer,
    RolloverScorer,
    ScorerOptions,
    StoreScorer,
    TableScorer,
)
from roadband.streaming.tallies import ProgressScorer, BandCountScorer
from roadband.workspace import new_scratch_path

ONLINE_TRAINING_PERIOD = timedelta(days=3)


def stream_score_band_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages into an empty table keyed by band and accident."""
    data = Dataset(spark, data_dir)
    return _score_into_table(data, data.models_path, BAND_KEYED_LAYOUT)


def stream_score_id_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages into an empty table keyed by accident only."""
    data = Dataset(spark, data_dir)
    return _score_into_table(data, data.models_path, ID_KEYED_LAYOUT)


def stream_score_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to a shared table of each layout in four phases and return each row with the phase that last wrote it.

    The live scorer processes half of the messages, a backfill scores all of them with the oldest release, the write
    log is applied, and the live scorer resumes. The ``turn`` column holds the phase number.
    """
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "shared")
    band_table, id_table = tables = [
        KeyedTable(spark, f"{scratch_dir}/{layout.name}", layout)
        for layout in (BAND_KEYED_LAYOUT, ID_KEYED_LAYOUT)
    ]
    backfill_options = ScorerOptions(model_version=data.releases()[0].version)
    live_scorer = TableScorer(spark, f"{scratch_dir}/live", data.models_path, tables)
    backfill_scorer = TableScorer(
        spark, f"{scratch_dir}/backfill", data.models_path, tables, backfill_options
    )

    replay = _replay_messages(data, in_order=True, share=0.5)
    phase_boundaries = []
    replay.through(live_scorer, stop_after=replay.rows // 2)
    phase_boundaries.append(id_table.last_turn())
    replay.through(backfill_scorer)
    phase_boundaries.append(id_table.last_turn())
    apply_write_log(data.writes, *tables)
    phase_boundaries.append(id_table.last_turn())
    replay.through(live_scorer)

    combined_df = with_uuid(id_table.read()).withColumn("layout", lit("id"))
    combined_df = combined_df.unionByName(
        band_table.read().withColumn("layout", lit("band")), allowMissingColumns=True
    )
    # A scorer with no messages does not advance the tables' turn counter, but still counts as a phase here.
    phase = sum(
        ((col("turn") > boundary).cast("int") for boundary in phase_boundaries), lit(1)
    ).alias("turn")
    value_columns = (
        col("write_seq").alias("source_seq"),
        "risk_value",
        "latitude",
        "longitude",
        "actual_severity",
    )
    return combined_df.select(
        "layout", "accident_uuid", "predicted_risk", phase, *value_columns
    )


def stream_score_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages, compacting the table after each third; return band counts before and after each compaction."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "compacted")
    table = KeyedTable(spark, f"{scratch_dir}/table", BAND_KEYED_LAYOUT)
    scorer = BandCountScorer(spark, f"{scratch_dir}/scorer", data.models_path, table)
    replay = _replay_messages(data, in_order=True)
    return score_and_compact(replay, scorer, every=max(ceil(replay.rows / 3), 1))


def stream_drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-publish the files, score two batches at the default limit and the rest in large ones; list the batches."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "backlog")
    log = ParquetLog(spark, f"{scratch_dir}/messages").create()
    publish_result = publish_files(spark, data.files.path, log, f"{scratch_dir}/audit")

    def create_scorer() -> ProgressScorer:
        table = KeyedTable(spark, f"{scratch_dir}/table", BAND_KEYED_LAYOUT)
        return ProgressScorer(spark, f"{scratch_dir}/scorer", data.models_path, table)

    create_scorer().catch_up(log, stop_after=2 * DEFAULT_BATCH_LIMIT)
    return create_scorer().catch_up(
        log, max(DEFAULT_BATCH_LIMIT, ceil(publish_result.messages / 4))
    )


def stream_score_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages into a Parquet store seeded with the stored predictions, and return its contents."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "external")
    store = open_store(spark, "parquet", {"path": f"{scratch_dir}/store"})
    store.deliver(data.stored)
    return _replay_messages(data, in_order=True).through(
        StoreScorer(spark, f"{scratch_dir}/scorer", data.models_path, store)
    )


def stream_messages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages into a table seeded from the write log, and keep the dashboard up to date."""
    data = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "live")
    table = KeyedTable(spark, f"{scratch_dir}/table", BAND_KEYED_LAYOUT).create()
    apply_write_log(data.writes, table)
    replay = _replay_messages(data, in_order=True)
    pipeline = LivePipeline(spark, scratch_dir, data.models_path, table.location.path)
    return pipeline.catch_up(replay.source, replay.batch_limit)


def stream_score_legacy_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with all legacy options enabled, so that a table written in legacy mode can be extended or reproduced."""
    data = Dataset(spark, data_dir)
    predictions_df = _score_into_table(
        data, data.models_path, BAND_KEYED_LAYOUT, LEGACY_OPTIONS
    )
    return predictions_df.drop("accident_time").withColumnRenamed(
        "event_time", "stored_at"
    )


def retrain_and_stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model on the full history, save it, and score the messages with the saved model."""
    data = Dataset(spark, data_dir)
    models = new_scratch_path(spark, "models")
    save_next_release(
        spark,
        train(filter_geolocated(data.history).where(is_valid_severity())).model,
        models,
    )
    message_columns = ["accident_id", "seq", "latitude", "longitude", "actual_severity"]
    prediction_columns = ["risk_value", "predicted_risk", "predicted_severity"]
    return _score_into_table(data, models, ID_KEYED_SEVERITY_LAYOUT).select(
        *message_columns, *prediction_columns
    )


def stream_bounded_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the scorer between writing and committing a batch, restart it, and return each message's outcome."""
    data = Dataset(spark, data_dir)
    scorer = JournalScorer(spark, new_scratch_path(spark, "scorer"), data.models_path)
    _replay_messages(data, in_order=True, share=0.25).through_a_crash(scorer)
    return scorer.outcomes()


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the model release that was active when it arrived."""
    data = Dataset(spark, data_dir)
    scorer = RolloverScorer(spark, new_scratch_path(spark, "scorer"), data.models_path)
    return _replay_messages(data).through(scorer).drop("batch_no")


def stream_online_training(
    spark: SparkSession, data_dir: str, period: timedelta = ONLINE_TRAINING_PERIOD
) -> DataFrame:
    """Score, then train on, each period's messages; return per-period loss and accuracy for the online and frozen models."""
    data = Dataset(spark, data_dir)
    return replay_by_period(
        data.messages,
        OnlineLearner(spark, new_scratch_path(spark, "learner"), data.models_path),
        period,
    )


def stream_publish_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish files as they arrive, across a crash and restart; return each file's status and message count in the log."""
    source_files = Dataset(spark, data_dir).files
    log = ParquetLog(
        spark, new_scratch_path(spark, "messages"), TRACED_MESSAGE_SCHEMA
    ).create()
    publisher = FilePublisher(spark, new_scratch_path(spark, "publisher"), log)
    manifest_df = Replay.of(
        source_files.files(), source_files.path, share=0.6, at_least=1
    ).through_a_crash(publisher)
    message_counts_df = log.read().groupBy("file_id").agg(count("*").alias("messages"))
    return manifest_df.join(message_counts_df, "file_id", "left").select(
        "file_id",
        when(has_required_columns(), "published")
        .otherwise("quarantined")
        .alias("status"),
        coalesce("messages", lit(0)).alias("messages"),
        when(has_required_columns(), col("records") - col("valid_records"))
        .otherwise(0)
        .alias("rejected"),
    )


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream by dropping redeliveries."""
    job = events.FirstDeliveries(spark, new_scratch_path(spark, "first-deliveries"))
    return _replay_messages(Dataset(spark, data_dir), in_order=True).through(job)


def stream_band_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for every write that moves an accident into a higher band."""
    replay = _replay_writes(Dataset(spark, data_dir), in_order=True)
    return replay.through(
        events.BandEscalations(spark, new_scratch_path(spark, "escalations"))
    )


def stream_live_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the band-keyed table's counts and shares as writes are applied to the stored rows."""
    data = Dataset(spark, data_dir)
    return _replay_writes(data).through(
        dashboard.LiveBandCounts(
            spark, new_scratch_path(spark, "band-counts"), data.stored
        )
    )


def stream_live_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain accident counts per band as messages insert and update accidents."""
    data = Dataset(spark, data_dir)
    job = dashboard.LiveAccidentCounts(
        spark, new_scratch_path(spark, "id-counts"), data.models_path
    )
    return _replay_messages(data).through(job)


def stream_latest_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the map's 50 latest predictions directly from the message stream."""
    data = Dataset(spark, data_dir)
    job = dashboard.LatestPoints(
        spark, new_scratch_path(spark, "map-points"), data.models_path
    )
    return _replay_messages(data).through(job).drop("accident_id")


def stream_hourly_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per hour of occurrence and band, accounting for late and duplicate writes."""
    return _replay_writes(Dataset(spark, data_dir)).through(
        monitors.HourlyBandCounts(spark, new_scratch_path(spark, "hourly"))
    )


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when several HIGH accidents occur in the same area within an hour."""
    return _replay_writes(Dataset(spark, data_dir)).through(
        monitors.HighRiskAlerts(spark, new_scratch_path(spark, "alerts"))
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current model's daily loss and accuracy against the severity labels in the messages."""
    data = Dataset(spark, data_dir)
    job = monitors.ModelAccuracy(
        spark, new_scratch_path(spark, "accuracy"), data.models_path
    )
    return _replay_messages(data, in_order=True).through(job)


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the message stream's hourly volume, rejects and latency."""
    return _replay_messages(Dataset(spark, data_dir)).through(
        monitors.LogHealth(spark, new_scratch_path(spark, "log-health"))
    )


def _score_into_table(
    data: Dataset,
    models: str,
    layout: TableLayout,
    options: ScorerOptions = ScorerOptions(),
) -> DataFrame:
    scratch_dir = new_scratch_path(data.spark, "scorer")
    scorer = TableScorer(
        data.spark,
        scratch_dir,
        models,
        KeyedTable(data.spark, f"{scratch_dir}/table", layout),
        options,
    )
    _replay_messages(data).through(scorer)
    return scorer.read_own()


def _replay_messages(data: Dataset, **options) -> Replay:
    return Replay.of(data.messages, data.path("accident_messages"), **options)


def _replay_writes(data: Dataset, **options) -> Replay:
    return Replay.of(data.writes, data.path("prediction_writes"), **options)
