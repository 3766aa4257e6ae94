"""Streaming pipeline from the message log to the predictions table and the dashboard."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import DEFAULT_BATCH_LIMIT, ParquetLog, Source
from roadband.sources.predictions import BAND_KEYED_LAYOUT, WRITE_SCHEMA
from roadband.streaming.dashboard import LiveDashboard
from roadband.streaming.job import RunningStream, StreamSettings
from roadband.streaming.scorer import TableScorer


class LivePipeline:
    """Scores messages into a band-keyed table, logs every write, and updates the dashboard from the write log.

    The table may already contain predictions, and other jobs can also consume ``write_log``. Both streams store their
    checkpoints in ``folder`` and resume from them on restart.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, table_path: str
    ) -> None:
        table = KeyedTable(spark, table_path, BAND_KEYED_LAYOUT)
        self.write_log = ParquetLog(spark, f"{folder}/writes", WRITE_SCHEMA)
        self.scorer = TableScorer(
            spark, f"{folder}/scorer", model_path, table, write_log=self.write_log
        )
        self.write_log.create()
        self.dashboard = LiveDashboard(spark, f"{folder}/dashboard", table.read())

    def start(
        self, messages: Source, settings: StreamSettings = StreamSettings()
    ) -> list[RunningStream]:
        """Start both long-running streams. The dashboard has no batch limit, so it never builds up a backlog."""
        dashboard_settings = replace(settings, batch_limit=None, stop_after=None)
        return [
            self.scorer.start(messages, settings),
            self.dashboard.start(self.write_log, dashboard_settings),
        ]

    def catch_up(
        self, messages: Source, batch_limit: int | None = DEFAULT_BATCH_LIMIT
    ) -> DataFrame:
        """Score all available messages, refreshing the dashboard after each batch, and return the dashboard panels."""

        def refresh_dashboard(_batch_id: int) -> None:
            self.dashboard.catch_up(self.write_log, None)

        self.scorer.start(
            messages, StreamSettings(batch_limit, None), refresh_dashboard
        ).awaitTermination()
        return self.dashboard.catch_up(self.write_log, None)
