"""Streaming jobs that score accident messages."""

import uuid
from abc import abstractmethod
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_micros,
    when,
)

from roadband.functions.bands import HIGH, RiskPolicy
from roadband.model.bundle import (
    load_current,
    load_releases,
    load_version,
    get_service_periods,
)
from roadband.model.scoring import predict, probabilities, probabilities_by_model
from roadband.operators.latest import latest_per_key
from roadband.sources import messages
from roadband.sources.external_store import ExternalStore
from roadband.sources.folders import BatchOutput, Location
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import ParquetLog, ProducerBatch
from roadband.sources.predictions import WRITE_COLUMNS, to_writes, with_uuid
from roadband.streaming.job import StreamJob
from roadband.workspace import cached

REJECTED = "REJECTED"

JOURNAL_SCHEMA = "seq bigint, accident_id string, model_version bigint, risk_value double, predicted_risk string"


@dataclass(frozen=True)
class ScorerOptions:
    """Scorer configuration. Use the defaults for new tables; the overrides are for compatibility with existing ones.

    ``raw_degrees`` skips the model's scaler. ``null_id_text`` fills in a null ID instead of rejecting the
    message. ``clock_times`` replaces both message timestamps with the processing time.
    ``model_version`` pins a specific release instead of using the current one.
    """

    policy: RiskPolicy = RiskPolicy()
    raw_degrees: bool = False
    null_id_text: str | None = None
    clock_times: bool = False
    model_version: int | None = None


LEGACY_OPTIONS = ScorerOptions(
    RiskPolicy(unscorable_band=HIGH),
    raw_degrees=True,
    null_id_text="None",
    clock_times=True,
)


class Scorer(StreamJob):
    """Decodes each micro-batch once, writes invalid messages to the ``rejects`` dead-letter sink, and scores the rest.

    The model is loaded up front, so a missing model fails the job before any message is consumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        options: ScorerOptions = ScorerOptions(),
    ):
        super().__init__(spark, folder)
        self.model_path = model_path
        version = options.model_version
        self.model = (
            load_current(spark, model_path)
            if version is None
            else load_version(spark, model_path, version)
        )
        self.options = options
        self.rejects = BatchOutput(
            spark, f"{folder}/rejects", messages.DEAD_LETTER_SCHEMA
        )
        # The writer ID distinguishes this checkpoint's writes from those of other checkpoints sharing the same sink.
        self.writer = Location(spark, folder).setting("writer", uuid.uuid4().hex)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = messages.decode(stream_df)
        if self.options.null_id_text is not None:
            decoded_df = decoded_df.fillna(self.options.null_id_text, "accident_id")
        if self.options.clock_times:
            decoded_df = decoded_df.withColumns(
                dict.fromkeys(("accident_time", "event_time"), current_timestamp())
            )
        return messages.with_reject_reason(decoded_df)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            self.write_judged(batch_df, batch_no)

    def write_judged(self, validated_df: DataFrame, batch_no: int) -> None:
        self.side_by_side(
            lambda: self.write_rejects(validated_df, batch_no),
            lambda: self.store(
                self.score(validated_df.where("reason IS NULL")), batch_no
            ),
        )

    def write_rejects(self, validated_df: DataFrame, batch_no: int) -> None:
        self.rejects.write(
            messages.select_dead_letters(validated_df), batch_no, even_if_empty=False
        )

    def score(self, messages_df: DataFrame) -> DataFrame:
        versioned_df = messages_df.withColumn(
            "model_version", lit(self.model.version).cast("bigint")
        )
        return predict(
            versioned_df,
            probabilities(self.model, self.options.raw_degrees),
            self.options.policy,
        )

    @abstractmethod
    def store(self, predictions_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of scored messages."""


class TableScorer(Scorer):
    """Upserts predictions into keyed tables of either layout, and appends them to ``write_log`` if provided.

    Its writes overwrite rows from earlier writers, regardless of those writers' offsets in their own logs.
    Until another writer takes over, the message with the highest ``seq`` wins. ``read`` returns the first table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        tables: KeyedTable | Sequence[KeyedTable],
        options: ScorerOptions = ScorerOptions(),
        write_log: ParquetLog | None = None,
    ) -> None:
        super().__init__(spark, folder, model_path, options)
        self.tables = [
            table.create()
            for table in ([tables] if isinstance(tables, KeyedTable) else tables)
        ]
        self.write_log = write_log

    def transform(self, stream_df: DataFrame) -> DataFrame:
        validated_df = super().transform(stream_df)
        return (
            with_uuid(validated_df)
            if any("accident_uuid" in table.layout.key for table in self.tables)
            else validated_df
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Decode and score the batch in one pass, so that all sinks share a single cache of the required columns."""
        required_columns = {
            *messages.select_dead_letters(batch_df).columns,
            "severity",
            *WRITE_COLUMNS,
        }
        required_columns.update(
            column for table in self.tables for column in table.layout.columns
        )
        scored_df = self.score(batch_df)
        super().write_batch(
            scored_df.select(
                [column for column in scored_df.columns if column in required_columns]
            ),
            batch_no,
        )

    def write_judged(self, validated_df: DataFrame, batch_no: int) -> None:
        # Write the rejects first to warm the cache. Concurrent writes on a cold cache would each compute the batch.
        self.write_rejects(validated_df, batch_no)
        self.store(validated_df.where("reason IS NULL"), batch_no)

    def store(self, predictions_df: DataFrame, batch_no: int) -> None:
        writes_df = to_writes(predictions_df)
        self.side_by_side(
            *(
                partial(table.upsert, writes_df, self.writer, batch_no)
                for table in self.tables
            )
        )
        if self.write_log:
            self._log_writes(predictions_df, ProducerBatch(self.writer, batch_no))

    def read(self) -> DataFrame:
        return self.tables[0].read()

    def read_own(self) -> DataFrame:
        """Return the current rows written by this scorer, with the ``seq`` of their source messages."""
        written_df = self.read().where(col("writer") == self.writer)
        return written_df.drop("turn", "writer").withColumnRenamed("write_seq", "seq")

    def _log_writes(
        self, predictions_df: DataFrame, producer_batch: ProducerBatch
    ) -> None:
        """Append to the write log. It assigns its own sequence numbers, so scorers can share it, one at a time."""
        writes_df = predictions_df.withColumnRenamed(
            "severity", "actual_severity"
        ).select("seq", *WRITE_COLUMNS[1:])
        self.write_log.append_in_order(
            writes_df,
            ["seq"],
            producer_batch,
            lambda sequenced_df: sequenced_df.select(WRITE_COLUMNS),
        )


class StoreScorer(Scorer):
    """Writes predictions to an external keyed store. The store is unversioned, so the input log must be ordered."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        destination: ExternalStore,
        options: ScorerOptions = ScorerOptions(),
    ) -> None:
        super().__init__(spark, folder, model_path, options)
        self.destination = destination

    def store(self, predictions_df: DataFrame, batch_no: int) -> None:
        latest_df = latest_per_key(
            to_writes(predictions_df), ["predicted_risk", "accident_id"], "write_seq"
        )
        self.destination.deliver(with_uuid(latest_df))

    def read(self) -> DataFrame:
        return self.destination.read()


class JournalScorer(Scorer):
    """Appends one prediction per message, including duplicates, with the model version that produced it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        options: ScorerOptions = ScorerOptions(),
    ):
        super().__init__(spark, folder, model_path, options)
        self.journal = BatchOutput(spark, f"{folder}/predictions", JOURNAL_SCHEMA)

    def store(self, predictions_df: DataFrame, batch_no: int) -> None:
        columns = [
            "seq",
            "accident_id",
            "model_version",
            "risk_value",
            "predicted_risk",
        ]
        self.journal.write(predictions_df.select(columns), batch_no)

    def read(self) -> DataFrame:
        return self.journal.read()

    def outcomes(self) -> DataFrame:
        """Return the outcome (risk band or ``REJECTED``) and batch number of every processed message."""
        scored_df = self.journal.read().select(
            "seq", col("predicted_risk").alias("outcome"), "batch_no"
        )
        return scored_df.unionByName(
            self.rejects.read().select(
                "seq", lit(REJECTED).alias("outcome"), "batch_no"
            )
        )


class RolloverScorer(JournalScorer):
    """Scores each message with the model release active when it arrived. If none was active, its band is ``ERROR``.

    A release added to the model directory is picked up in the next micro-batch, without a restart. Only the
    releases that a batch needs are loaded, so the directory can contain any number of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        options: ScorerOptions = ScorerOptions(),
    ):
        super().__init__(spark, folder, model_path, options)
        self._listing = None
        self._periods = []
        self._releases = {}

    def score(self, messages_df: DataFrame) -> DataFrame:
        received_micros = unix_micros("received_at")
        periods = self._periods_between(
            *messages_df.agg(F.min(received_micros), F.max(received_micros)).first()
        )
        versions = {version for _, version in periods}
        if missing_versions := versions - self._releases.keys():
            self._releases |= {
                model.version: model
                for model in load_releases(
                    self.spark, self.model_path, missing_versions
                )
            }
        self._releases = {version: self._releases[version] for version in versions}

        version_exprs = [
            when(received_micros >= start, version)
            for start, version in reversed(periods)
        ]
        versioned_df = messages_df.withColumn(
            "model_version", coalesce(*version_exprs, lit(None)).cast("bigint")
        )
        scores = probabilities_by_model(
            self._releases, col("model_version"), self.options.raw_degrees
        )
        return predict(versioned_df, scores, self.options.policy)

    def _periods_between(
        self, min_micros: int | None, max_micros: int | None
    ) -> list[tuple[int, int]]:
        model_dir = Location(self.spark, self.model_path)
        listing = (model_dir.modified_millis(), model_dir.names())
        if listing != self._listing:
            self._listing, self._periods = listing, get_service_periods(
                self.spark, self.model_path
            )
        if min_micros is None:
            return []
        start_times = [start for start, _ in self._periods]
        return self._periods[
            max(bisect_right(start_times, min_micros) - 1, 0) : bisect_right(
                start_times, max_micros
            )
        ]
