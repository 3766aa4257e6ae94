"""Base class and settings for checkpointed streaming jobs that run continuously or until the input is drained."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadband.session import get_task_slots
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import DEFAULT_BATCH_LIMIT, FILE_ROWS, OrderedLog, Source
from roadband.streaming.inbox import QueueBackedQuery, LogRangeQueue

log = logging.getLogger(__name__)

RunningStream = StreamingQuery | QueueBackedQuery

# Late data is never dropped, so state never expires and must be stored off-heap. Session configs take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

INJECTED_FAILURE_MESSAGE = "stopped on purpose by a recovery drill"

# Prevents queries started concurrently from mistaking each other's temporary defaults for session configs.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Run settings. ``batch_limit=None`` is unlimited; ``trigger_interval=None`` processes available data and stops.

    ``stop_after`` caps the number of new rows a run reads from a log. The job's tables are compacted every
    ``compact_every`` batches; None leaves compaction to a separate job. All four settings can change between runs.
    """

    batch_limit: int | None = DEFAULT_BATCH_LIMIT
    trigger_interval: str | None = "5 seconds"
    stop_after: int | None = None
    compact_every: int | None = 120

    def __post_init__(self) -> None:
        if self.batch_limit is not None and self.batch_limit < 1:
            raise ValueError("a batch needs at least one row")


class StreamJob(ABC):
    """Base class for a streaming job checkpointed under ``folder``.

    A failed write fails its batch, and Spark retries uncommitted batches after a restart, so :meth:`write_batch`
    must be idempotent. ``tables`` lists the keyed tables that it upserts into.
    """

    output_mode = "append"
    tables: Sequence[KeyedTable] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Stateful operators belong here."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the job's output."""

    def start(
        self,
        source: Source,
        settings: StreamSettings = StreamSettings(),
        after_batch: Callable[[int], None] | None = None,
    ) -> RunningStream:
        """Start or resume the query. ``after_batch`` is called after a batch is written and before it is committed."""
        interval = settings.trigger_interval

        def start_query(
            stream_df: DataFrame,
            trigger: dict,
            on_batch_written: Callable[[], None] = lambda: None,
        ) -> StreamingQuery:
            def process_batch(batch_df: DataFrame, batch_no: int) -> None:
                self.write_batch(batch_df, batch_no)
                if (
                    settings.compact_every
                    and (batch_no + 1) % settings.compact_every == 0
                ):
                    self._compact()
                if after_batch:
                    after_batch(batch_no)
                on_batch_written()

            writer = (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(process_batch)
            )
            with _START_LOCK, _apply_default_configs(self.spark, STATE_STORE_DEFAULTS):
                return writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoint"
                )

        if isinstance(source, OrderedLog):
            queue = LogRangeQueue(
                source,
                f"{self.folder}/inbox",
                settings.batch_limit,
                settings.stop_after,
                bool(interval),
            )
            return QueueBackedQuery(
                queue,
                partial(
                    start_query,
                    queue.stream(),
                    {"processingTime": interval or "0 seconds"},
                ),
            )
        if settings.stop_after is not None:
            raise ValueError(
                "only the reader of a Parquet log can stop after a number of rows"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return start_query(source.stream(settings.batch_limit), trigger)

    def catch_up(
        self,
        source: Source,
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
        stop_after: int | None = None,
    ) -> DataFrame:
        """Process rows added since the last run, up to ``stop_after`` if set, and return the result."""
        self.start(
            source, StreamSettings(batch_limit, None, stop_after)
        ).awaitTermination()
        return self.read()

    def rehearse_crash(
        self, source: Source, batch_limit: int | None, at_batch: int = 0
    ) -> DataFrame:
        """Test recovery by injecting a failure between a batch's write and its commit, then resuming the job."""

        def inject_failure(batch_no: int) -> None:
            if batch_no == at_batch:
                raise InterruptedError(INJECTED_FAILURE_MESSAGE)

        try:
            self.start(
                source, StreamSettings(batch_limit, None), inject_failure
            ).awaitTermination()
        except StreamingQueryException as exc:
            if INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
        return self.catch_up(source, batch_limit)

    def side_by_side(self, *write_fns: Callable[[], None]) -> None:
        """Run a batch's independent writes concurrently, so the batch takes only as long as the slowest write.

        If one fails, the others finish before the error is raised. Stopping the query also cancels the writes.
        """
        with ThreadPoolExecutor(len(write_fns)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn))
                for write_fn in write_fns
            ]
        for future in futures:
            future.result()

    def _compact(self) -> None:
        for table in self.tables:
            report = table.compact(spare_readers=True)
            log.info(
                "compacted %s from %d to %d files",
                table.location.path,
                report.files_before,
                report.files_after,
            )


def get_backfill_batch_limit(spark: SparkSession) -> int:
    """Return a batch limit for backfills, sized to a few large files per task slot."""
    return 4 * FILE_ROWS * get_task_slots(spark)


@contextmanager
def _apply_default_configs(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query keeps its own copy of them once started."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
