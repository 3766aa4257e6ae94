"""Message and write logs, backed by Kafka topics or by plain Parquet directories ordered by a position column."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from math import ceil, inf
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from roadband.operators.ordered import numbered
from roadband.session import get_task_slots
from roadband.sources.folders import Location, PartitionedFolder, to_glob_pattern
from roadband.workspace import escape_glob_path, store

MESSAGE_SCHEMA = "seq bigint, received_at timestamp, payload binary"

DEFAULT_BATCH_LIMIT = 100

# Target number of rows per log file. Readers choose their batch size independently.
FILE_ROWS = 500_000

MIN_ROWS_PER_TASK = 2000

# Spark ignores files more than maxFileAge older than the newest file. Input here must never age out.
NO_FILE_AGE_LIMIT = "36500d"

# On a conflicting concurrent append, a producer retries by rewriting its rows at later positions.
SEND_ATTEMPTS = 10


class PositionConflictError(ValueError):
    """Raised when an append is rejected because the log has advanced past the rows' positions."""


class ProducerBatch(NamedTuple):
    """Idempotency key for a batch: the producer's name and its monotonically increasing batch number."""

    sender: str
    batch_no: int


class LogExtent(NamedTuple):
    """The position range and row count of a log file or partition."""

    last: int
    first: int
    rows: int
    path: str


class AppendResult(NamedTuple):
    """An appended partition, its write-time statistics, and the log's last position before the append."""

    part: int
    follows: int | float
    extent: LogExtent


class StreamSource(Protocol):
    def stream(self, batch_limit: int | None) -> DataFrame:
        """Stream the source from the beginning, with at most ``batch_limit`` rows per micro-batch."""


class MessageSink(Protocol):
    def send(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        once_as: ProducerBatch | None = None,
        payload: Column | None = None,
    ) -> None:
        """Send one message per row, ordered by ``order_by`` within each ``accident_id``.

        ``payload`` is the expression that serializes a row, and defaults to the column of that name. It is evaluated
        last, so that only the source fields are shuffled or cached.
        """


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that processes every file under a path exactly once, oldest first."""
    limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=NO_FILE_AGE_LIMIT, **limit_options
    )


def stream_new_parts(folder: PartitionedFolder) -> DataFrame:
    """Return a stream in which each micro-batch contains the newly added partitions."""
    return (
        file_stream_reader(folder.spark, None)
        .schema(folder.schema)
        .parquet(escape_glob_path(folder.location.path))
    )


@dataclass(frozen=True)
class TableFiles:
    """A stream source over a table's data files, each of at most ``file_rows`` rows, for order-independent jobs."""

    spark: SparkSession
    path: str
    schema: str
    file_rows: int

    def stream(self, batch_limit: int | None) -> DataFrame:
        max_files = None if batch_limit is None else batch_limit // self.file_rows
        return (
            file_stream_reader(self.spark, max_files)
            .schema(self.schema)
            .parquet(to_glob_pattern(self.path))
        )


class ArchivedLog:
    """A static Parquet table read as a single-partition log. Its first column must be the position."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.position = schema.split()[0]
        # Cached file paths and extents, populated once a reader has scanned the table from the start.
        self.measured: tuple[set[str], list[LogExtent]] = set(), []

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            escape_glob_path(self.location.require("log").path)
        )

    def parts_after(self, number: int | None) -> list[int]:
        return [0] if number is None else []

    def read_parts(self, part_numbers: Iterable[int]) -> DataFrame:
        return self.read()


class ParquetLog(PartitionedFolder):
    """An append-only log with one partition per append, ordered by ``position`` (the first column by default).

    Ordering does not depend on file timestamps or paths, so the log can be copied and read by any Parquet reader.
    Multiple producers can append concurrently, provided their batches take roughly the same time to write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = MESSAGE_SCHEMA,
        position: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.position = position or schema.split()[0]
        # Last known state: each producer's last batch number, and the latest partition with its last position.
        self._sent: dict[str, int] = {}
        self._end = -1, 0
        self.last_appended: AppendResult | None = None

    def create(self) -> "ParquetLog":
        """Create the log if it does not exist."""
        self.location.make_folder()
        return self

    def read(self) -> DataFrame:
        self.location.require("log")
        return self.read_parts(self.parts()).drop(self.column)

    def append(self, rows: DataFrame, once_as: ProducerBatch | None = None) -> None:
        """Append rows atomically. Their positions must be greater than any already in the log."""
        bounds = {"first": F.min(self.position), "last": F.max(self.position)}
        with self.location.draft() as staging_dir:
            write_result = store(
                rows, staging_dir.path, {"maxRecordsPerFile": 2 * FILE_ROWS}, **bounds
            )
            if not write_result.size:
                return
            if once_as:
                staging_dir.setting(once_as.sender, str(once_as.batch_no))
            is_published, first, last = (
                False,
                write_result.measures["first"],
                write_result.measures["last"],
            )
            while not is_published:
                part_no = self.next_part()
                prev_position = self._last_position() if part_no else -inf
                if part_no and first <= prev_position:
                    raise PositionConflictError(
                        f"readers of {self.location.path} may be past position {first}"
                    )
                is_published = staging_dir.publish(self.part(part_no))
        self._end = part_no, last
        if last is not None:
            self.last_appended = AppendResult(
                part_no,
                prev_position,
                LogExtent(last, first, write_result.size, self.part(part_no).path),
            )
        self._sent.update([once_as] if once_as else [])

    def append_in_order(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        once_as: ProducerBatch | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Assign the next log positions to the rows, apply ``transform``, and append the result.

        The ``order_by`` columns must uniquely identify a row; if empty, rows are numbered in their existing order.
        Replaying a batch is a no-op.
        """
        if once_as and self._last_batch_of(once_as.sender) >= once_as.batch_no:
            return
        if order_by:
            rows = rows.repartitionByRange(
                _num_write_partitions(rows), *order_by
            ).sortWithinPartitions(*order_by)
        with numbered(rows, self.position) as numbered_df:
            for _ in range(SEND_ATTEMPTS):
                positioned_df = numbered_df.withColumn(
                    self.position, col(self.position) + self._last_position()
                )
                with suppress(PositionConflictError):
                    return self.append(transform(positioned_df), once_as)
        raise PositionConflictError(
            f"nothing was appended to {self.location.path}, because other senders kept coming first"
        )

    def send(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        once_as: ProducerBatch | None = None,
        payload: Column | None = None,
    ) -> None:
        """Append one message per row. The ``order_by`` columns are retained for tracing."""

        def as_messages(positioned_df: DataFrame) -> DataFrame:
            messages = _with_payload(positioned_df, payload).withColumn(
                "received_at", current_timestamp()
            )
            return messages.select(
                *dict.fromkeys(["seq", "received_at", "payload", *order_by])
            )

        self.append_in_order(rows, order_by, once_as, as_messages)

    def _last_batch_of(self, producer: str) -> int:
        """Return the producer's last batch number, recovering it from partition metadata after a restart."""
        if producer not in self._sent:
            batch_nos = (
                self.part(part_no).setting(producer)
                for part_no in reversed(self.parts())
            )
            self._sent[producer] = int(next(filter(None, batch_nos), -1))
        return self._sent[producer]

    def _last_position(self) -> int:
        latest_part = self.next_part() - 1
        if latest_part != self._end[0]:
            self._end = (
                latest_part,
                self.read_parts([latest_part]).agg(F.max(self.position)).first()[0],
            )
        return self._end[1]


OrderedLog = ParquetLog | ArchivedLog
Source = OrderedLog | StreamSource


def import_log(table: DataFrame, path: str, position: str | None = None) -> ParquetLog:
    """Copy a table into a log, sorted by position so that each batch reads only a few files.

    ``table`` must be read directly from Parquet. A non-empty log is left unchanged.
    """
    log = ParquetLog(table.sparkSession, path, table.schema.toDDL(), position).create()
    if not log.parts():
        # Salt with the file row index so that a heavily skewed position can span multiple partitions.
        salted_df = table.withColumn("_copy", col("_metadata.row_index"))
        partitioned_df = salted_df.repartitionByRange(
            _num_write_partitions(table), log.position, "_copy"
        )
        log.append(partitioned_df.drop("_copy").sortWithinPartitions(log.position))
    return log


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of accident messages. Requires the Spark Kafka connector on the classpath.

    Messages are keyed by accident ID, so an accident's messages share a partition and are ordered by ``seq``.
    """

    spark: SparkSession
    servers: str
    topic: str = "accidents"
    partitions: int = 1

    def stream(self, batch_limit: int | None = DEFAULT_BATCH_LIMIT) -> DataFrame:
        return self.as_messages(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(batch_limit))
            .load()
        )

    def send(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        once_as: ProducerBatch | None = None,
        payload: Column | None = None,
    ) -> None:
        """Send messages with at-least-once delivery. ``once_as`` is ignored; downstream upserts handle duplicates."""
        ordered_df = (
            rows.repartition("accident_id").sortWithinPartitions(*order_by)
            if order_by
            else rows
        )
        records = _with_payload(ordered_df, payload).selectExpr(
            "accident_id AS key", "payload AS value"
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).option("topic", self.topic).save()

    def read_options(self, batch_limit: int | None) -> dict[str, str]:
        limit_options = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **limit_options,
        }

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message log schema. ``seq`` interleaves the partitions' offsets."""
        partition = when(
            col("partition") < self.partitions, col("partition")
        ).otherwise(
            raise_error(
                f"topic {self.topic} has more than {self.partitions} partitions"
            )
        )
        return records.select(
            (col("offset") * self.partitions + partition).alias("seq"),
            col("timestamp").alias("received_at"),
            col("value").alias("payload"),
        )


def _with_payload(messages: DataFrame, payload: Column | None) -> DataFrame:
    return messages if payload is None else messages.withColumn("payload", payload)


def _num_write_partitions(rows: DataFrame) -> int:
    """Return enough partitions (one file each) to meet the target file size and, given enough rows, use all task slots."""
    row_count = rows.count()
    return max(
        1,
        ceil(row_count / FILE_ROWS),
        min(row_count // (5 * MIN_ROWS_PER_TASK), get_task_slots(rows.sparkSession)),
    )
