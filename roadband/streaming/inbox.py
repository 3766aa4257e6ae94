"""Stream a log in position order with a configurable batch size.

Spark's file source reads whole files by modification time, and neither file boundaries nor times reflect log order.
Each job therefore streams from a staging directory (its inbox), which receives one position range per trigger. A range
is published only after the previous batch is written, and the latest range's name gives the position to resume from.
"""

import threading
from collections import deque
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import nullcontext
from itertools import accumulate
from math import ceil, inf
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadband.operators.ordered import numbered
from roadband.session import get_task_slots
from roadband.sources.folders import PartitionedFolder
from roadband.sources.logs import (
    MIN_ROWS_PER_TASK,
    ArchivedLog,
    LogExtent,
    OrderedLog,
    stream_new_parts,
)
from roadband.workspace import escape_glob_path

# Number of batch boundaries to compute in one planning pass.
BATCHES_AHEAD = 1000

# Maximum number of positions to rank in a single task. Larger inputs use a range sort, with the same result.
ONE_TASK_POSITIONS = 2_000_000

POLL_INTERVAL_SECONDS = 0.2


class _PositionRange(NamedTuple):
    last: int
    positions: int


class LogRangeQueue:
    """Stages a log in ranges of up to ``batch_limit`` positions. Rows with the same position stay in one range.

    ``stop_after`` caps the total number of positions consumed. Only a ``live`` queue picks up data appended after the
    initial listing. The log is never modified, and only files that overlap a range are read, so small batches stay
    cheap regardless of file size.
    """

    def __init__(
        self,
        log: OrderedLog,
        folder: str,
        batch_limit: int | None,
        stop_after: int | None,
        live: bool,
    ):
        log.location.require("log")
        self.log, self.live = log, live
        self.ranges = PartitionedFolder(log.spark, folder, log.schema, "through")
        self.ranges.location.make_folder()
        self._limit, self._allowance = (
            inf if value is None else value for value in (batch_limit, stop_after)
        )
        self._staged = self.ranges.parts()
        self._last_part: int | None = None
        self._files: list[LogExtent] = []
        self._planned: deque[_PositionRange] = deque()

    @property
    def is_new(self) -> bool:
        return not self._staged

    def stream(self) -> DataFrame:
        return stream_new_parts(self.ranges)

    def stage_next(self, can_publish: Callable[[], bool] = lambda: True) -> bool:
        """Stage the next range, if any, in files sized to use all task slots. Publish it if ``can_publish`` allows."""
        if not self._planned and self._allowance:
            self._planned.extend(self._plan())
        if not self._planned:
            return False
        last, position_count = self._planned.popleft()
        contained_rows = sum(
            file.rows
            for file in self._files
            if self._reached < file.first and file.last <= last
        )
        rows_per_file = max(
            MIN_ROWS_PER_TASK,
            ceil(max(position_count, contained_rows) / get_task_slots(self.log.spark)),
        )
        with self.ranges.location.draft() as staging_dir:
            self._read_through(last).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(staging_dir.path)
            if not can_publish():
                return False
            staging_dir.publish(self.ranges.part(last), temporary=True)
        self._staged.append(last)
        self._allowance -= position_count
        return True

    def discard_confirmed(self) -> None:
        """Delete staged ranges except the last two, which may be uncommitted. Unsafe while the stream lists files."""
        while len(self._staged) > 2:
            self.ranges.part(self._staged.pop(0)).remove_if_own()

    @property
    def _reached(self) -> int | float:
        return self._staged[-1] if self._staged else -inf

    def _plan(self) -> list[_PositionRange]:
        self._files = sorted(
            [file for file in self._files if file.last > self._reached]
            + self._new_files()
        )
        pending_rows = sum(file.rows for file in self._files)
        if not pending_rows:
            return []
        # Rows may share a position, so a live queue must rank them to track progress towards stop_after.
        if pending_rows <= min(self._limit, self._allowance) and (
            self._allowance == inf or not self.live
        ):
            return [_PositionRange(self._files[-1].last, pending_rows)]

        target_count = min(self._limit * BATCHES_AHEAD, self._allowance, pending_rows)
        cumulative_counts = accumulate(
            file.rows if file.first > self._reached else 0 for file in self._files
        )
        upper_bound = next(
            (
                file
                for file, count in zip(self._files, cumulative_counts)
                if count >= target_count
            ),
            self._files[-1],
        ).last
        return self._cut(upper_bound, min(self._limit, target_count), target_count)

    def _cut(
        self, upper_bound: int, range_size: int, target_count: int
    ) -> list[_PositionRange]:
        """Split the first ``target_count`` unread positions up to ``upper_bound`` into ranges of ``range_size``."""
        position = col(self.log.position)
        rank = col("rank")
        positions_df = self._read_through(upper_bound).select(position)
        if (
            sum(file.rows for file in self._overlapping(upper_bound))
            <= ONE_TASK_POSITIONS
        ):
            row_number = F.row_number().over(Window.orderBy(position))
            ranking_context = nullcontext(
                positions_df.coalesce(1).distinct().withColumn("rank", row_number)
            )
        else:
            ranking_context = numbered(
                positions_df.distinct().orderBy(position), "rank"
            )
        with ranking_context as ranked_df:
            is_boundary = (
                (rank % range_size == 0)
                | (rank == target_count)
                | (position == upper_bound)
            )
            boundaries = sorted(
                ranked_df.where(is_boundary & (rank <= target_count)).collect()
            )
        return [
            _PositionRange(last, count - range_size * index)
            for index, (last, count) in enumerate(boundaries)
        ]

    def _new_files(self) -> list[LogExtent]:
        """Return the extents of unread rows in newly discovered log partitions."""
        partitions = (
            self.log.parts_after(self._last_part)
            if self.live or self._last_part is None
            else []
        )
        if not partitions:
            return []
        self._last_part = partitions[-1]
        if isinstance(self.log, ArchivedLog):
            return self._measure_archive(self.log.read_parts(partitions))
        return self._measure_parts(partitions)

    def _measure_archive(self, rows: DataFrame) -> list[LogExtent]:
        """Return file extents. The first reader scans all files; later readers rescan only partially read ones."""
        paths, (cached_paths, cached_extents) = (
            set(rows.inputFiles()),
            self.log.measured,
        )
        if paths != cached_paths:
            files = self._measure(rows)
            if self.is_new:
                self.log.measured = paths, files
            return files
        unread_files = [file for file in cached_extents if file.first > self._reached]
        partially_read_files = [
            file for file in cached_extents if file.first <= self._reached < file.last
        ]
        return unread_files + (
            self._measure(self._read(partially_read_files))
            if partially_read_files
            else []
        )

    def _measure_parts(self, partitions: list[int]) -> list[LogExtent]:
        """Return unread extents, skipping the scan if an unlimited reader is keeping up with an in-process producer."""
        last_append = self.log.last_appended
        is_unlimited = self._limit == self._allowance == inf
        if (
            is_unlimited
            and last_append
            and last_append.part == partitions[-1]
            and last_append.follows <= self._reached
        ):
            return (
                [last_append.extent] if last_append.extent.last > self._reached else []
            )
        return self._measure(self.log.read_parts(partitions))

    def _measure(self, rows: DataFrame) -> list[LogExtent]:
        position_col = self.log.position
        positions_df = self._unread(rows).select(
            position_col, col("_metadata.file_path").alias("path")
        )
        file_stats = (
            positions_df.groupBy("path")
            .agg(F.max(position_col), F.min(position_col), F.count("*"))
            .collect()
        )
        return [LogExtent(*stats, unquote(path)) for path, *stats in file_stats]

    def _overlapping(self, last: int) -> list[LogExtent]:
        return [
            file
            for file in self._files
            if file.first <= last and file.last > self._reached
        ]

    def _read_through(self, last: int) -> DataFrame:
        return self._unread(self._read(self._overlapping(last))).where(
            col(self.log.position) <= last
        )

    def _read(self, files: list[LogExtent]) -> DataFrame:
        return self.log.spark.read.schema(self.log.schema).parquet(
            *(escape_glob_path(file.path) for file in files)
        )

    def _unread(self, rows: DataFrame) -> DataFrame:
        position = col(self.log.position)
        return rows.where(
            position > self._reached if self._staged else position.isNotNull()
        )


class QueueBackedQuery:
    """A drop-in ``StreamingQuery`` wrapper that also manages the thread staging the query's input.

    ``start`` starts the query and receives a callback that must be invoked after each batch is written. Unless the
    queue is live, the query stops once the log is drained. If either the query or the thread fails, both stop.
    """

    def __init__(
        self,
        queue: LogRangeQueue,
        start: Callable[[Callable[[], None]], StreamingQuery],
    ) -> None:
        self._inbox = queue
        self._written = threading.Event()
        self._feeding = threading.Lock()
        self._outcome = Future()
        self._has_caught_up = False
        if queue.is_new:
            queue.stage_next()
        self.query = start(self._batch_written)
        threading.Thread(target=self._run, daemon=True).start()

    def __getattr__(self, name: str):
        return getattr(self.query, name)

    def processAllAvailable(self) -> None:
        """Block until all data currently in the log has been written and committed."""
        self._feed()
        self.query.processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        if self.query.awaitTermination(timeout) is False:
            return False
        self._outcome.result()
        return True

    def stop(self) -> None:
        self.query.stop()
        self._outcome.exception()

    def _batch_written(self) -> None:
        self._inbox.discard_confirmed()
        self._written.set()

    def _feed(self) -> None:
        """Stage pending ranges. Backfills prefetch during a batch; live queues wait for it, to get the latest data."""
        with self._feeding:
            while self.query.isActive and self._inbox.stage_next(self._take_room):
                if self._inbox.live:
                    self._await_batch()
            self._await_batch()

    def _take_room(self) -> bool:
        self._await_batch()
        self._written.clear()
        return self.query.isActive

    def _await_batch(self) -> None:
        if not self._has_caught_up:
            # Only the query knows which of the ranges staged before startup are still unprocessed.
            self.query.processAllAvailable()
            self._has_caught_up = True
            self._written.set()
        while self.query.isActive and not self._written.wait(POLL_INTERVAL_SECONDS):
            pass

    def _run(self) -> None:
        try:
            while self._inbox.live and not self.query.awaitTermination(
                POLL_INTERVAL_SECONDS
            ):
                self._feed()
            self.processAllAvailable()
            self._outcome.set_result(None)
        except Exception as exc:
            self._outcome.set_exception(exc)
        finally:
            self.query.stop()
