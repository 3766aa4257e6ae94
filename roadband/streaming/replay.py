"""Replay an archived table through a streaming job for backfills or backtesting."""

from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadband.sources.logs import (
    DEFAULT_BATCH_LIMIT,
    ArchivedLog,
    Source,
    TableFiles,
    import_log,
)
from roadband.streaming.job import StreamJob, get_backfill_batch_limit
from roadband.workspace import new_scratch_path

BATCH_FRACTION = 0.4

# Each batch may require a full scan of an unsorted table, so above this many batches the table is sorted first.
MAX_UNSORTED_BATCHES = 8


@dataclass(frozen=True)
class Replay:
    source: Source
    batch_limit: int
    rows: int

    @classmethod
    def of(
        cls,
        table: DataFrame,
        path: str,
        in_order: bool = False,
        share: float = BATCH_FRACTION,
        at_least: int = DEFAULT_BATCH_LIMIT,
    ) -> "Replay":
        """Create a replay of the Parquet table at ``path``, whose first column is the log position.

        ``share`` is the fraction of rows per batch, capped at the backfill batch limit. If ordering is not required
        and no file exceeds the batch limit, the table's files are streamed directly.
        """
        spark = table.sparkSession
        schema = table.schema.toDDL()
        rows_per_file_df = table.groupBy(col("_metadata.file_path")).count()
        total_rows, max_file_rows = (
            count or 0
            for count in rows_per_file_df.agg(F.sum("count"), F.max("count")).first()
        )
        batch_limit = min(
            max(at_least, ceil(total_rows * share)), get_backfill_batch_limit(spark)
        )
        if not in_order and max_file_rows <= batch_limit:
            return cls(
                TableFiles(spark, path, schema, max(max_file_rows, 1)),
                batch_limit,
                total_rows,
            )
        if total_rows > MAX_UNSORTED_BATCHES * batch_limit:
            return cls(
                import_log(table, new_scratch_path(spark, "replay")),
                batch_limit,
                total_rows,
            )
        return cls(ArchivedLog(spark, path, schema), batch_limit, total_rows)

    def through(self, job: StreamJob, stop_after: int | None = None) -> DataFrame:
        return job.catch_up(self.source, self.batch_limit, stop_after)

    def through_a_crash(self, job: StreamJob) -> DataFrame:
        """Replay with a failure injected in the second batch (or the first, if there is only one), then recover."""
        return job.rehearse_crash(
            self.source, self.batch_limit, at_batch=int(self.rows > self.batch_limit)
        )


def replay_by_period(
    messages_df: DataFrame, job: StreamJob, period: timedelta
) -> DataFrame:
    """Replay one batch per non-empty arrival period, aligned to the Unix epoch, to simulate a long trigger interval.

    Batch boundaries are the same on any cluster, and higher volume increases batch size rather than batch count.
    """
    period_index = expr(
        f"unix_micros(received_at) DIV {period // timedelta(microseconds=1)}"
    )
    log = import_log(
        messages_df.withColumn("period", period_index),
        new_scratch_path(messages_df.sparkSession, "replay"),
        "period",
    )
    return job.catch_up(log, batch_limit=1)
