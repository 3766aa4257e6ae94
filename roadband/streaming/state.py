"""Stateful streaming operators. None uses a watermark, because late reports must never be dropped.

Write volume scales with batch size rather than state size, and hot keys are pre-aggregated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit

from roadband.operators.skew import deduplicate_within_batches
from roadband.sources.keyed_table import KeyedTable, TableLayout

# Writer ID that a job uses for tables in its own directory.
SINGLE_WRITER_ID = "stream"


def aggregate_first_seen_keys(
    stream_df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, with aggregates over its rows in the first batch that contains it. Requires update mode.

    Unlike ``dropDuplicates``, this can choose which of a batch's rows to keep, and it aggregates before the shuffle.
    """
    return (
        aggregate_updated_keys(stream_df, key_columns, *aggregates)
        .where("is_new")
        .drop("is_new")
    )


def aggregate_updated_keys(
    stream_df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit running aggregates and an ``is_new`` flag for the keys in each micro-batch. Requires update mode."""
    # In a streaming query, current_timestamp() is the batch timestamp and does not change when the batch is replayed.
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped_df.groupBy(*key_columns).agg(*aggregates, is_new)


def count_distinct_accidents(
    stream_df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the exact distinct ``accidents`` count per key and aggregates over all its rows. Requires update mode."""
    dedup_columns = [*key_columns, "accident_id"]
    first_seen_df = (
        deduplicate_within_batches(stream_df.select(dedup_columns), dedup_columns)
        .dropDuplicates()
        .select(*key_columns, lit(True).alias("is_new"))
    )
    combined_df = first_seen_df.unionByName(
        stream_df.drop("accident_id"), allowMissingColumns=True
    )
    return combined_df.groupBy(*key_columns).agg(
        count("is_new").alias("accidents"), *aggregates
    )


class LatestBandState(KeyedTable):
    """State table of the latest ``seq`` and ``band`` per accident, for joining against micro-batches.

    A job must write a batch's output before calling ``remember``. If the batch is then replayed, either
    the state is still unchanged or the output has already been committed.
    """

    LAYOUT = TableLayout(
        "last_bands",
        "accident_id string, seq bigint, band string",
        ("accident_id",),
        "seq",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, self.LAYOUT)
        self.create()

    def remember(self, latest_df: DataFrame, batch_no: int) -> None:
        self.upsert(latest_df, SINGLE_WRITER_ID, batch_no)
