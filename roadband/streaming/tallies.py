"""Table scorers that also record metrics that cannot be derived from the upserted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by

from roadband.sources.folders import BatchOutput
from roadband.sources.keyed_table import KeyedTable
from roadband.streaming.scorer import TableScorer

PROGRESS_SCHEMA = "messages bigint, rejected bigint, first_id string, last_id string, stored_rows bigint"


class BandCountScorer(TableScorer):
    """Counts the scored messages per risk band, including duplicates."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, table: KeyedTable
    ) -> None:
        super().__init__(spark, folder, model_path, table)
        self.tallies = BatchOutput(
            spark, f"{folder}/tallies", "predicted_risk string, messages bigint"
        )

    def store(self, predictions_df: DataFrame, batch_no: int) -> None:
        super().store(predictions_df, batch_no)
        self.tallies.write(
            predictions_df.groupBy("predicted_risk").agg(count("*").alias("messages")),
            batch_no,
        )

    def messages_per_band(self) -> DataFrame:
        return (
            self.tallies.read()
            .groupBy("predicted_risk")
            .agg(F.sum("messages").alias("messages"))
        )


class ProgressScorer(TableScorer):
    """Records backlog progress per micro-batch. Every batch triggers a full table count, so use large batches."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, table: KeyedTable
    ) -> None:
        super().__init__(spark, folder, model_path, table)
        self.progress = BatchOutput(spark, f"{folder}/progress", PROGRESS_SCHEMA)

    def write_judged(self, validated_df: DataFrame, batch_no: int) -> None:
        super().write_judged(validated_df, batch_no)
        metrics_df = validated_df.agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            min_by("accident_id", "seq").alias("first_id"),
            max_by("accident_id", "seq").alias("last_id"),
            lit(super().read().count()).cast("bigint").alias("stored_rows"),
        )
        self.progress.write(metrics_df, batch_no)

    def read(self) -> DataFrame:
        """Return one row per batch, numbered from 1. ``stored_rows`` is the table's row count after that batch."""
        progress_df = self.progress.read()
        return progress_df.select(
            (col("batch_no") + 1).alias("batch_no"), *progress_df.columns[:-1]
        )
