"""Online model training and scoring on the message stream."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from roadband.model import metrics
from roadband.model.bundle import (
    load_current,
    load_version,
    save_release,
    list_saved_versions,
)
from roadband.model.scoring import probabilities
from roadband.model.training import TRAINING_COLUMNS, Recipe, train
from roadband.sources.folders import BatchOutput
from roadband.sources.history import is_valid_example
from roadband.sources.messages import latest_per_accident
from roadband.streaming.scorer import JournalScorer
from roadband.workspace import cached

ONLINE_TRAINING_CONFIG = Recipe(epochs=1, learning_rate=0.001, dropout=0.0)

PROGRESS_SCHEMA = "model_version bigint, accidents bigint, loss double, accuracy double, frozen_loss double, frozen_accuracy double"


class OnlineLearner(JournalScorer):
    """Scores each batch, then trains on its severity labels and saves the model as a new release in ``models``.

    Scoring before training avoids label leakage in the metrics; the initial release is evaluated as a frozen baseline.
    Examples are deduplicated by accident within a batch, so a producer stuck in a resend loop cannot bias the model.
    Batch ``n`` always starts from the release saved by batch ``n - 1``, so a retried batch is not applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        recipe: Recipe = ONLINE_TRAINING_CONFIG,
    ) -> None:
        self.models = f"{folder}/models"
        if not list_saved_versions(spark, self.models):
            save_release(spark, load_current(spark, model_path), self.models)
        super().__init__(spark, folder, self.models)
        self.frozen = load_version(
            spark, self.models, min(list_saved_versions(spark, self.models))
        )
        self.recipe = recipe
        self.progress = BatchOutput(spark, f"{folder}/progress", PROGRESS_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        version = self.frozen.version + batch_no
        if self.model.version != version:
            self.model = load_version(self.spark, self.models, version)
        super().write_batch(batch_df, batch_no)

    def store(self, predictions_df: DataFrame, batch_no: int) -> None:
        examples_df = latest_per_accident(
            predictions_df.where(is_valid_example())
        ).select(*TRAINING_COLUMNS, "probabilities")
        with cached(predictions_df), cached(examples_df):
            self.side_by_side(
                partial(super().store, predictions_df, batch_no),
                partial(self.progress.write, self._measure(examples_df), batch_no),
                partial(self._learn, examples_df, batch_no),
            )

    def read(self) -> DataFrame:
        """Return one row per batch with metrics for the online model and the frozen baseline."""
        progress_df = self.progress.read()
        return progress_df.select("batch_no", *progress_df.columns[:-1])

    def _measure(self, examples_df: DataFrame) -> DataFrame:
        return examples_df.withColumn("frozen", probabilities(self.frozen)).agg(
            lit(self.model.version).cast("bigint").alias("model_version"),
            count("*").alias("accidents"),
            *metrics.named(
                metrics.quality() | metrics.quality("frozen", prefix="frozen_")
            ),
        )

    def _learn(self, examples_df: DataFrame, batch_no: int) -> None:
        next_version = self.model.version + 1
        if next_version not in list_saved_versions(self.spark, self.models):
            training_config = replace(
                self.recipe, start=self.model, seed=self.recipe.seed + batch_no
            )
            updated_model = train(examples_df, training_config).model.as_release(
                next_version
            )
            save_release(self.spark, updated_model, self.models)
            self.model = updated_model
