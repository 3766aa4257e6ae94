"""Prepare training examples, and train, compare and release models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadband.functions.bands import probability_columns
from roadband.jobs import training
from roadband.model import metrics
from roadband.model.bundle import model_to_dataframe
from roadband.model.linear import fit_linear
from roadband.model.training import Recipe
from roadband.reports import history as history_reports
from roadband.sources import history, messages
from roadband.sources.dataset import Dataset
from roadband.workspace import materialize, new_scratch_path, create_small_dataframe

EXAMPLE_COLUMNS = ["accident_id", "start_lat", "start_lng", "severity"]


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaler's bounds on the training rows and count the held-out values outside them."""
    return history_reports.feature_ranges(_load_examples(spark, data_dir))


def scaled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input table with a deterministic 80/20 split, scaled features and zero-based labels."""
    return training.write_training_set(
        _load_examples(spark, data_dir), new_scratch_path(spark, "training-set")
    )


def linear_severity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model as a baseline for the neural network and return its coefficients."""
    return fit_linear(_load_examples(spark, data_dir).where("NOT held_out"))


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files, save the model and return its predictions for the held-out records."""
    release = training.train_from_files(
        spark, Dataset(spark, data_dir).files.path, new_scratch_path(spark, "models")
    )
    return _select_predictions(
        release.held_out, "file_id", "record_no", "latitude", "longitude", "severity"
    )


def train_files_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files in batches of 32, save the model and return per-epoch training and validation metrics."""
    source_path = Dataset(spark, data_dir).files.path
    models_path = new_scratch_path(spark, "models")
    release = training.train_from_files(spark, source_path, models_path, validate=True)
    return create_small_dataframe(
        spark, release.report["epochs"], training.EPOCH_SCHEMA
    )


def train_recurrent_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from scratch on the history and return the saved bundle, versioned after the current release."""
    current_model = Dataset(spark, data_dir).current_model()
    models_path = new_scratch_path(spark, "models")
    release = training.train_and_release(
        _load_examples(spark, data_dir),
        models_path,
        after_version=current_model.version,
    )
    return model_to_dataframe(spark, release.model).drop("released_at", "hidden_widths")


def training_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and held-out loss and accuracy after each of ten epochs."""
    return training.train_with_epoch_history(
        _load_examples(spark, data_dir), new_scratch_path(spark, "models")
    )


def cross_validate_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every valid history row."""
    predictions_df = training.cross_validate(
        _load_examples(spark, data_dir), new_scratch_path(spark, "folds")
    )
    return _select_predictions(
        history.with_history_column_names(predictions_df), *EXAMPLE_COLUMNS, "fold"
    )


def tune_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three network sizes on a validation set and report the best model's test accuracy."""
    return training.select_hidden_widths(
        _load_examples(spark, data_dir), new_scratch_path(spark, "models")
    )


def balanced_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights to improve recall on rare, severe accidents; return held-out predictions."""
    release = training.train_and_release(
        _load_examples(spark, data_dir),
        new_scratch_path(spark, "models"),
        Recipe(balanced=True),
    )
    return _select_predictions(
        history.with_history_column_names(release.held_out), *EXAMPLE_COLUMNS
    )


def fine_tune_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the current model on the message log's accidents and return old and new held-out probabilities."""
    data = Dataset(spark, data_dir)
    latest_df = messages.latest_per_accident(
        messages.decode(data.messages).where(history.is_valid_example())
    )
    examples_df = materialize(history.select_example_columns(latest_df), "recent").rows
    release = training.fine_tune(
        examples_df, data.current_model(), new_scratch_path(spark, "models")
    )
    old_probability = metrics.true_class_probability("old_probabilities").alias(
        "old_probability"
    )
    return release.held_out.select(
        "accident_id",
        "severity",
        old_probability,
        *probability_columns(col("probabilities"))
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_examples(Dataset(spark, data_dir).history)


def _select_predictions(scored_df: DataFrame, *columns: str) -> DataFrame:
    return scored_df.select(
        *columns, *probability_columns(col("probabilities")), "predicted_severity"
    )
