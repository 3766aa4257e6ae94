"""Batch scoring and evaluation of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadband.functions.bands import RiskPolicy, probability_columns
from roadband.functions.payloads import encode_prediction
from roadband.jobs.training import copy_releases
from roadband.model.scoring import predict, probabilities
from roadband.reports import model_quality
from roadband.sources import history, messages
from roadband.sources.dataset import Dataset
from roadband.workspace import new_scratch_path

SEVERE_RISK_POLICY = RiskPolicy(severities=(3, 4))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four class probabilities, risk value and band for every history row."""
    data = Dataset(spark, data_dir)
    scored_df = predict(
        history.normalize_coordinate_names(data.history),
        probabilities(data.current_model()),
    )
    return history.with_history_column_names(scored_df).select(
        "accident_id",
        "start_lat",
        "start_lng",
        *probability_columns(col("probabilities")),
        "predicted_severity",
        "risk_value",
        "predicted_risk",
    )


def score_message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON prediction for every message; those without valid coordinates get the error marker."""
    data = Dataset(spark, data_dir)
    band = col("predicted_risk")
    return predict(
        messages.decode(data.messages), probabilities(data.current_model())
    ).select(
        "seq",
        "accident_id",
        band.alias("category"),
        "risk_value",
        encode_prediction(band, col("risk_value")).alias("prediction_json"),
    )


def severe_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band each accident by its probability of severity 3 or 4, alongside the default band based on severity 1."""
    data = Dataset(spark, data_dir)
    return predict(
        _load_latest_messages(data),
        probabilities(data.current_model()),
        SEVERE_RISK_POLICY,
    ).select(
        "accident_id",
        col("risk_value").alias("severe_value"),
        col("predicted_risk").alias("severe_band"),
        RiskPolicy().band(col("probabilities")).alias("default_band"),
        col("severity").alias("actual_severity"),
    )


def scaler_effect_on_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bands of the storable messages with and without feature scaling."""
    data = Dataset(spark, data_dir)
    return model_quality.scaler_effect(
        messages.filter_storable(data.messages), data.current_model()
    )


def compare_model_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report band transitions from each older model release to the current one."""
    data = Dataset(spark, data_dir)
    return model_quality.band_transitions(_load_latest_messages(data), data.releases())


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each release to its own directory, reload it, score the history and return a summary."""
    data = Dataset(spark, data_dir)
    return copy_releases(
        data.releases(),
        new_scratch_path(spark, "models"),
        history.filter_geolocated(data.history),
    )


def evaluate_model_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's loss and accuracy on the held-out history."""
    data = Dataset(spark, data_dir)
    return model_quality.evaluate_releases(
        history.held_out_examples(data.history), data.releases()
    )


def severity_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's severity confusion matrix on the held-out history."""
    data = Dataset(spark, data_dir)
    return model_quality.confusion_matrix(
        history.held_out_examples(data.history), data.current_model()
    )


def model_error_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's error per geographic grid cell on the held-out history."""
    data = Dataset(spark, data_dir)
    return model_quality.error_by_cell(
        history.held_out_examples(data.history), data.current_model()
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coordinate drift between live accidents and the history, as a retraining signal."""
    data = Dataset(spark, data_dir)
    scaler = data.current_model().scaler
    return model_quality.input_drift(
        history.normalize_coordinate_names(data.history),
        messages.decode(data.messages),
        scaler,
    )


def _load_latest_messages(data: Dataset) -> DataFrame:
    return messages.latest_per_accident(messages.filter_storable(data.messages))
