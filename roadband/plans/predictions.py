"""Analyses of the stored predictions and the prediction write log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadband.reports import bands, risk_quality, write_log
from roadband.sources.dataset import Dataset
from roadband.sources.predictions import id_keyed

AS_OF_TIME = datetime(2024, 3, 8, tzinfo=UTC)


def multi_band_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that appear in more than one band of the stored table."""
    return bands.find_multi_band_accidents(Dataset(spark, data_dir).stored)


def band_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by current band and actual severity, with subtotals."""
    return bands.count_by_band_and_severity(_load_current_predictions(spark, data_dir))


def daily_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per day and current band, with a rolling seven-day total."""
    return bands.daily_trend(_load_current_predictions(spark, data_dir))


def predictions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a point-in-time snapshot of the predictions with their current values."""
    return write_log.as_of(Dataset(spark, data_dir).writes, AS_OF_TIME)


def band_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's band history, with the log interval over which each band was valid."""
    return write_log.compute_band_intervals(Dataset(spark, data_dir).writes)


def write_band_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes whose band is inconsistent with their risk value, such as a NaN stored as ``HIGH``."""
    return write_log.find_band_mismatches(Dataset(spark, data_dir).writes)


def approx_distinct_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accidents written per day and band, without retaining their IDs."""
    return write_log.estimate_distinct_accidents(Dataset(spark, data_dir).writes)


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the written risk values to monitor drift against the fixed band thresholds."""
    return write_log.risk_quantiles(Dataset(spark, data_dir).writes)


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure risk calibration by comparing predicted and observed rates in ten bins."""
    return risk_quality.calibration(_load_current_predictions(spark, data_dir))


def risk_auc_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and overall AUC of the risk values, with severity 1 as the positive class."""
    return risk_quality.auc_by_day(_load_current_predictions(spark, data_dir))


def band_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm counts, precision and recall across candidate band thresholds."""
    return risk_quality.threshold_sweep(_load_current_predictions(spark, data_dir))


def _load_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_keyed(Dataset(spark, data_dir).writes)
