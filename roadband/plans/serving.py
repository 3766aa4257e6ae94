"""Serving queries for API clients and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from roadband.reports import serving
from roadband.sources.dataset import Dataset
from roadband.sources.predictions import band_keyed, id_keyed

MIDPOINT_CURSOR = "8" + "0" * 31


def serve_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest predictions from the band-keyed table in summary form."""
    return serving.get_latest_summary(
        band_keyed(Dataset(spark, data_dir).writes, latest=serving.SUMMARY_ROWS)
    )


def serve_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest predictions from the ID-keyed table with all stored columns."""
    return serving.get_latest_details(
        id_keyed(Dataset(spark, data_dir).writes, latest=serving.DETAIL_ROWS)
    )


def serve_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's row count per band as a single JSON object."""
    return serving.band_counts_json(Dataset(spark, data_dir).stored)


def serve_id_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current count and share of accidents in each band."""
    return serving.band_counts(id_keyed(Dataset(spark, data_dir).writes), "accidents")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's map points, preview and band shares."""
    return serving.build_dashboard_from_writes(Dataset(spark, data_dir).writes)


def first_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the stored table in key order."""
    return serving.get_first_rows_by_key(Dataset(spark, data_dir).stored)


def key_hash_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of the ID-keyed table, starting at the midpoint of the key-hash range."""
    return serving.get_page_from_writes(
        Dataset(spark, data_dir).writes, MIDPOINT_CURSOR
    )
