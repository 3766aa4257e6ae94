"""Normalize and filter the accident history for use in models and maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadband.functions.bands import is_valid_severity
from roadband.functions.keys import is_held_out
from roadband.functions.places import has_valid_coordinates


def normalize_coordinate_names(history: DataFrame) -> DataFrame:
    """Rename the coordinate columns to the standard ``latitude`` and ``longitude``."""
    return history.withColumnsRenamed(
        {"start_lat": "latitude", "start_lng": "longitude"}
    )


def with_history_column_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"latitude": "start_lat", "longitude": "start_lng"})


def filter_geolocated(history: DataFrame) -> DataFrame:
    """Return the reports that have valid coordinates."""
    return normalize_coordinate_names(history).where(has_valid_coordinates())


def is_valid_example() -> Column:
    """Return whether a report, record or message has an id, valid coordinates and a severity from 1 to 4."""
    return (
        col("accident_id").isNotNull() & has_valid_coordinates() & is_valid_severity()
    )


def build_examples(history: DataFrame) -> DataFrame:
    """Return the valid reports with a ``held_out`` flag. Duplicates are retained."""
    return select_example_columns(
        normalize_coordinate_names(history).where(is_valid_example())
    )


def select_example_columns(valid_df: DataFrame) -> DataFrame:
    return valid_df.select(
        "accident_id", "latitude", "longitude", "severity", held_out_column()
    )


def held_out_examples(history: DataFrame) -> DataFrame:
    return build_examples(history).where("held_out")


def held_out_column() -> Column:
    return is_held_out(col("accident_id")).alias("held_out")
