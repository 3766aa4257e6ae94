"""Data quality and feature range reports for the training history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)

from roadband.functions.bands import is_valid_severity
from roadband.functions.places import has_valid_coordinates
from roadband.functions.times import second_text
from roadband.model.scaler import Scaler
from roadband.sources.history import is_valid_example, normalize_coordinate_names


def quality_profile(history: DataFrame) -> DataFrame:
    """Return monthly counts of null IDs, invalid coordinates, invalid severities and duplicate rows."""
    # Descriptions can be many kilobytes, so group by their hash to avoid shuffling the full text.
    distinct_rows = (
        normalize_coordinate_names(history)
        .groupBy(
            "accident_id",
            "start_time",
            "latitude",
            "longitude",
            "severity",
            sha2("description", 256),
        )
        .count()
    )
    quality_checks = {
        "null_ids": col("accident_id").isNull(),
        "bad_places": ~has_valid_coordinates(),
        "bad_severities": ~is_valid_severity(),
        "usable_rows": is_valid_example(),
    }
    month = coalesce(
        substring_index(second_text(col("start_time")), "-", 2), lit("unknown")
    )
    return distinct_rows.groupBy(month.alias("start_month")).agg(
        F.sum("count").alias("total_rows"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ),
        count_distinct("accident_id").alias("distinct_ids"),
        F.sum(col("count") - 1).alias("repeated_rows"),
    )


def feature_ranges(examples: DataFrame) -> DataFrame:
    """Return each coordinate's range in the training set and the number of held-out values outside it."""
    scaler = Scaler.fit(examples.where("NOT held_out"))
    bounds = {
        "start_lat": ("latitude", scaler and scaler.lat_min, scaler and scaler.lat_max),
        "start_lng": (
            "longitude",
            scaler and scaler.lng_min,
            scaler and scaler.lng_max,
        ),
    }
    feature_stats = [
        struct(
            lit(feature).alias("feature"),
            lit(min_value).cast("double").alias("min_value"),
            lit(max_value).cast("double").alias("max_value"),
            count_if(~col("held_out")).alias("train_rows"),
            count_if("held_out").alias("test_rows"),
            count_if(
                col("held_out") & ~col(column).between(min_value, max_value)
            ).alias("test_outside"),
        )
        for feature, (column, min_value, max_value) in bounds.items()
    ]
    return examples.agg(array(*feature_stats).alias("features")).select(
        inline("features")
    )
