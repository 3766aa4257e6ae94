"""Reports on the distribution of current predictions across risk bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    unix_date,
    when,
)

from roadband.functions.bands import ERROR, is_valid_severity
from roadband.functions.numbers import is_finite
from roadband.functions.times import utc_date
from roadband.operators.latest import ALL, share_of_total, total
from roadband.sources.predictions import latest_row_aggregates


def count_by_band_and_severity(id_keyed_df: DataFrame) -> DataFrame:
    """Count accidents by predicted band and actual severity, with subtotals under ``ALL``."""
    severity_group = when(
        is_valid_severity("actual_severity"), col("actual_severity").cast("string")
    ).otherwise("other")
    valid_risk_value = when(
        (col("predicted_risk") != ERROR) & is_finite(col("risk_value")),
        col("risk_value"),
    )
    cube_df = (
        id_keyed_df.select(
            "predicted_risk",
            severity_group.alias("severity_group"),
            valid_risk_value.alias("value"),
        )
        .cube("predicted_risk", "severity_group")
        .agg(count("*").alias("accidents"), avg("value").alias("mean_risk_value"))
        .fillna(ALL, ["predicted_risk", "severity_group"])
    )
    band_total = total(
        when(col("severity_group") == ALL, col("accidents")), "predicted_risk"
    )
    return cube_df.select(
        "predicted_risk",
        "severity_group",
        "accidents",
        (col("accidents") / band_total).alias("share_of_band"),
        "mean_risk_value",
    )


def daily_trend(id_keyed_df: DataFrame) -> DataFrame:
    """Count accidents per day of occurrence and band, with the previous day's count and a seven-calendar-day total."""
    daily_counts_df = (
        id_keyed_df.where("accident_time IS NOT NULL")
        .groupBy(utc_date(col("accident_time")).alias("accident_day"), "predicted_risk")
        .agg(count("*").alias("accidents"))
    )
    band_window = Window.partitionBy("predicted_risk").orderBy(
        unix_date("accident_day")
    )
    return daily_counts_df.select(
        "*",
        share_of_total("accidents", "accident_day").alias("share_of_day"),
        coalesce(
            F.sum("accidents").over(band_window.rangeBetween(-1, -1)), lit(0)
        ).alias("previous_day"),
        F.sum("accidents").over(band_window.rangeBetween(-6, 0)).alias("last_7_days"),
    )


def find_multi_band_accidents(band_keyed_df: DataFrame) -> DataFrame:
    """Return the accidents with multiple rows in a band-keyed table, along with the band of their latest row."""
    per_accident_df = band_keyed_df.groupBy("accident_uuid").agg(
        count("*").cast("int").alias("band_count"),
        array_join(array_sort(collect_set("predicted_risk")), ",").alias("bands"),
        *latest_row_aggregates("predicted_risk", "event_time"),
    )
    return per_accident_df.where("band_count > 1").withColumnsRenamed(
        {"predicted_risk": "newest_band", "event_time": "newest_event_time"}
    )
