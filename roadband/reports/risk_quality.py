"""Evaluate stored risk values as predictors of severity 1. Each function takes the current rows of the ID-keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from roadband.functions.bands import ERROR, is_valid_severity
from roadband.functions.times import utc_date
from roadband.operators.latest import ALL
from roadband.operators.ordered import prefix_scan, with_range_blocks
from roadband.workspace import materialize, create_small_dataframe


def calibration(predictions_by_id: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean risk value with the observed positive rate in equal-width bins."""
    risk_value = col("risk_value")
    label = col("positive").cast("int")
    bin_no = least(floor(risk_value * num_bins), lit(num_bins - 1)).cast("int")
    return (
        _with_binary_label(predictions_by_id)
        .groupBy(bin_no.alias("bin_no"))
        .agg(
            count("*").alias("accidents"),
            avg(risk_value).alias("mean_risk_value"),
            avg(label).alias("observed_rate"),
            avg((risk_value - label) * (risk_value - label)).alias("brier_score"),
        )
    )


def auc_by_day(predictions_by_id: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per accident date, plus an overall row labelled ``ALL``.

    Avoids a pairwise join by using the cumulative count of negatives scored below each positive. Ties count as half.
    """
    day_keys = array_compact(
        array(lit(ALL), utc_date(col("accident_time")).cast("string"))
    )
    label_counts = (
        _with_binary_label(predictions_by_id)
        .withColumn("accident_day", explode(day_keys))
        .groupBy("accident_day", "risk_value")
        .agg(
            count_if("positive").alias("positives"),
            count_if(~col("positive")).alias("negatives"),
        )
    )
    blocked_counts = with_range_blocks(
        materialize(label_counts, "risk-values").rows, "risk_value"
    )
    cumulative_counts = prefix_scan(
        blocked_counts,
        ["accident_day"],
        "risk_value",
        totals={"negatives_so_far": col("negatives")},
    )

    # Cast to decimal: the product of two counts overflows 64 bits long before the counts do.
    doubled_u_term = col("positives").cast("decimal(19)") * (
        2 * col("negatives_so_far") - col("negatives")
    )
    default_total_row = create_small_dataframe(
        predictions_by_id.sparkSession,
        [(ALL, 0, 0)],
        "accident_day string, positives int, negatives int",
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        cumulative_counts.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("accident_day")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(
                F.sum(doubled_u_term).cast("double"), 2.0 * positives * negatives
            ).alias("auc"),
        )
    )


def threshold_sweep(
    predictions_by_id: DataFrame, threshold_percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute the flagged row count, precision and recall at each threshold in a single pass."""

    def count_at_threshold(percent: int) -> Column:
        is_flagged = col("risk_value") >= percent / 100
        return struct(
            lit(percent).alias("threshold_percent"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & col("positive")).alias("hits"),
        )

    threshold_counts = array(*map(count_at_threshold, threshold_percents)).alias("cuts")
    positives = count_if("positive").alias("positives")
    rate_columns = {
        "precision_rate": try_divide("hits", "flagged"),
        "recall_rate": try_divide("hits", "positives"),
    }
    counts = (
        _with_binary_label(predictions_by_id)
        .agg(threshold_counts, positives)
        .select(inline("cuts"), "positives")
    )
    return counts.withColumns(rate_columns).drop("positives")


def _with_binary_label(predictions_by_id: DataFrame) -> DataFrame:
    is_valid = (
        (col("predicted_risk") != ERROR)
        & col("risk_value").between(0, 1)
        & is_valid_severity("actual_severity")
    )
    return predictions_by_id.where(is_valid).withColumn(
        "positive", col("actual_severity") == 1
    )
