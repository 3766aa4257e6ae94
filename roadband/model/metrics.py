"""Loss and accuracy metrics for rows with predicted ``probabilities`` and a ``severity`` label from 1 to 4."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    ln,
    try_divide,
    when,
)

from roadband.functions.bands import SEVERITIES, likeliest_severity

# Clip probabilities to this minimum so that one confident misprediction cannot make the loss infinite.
MIN_PROBABILITY = 1e-7


def true_class_probability(probabilities: str = "probabilities") -> Column:
    return get(probabilities, col("severity") - 1)


def row_log_loss(probabilities: str = "probabilities") -> Column:
    return -ln(greatest(true_class_probability(probabilities), lit(MIN_PROBABILITY)))


def row_accuracy(probabilities: str = "probabilities") -> Column:
    """Return 1 if the most probable severity matches the label, otherwise 0."""
    return (
        likeliest_severity(col(probabilities)).eqNullSafe(col("severity")).cast("int")
    )


def quality(
    probabilities: str = "probabilities", prefix: str = ""
) -> dict[str, Column]:
    """Return mean cross-entropy and accuracy as named aggregates."""
    return {
        f"{prefix}loss": avg(row_log_loss(probabilities)),
        f"{prefix}accuracy": avg(row_accuracy(probabilities)),
    }


def recall_by_severity() -> dict[str, Column]:
    """Return the recall of each severity class as named aggregates."""
    return {
        f"recall_{value}": avg(when(col("severity") == value, row_accuracy()))
        for value in SEVERITIES
    }


def majority_class_accuracy() -> Column:
    """Return the baseline accuracy of always predicting the most frequent severity."""
    return try_divide(
        greatest(*(count_if(col("severity") == value) for value in SEVERITIES)),
        count("*"),
    )


def named(aggregates: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in aggregates.items()]
