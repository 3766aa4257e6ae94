"""Multinomial logistic regression on the scaled coordinates, used as a baseline for the network."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exp,
    get,
    greatest,
    lit,
    ln,
)

from roadband.functions.bands import SEVERITIES
from roadband.model.scaler import Scaler
from roadband.workspace import cached, create_small_dataframe

COEFFICIENT_SCHEMA = "severity int, train_rows bigint, intercept double, lat_weight double, lng_weight double, objective double"

# The optimal intercept for a class with no examples is negative infinity. This value is equivalent to twelve digits.
ABSENT_CLASS_INTERCEPT = -30.0


def fit_linear(examples: DataFrame, penalty: float = 1e-4) -> DataFrame:
    """Fit the model and return one row of coefficients per severity, or no rows if there are no examples.

    The coefficients minimize ``objective``: mean cross-entropy plus ``penalty / 2`` times the sum of squared weights.
    """
    spark = examples.sparkSession
    with cached(
        examples.groupBy("latitude", "longitude", "severity").count()
    ) as counts_df:
        scaler = Scaler.fit(counts_df)
        if scaler is None:
            return create_small_dataframe(spark, [], COEFFICIENT_SCHEMA)
        class_counts = dict(counts_df.groupBy("severity").agg(F.sum("count")).collect())
        scaled_df = counts_df.withColumns(dict(zip(("lat", "lng"), scaler.columns())))
        coefficients = _solve_coefficients(scaled_df, sorted(class_counts), penalty)
        loss = scaled_df.agg(
            F.sum(_cross_entropy(coefficients) * col("count")) / F.sum("count")
        ).first()[0]

    objective = loss + penalty / 2 * float(np.square(coefficients[:, 1:]).sum())
    rows = [
        (
            value,
            class_counts.get(value, 0),
            *coefficients[value - 1].tolist(),
            objective,
        )
        for value in SEVERITIES
    ]
    return create_small_dataframe(spark, rows, COEFFICIENT_SCHEMA)


def _solve_coefficients(
    scaled_df: DataFrame, classes: list[int], penalty: float
) -> np.ndarray:
    """Return the intercept, latitude weight and longitude weight for each severity."""
    coefficients = np.array(
        [
            [0.0 if value in classes else ABSENT_CLASS_INTERCEPT, 0.0, 0.0]
            for value in SEVERITIES
        ]
    )
    if len(classes) > 1:
        label = (array_position(lit(classes), col("severity")) - 1).cast("double")
        features_df = VectorAssembler(
            inputCols=["lat", "lng"], outputCol="features"
        ).transform(scaled_df)
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=200,
        )
        model = estimator.fit(features_df.withColumn("label", label))
        fitted_coefficients = np.column_stack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
        )
        coefficients[np.array(classes) - 1] = fitted_coefficients
    return coefficients


def _cross_entropy(coefficients: np.ndarray) -> Column:
    logits = [
        bias + col("lat") * w_lat + col("lng") * w_lng
        for bias, w_lat, w_lng in coefficients.tolist()
    ]
    max_logit = greatest(*logits)
    return (
        max_logit
        + ln(sum(exp(z - max_logit) for z in logits))
        - get(array(*logits), col("severity") - 1)
    )
