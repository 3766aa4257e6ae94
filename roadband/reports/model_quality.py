"""Model evaluation, release comparison and input drift reports."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    map_from_arrays,
)

from roadband.functions.bands import SEVERITIES, RiskPolicy
from roadband.functions.places import grid_cell, has_valid_coordinates
from roadband.model import metrics
from roadband.model.bundle import SeverityModel
from roadband.model.scaler import Scaler
from roadband.model.scoring import predict, probabilities, score_with_each_model
from roadband.operators.latest import share_of_total, total
from roadband.workspace import create_small_dataframe

DRIFT_BINS = 10


def evaluate_releases(
    examples: DataFrame, releases: Sequence[SeverityModel]
) -> DataFrame:
    """Return the loss and accuracy of each release, alongside the majority-class baseline."""
    models = {release.version: release for release in releases}
    release_metrics = (
        score_with_each_model(examples, models, "model_version")
        .groupBy("model_version")
        .agg(
            count("*").alias("test_rows"),
            *metrics.named(metrics.quality()),
            metrics.majority_class_accuracy().alias("majority_share"),
        )
    )
    versions = create_small_dataframe(
        examples.sparkSession, zip(models), "model_version bigint"
    )
    return versions.join(release_metrics, "model_version", "left").fillna(
        0, "test_rows"
    )


def confusion_matrix(examples: DataFrame, model: SeverityModel) -> DataFrame:
    """Count rows for every pair of actual and predicted severity. On the diagonal, the shares are recall and precision."""
    schema = "actual_severity int, predicted_severity int"
    label_pairs = create_small_dataframe(
        examples.sparkSession, product(SEVERITIES, repeat=2), schema
    )
    scored = predict(examples, probabilities(model)).withColumnRenamed(
        "severity", "actual_severity"
    )
    pair_counts = scored.groupBy(label_pairs.columns).agg(count("*").alias("row_count"))
    share_columns = {
        f"share_of_{axis}": share_of_total("row_count", f"{axis}_severity")
        for axis in ("actual", "predicted")
    }
    return (
        label_pairs.join(pair_counts, label_pairs.columns, "left")
        .fillna(0)
        .withColumns(share_columns)
    )


def error_by_cell(
    examples: DataFrame, model: SeverityModel, cells_per_degree: float = 1
) -> DataFrame:
    """Return loss and accuracy per grid cell, with the predicted and observed rates of severity 1."""
    return (
        predict(examples, probabilities(model))
        .groupBy(*grid_cell(cells_per_degree))
        .agg(
            count("*").alias("test_rows"),
            *metrics.named(metrics.quality()),
            avg("risk_value").alias("mean_risk_value"),
            avg((col("severity") == 1).cast("int")).alias("observed_rate"),
        )
    )


def band_transitions(
    locations: DataFrame, releases: Sequence[SeverityModel]
) -> DataFrame:
    """Count accidents by risk band transition from each older release to the latest one."""
    *older_releases, latest_release = releases
    latest_predictions = predict(
        locations.where(has_valid_coordinates()), probabilities(latest_release)
    ).select(
        "latitude",
        "longitude",
        col("predicted_risk").alias("new_band"),
        col("risk_value").alias("new_value"),
    )
    return (
        score_with_each_model(
            latest_predictions,
            {release.version: release for release in older_releases},
            "model_version",
        )
        .groupBy("model_version", col("predicted_risk").alias("old_band"), "new_band")
        .agg(
            count("*").alias("accidents"),
            avg("risk_value").alias("mean_old_value"),
            avg("new_value").alias("mean_new_value"),
        )
    )


def scaler_effect(locations: DataFrame, model: SeverityModel) -> DataFrame:
    """Compare the bands predicted from raw degrees with those from scaled coordinates, which the model was trained on."""
    policy = RiskPolicy()
    scored = locations.select(
        probabilities(model).alias("scaled"),
        probabilities(model, raw_degrees=True).alias("raw"),
    )
    return (
        scored.groupBy(
            policy.band(col("scaled")).alias("scaled_band"),
            policy.band(col("raw")).alias("raw_band"),
        )
        .agg(count("*").alias("messages"))
        .withColumn("share", share_of_total("messages"))
    )


def input_drift(
    history: DataFrame, live_messages: DataFrame, scaler: Scaler
) -> DataFrame:
    """Compute the population stability index (PSI) of each scaled coordinate, by bin. A PSI above 0.25 usually indicates drift.

    Bins -1 and 10 hold values outside the scaler's bounds. Add-one smoothing ensures that no bin is empty.
    """
    features = ["latitude", "longitude"]
    bin_indices = [
        floor(least(greatest(x * DRIFT_BINS, lit(-1)), lit(DRIFT_BINS)))
        for x in scaler.columns()
    ]
    feature_bins = explode(
        map_from_arrays(lit(features), array(*bin_indices).cast("array<int>"))
    )
    bin_counts = (
        history.select(*features, lit(False).alias("is_live"))
        .unionByName(live_messages.select(*features, lit(True).alias("is_live")))
        .where(has_valid_coordinates())
        .select(feature_bins.alias("feature", "bin_no"), "is_live")
        .groupBy("feature", "bin_no")
        .agg(
            count_if(~col("is_live")).alias("history_rows"),
            count_if("is_live").alias("message_rows"),
        )
    )
    all_bins = create_small_dataframe(
        live_messages.sparkSession,
        product(features, range(-1, DRIFT_BINS + 1)),
        "feature string, bin_no int",
    )
    history_share, live_share = (
        (col(name) + 1) / total(col(name) + 1, "feature")
        for name in ("history_rows", "message_rows")
    )
    return (
        all_bins.join(bin_counts, all_bins.columns, "left")
        .fillna(0)
        .withColumn(
            "psi_term", (live_share - history_share) * ln(live_share / history_share)
        )
        .withColumn("psi", total("psi_term", "feature"))
    )
