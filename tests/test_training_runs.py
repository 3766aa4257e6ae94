"""Training has no exact expected output, so these tests check split membership and performance on held-out rows."""

import logging

import numpy as np
import pandas as pd
import pytest

from roadband.model.bundle import WEIGHT_COLUMNS
from roadband.model.training import SMALL_SHARD_ROWS, Recipe
from roadband.plans import sql, streams, training
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, query

PROBABILITY_COLUMNS = ["p1", "p2", "p3", "p4"]
EXAMPLE_COLUMNS = "accident_id, start_lat, start_lng, severity"


def query_view(data_dir: str, view: str, statement: str):
    return query(data_dir, sql.render_sql(f"-- uses: {view}\n{statement}"))


def query_usable_history(data_dir: str, condition: str, columns: str = EXAMPLE_COLUMNS):
    return query_view(
        data_dir,
        "history",
        f"SELECT {columns} FROM history WHERE usable AND {condition}",
    )


def loss(probabilities: np.ndarray, severities) -> float:
    return -np.log(
        probabilities[np.arange(len(probabilities)), np.asarray(severities) - 1]
    ).mean()


def majority_class_fraction(severities) -> float:
    return pd.Series(severities).value_counts(normalize=True).max()


def assert_beats_baseline(probabilities: np.ndarray, severities) -> None:
    severities = np.asarray(severities)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (
        probabilities.argmax(axis=1) + 1 == severities
    ).mean() > majority_class_fraction(severities) + 0.1
    class_priors = np.bincount(severities - 1) / len(severities)
    assert (
        loss(probabilities, severities) < -(class_priors * np.log(class_priors)).sum()
    )


def test_training_on_files_beats_baseline(spark, learnable_dir, caplog):
    caplog.set_level(logging.INFO, "roadband")
    predictions_df = training.train_severity_model(spark, learnable_dir)
    held_out_sql = """
        SELECT file_id, record_no, latitude, longitude, severity FROM csv_records
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND severity BETWEEN 1 AND 4
          AND md5('42:' || accident_id) < '33333333'"""
    assert_rows_equal(
        predictions_df.select(predictions_df.columns[:5]),
        query_view(learnable_dir, "csv_records", held_out_sql),
    )
    predictions_pdf = predictions_df.toPandas()
    assert_beats_baseline(
        predictions_pdf[PROBABILITY_COLUMNS].to_numpy(), predictions_pdf.severity
    )
    assert (predictions_pdf.groupby(["latitude", "longitude"]).p1.nunique() == 1).all()
    assert "unusable" in caplog.text and "accuracy" in caplog.text


def test_training_on_files_validates_after_every_epoch(spark, learnable_dir, empty_dir):
    metrics_pdf = training.train_files_with_validation(spark, learnable_dir).toPandas()
    assert (
        metrics_pdf.epoch.tolist() == list(range(1, 11))
        and (metrics_pdf.batches * 32 >= metrics_pdf.train_rows).all()
    )
    assert (
        metrics_pdf.train_loss.iloc[-1] < metrics_pdf.train_loss.iloc[0]
        and metrics_pdf.test_accuracy.iloc[-1] > 0.6
    )
    assert training.train_files_with_validation(spark, empty_dir).isEmpty()


def test_linear_baseline_is_fitted_on_training_split(spark, learnable_dir):
    baseline_df = training.linear_severity_baseline(spark, learnable_dir)
    class_counts_sql = "SELECT severity, count(*) FROM history WHERE usable AND NOT held_out GROUP BY 1"
    assert_rows_equal(
        baseline_df.select(baseline_df.columns[:2]),
        query_view(learnable_dir, "history", class_counts_sql),
    )


def test_trained_bundle_beats_baseline_with_reference_lstm(spark, learnable_dir):
    bundle = training.train_recurrent_bundle(spark, learnable_dir).first()
    bounds = query_usable_history(
        learnable_dir,
        "NOT held_out",
        "min(start_lat), max(start_lat), min(start_lng), max(start_lng)",
    )
    assert_rows_equal([bundle[1:5]], bounds)
    assert_rows_equal(
        [bundle[:1]],
        query(learnable_dir, "SELECT max(model_version) + 1 FROM model_bundles"),
    )

    test_pdf = query_usable_history(learnable_dir, "held_out").to_pandas()
    feature_min = np.array([bundle.lat_min, bundle.lng_min])
    feature_max = np.array([bundle.lat_max, bundle.lng_max])
    weights = [
        np.reshape(bundle[name], made_up.WEIGHT_SHAPES[name]) for name in WEIGHT_COLUMNS
    ]
    scaled_features = (
        test_pdf[["start_lat", "start_lng"]].to_numpy() - feature_min
    ) / (feature_max - feature_min)
    assert_beats_baseline(
        brute_force.lstm_forward(weights, scaled_features), test_pdf.severity
    )


def test_model_improves_over_epochs(spark, learnable_dir):
    epoch_metrics = (
        training.training_epoch_history(spark, learnable_dir).orderBy("epoch").collect()
    )
    test_labels = query_usable_history(learnable_dir, "held_out")["severity"].to_numpy()
    split_sizes = len(query_usable_history(learnable_dir, "NOT held_out")), len(
        test_labels
    )
    assert [row[:3] for row in epoch_metrics] == [
        (epoch, *split_sizes) for epoch in range(1, 11)
    ]
    assert epoch_metrics[-1].train_loss < epoch_metrics[0].train_loss
    assert epoch_metrics[-1].test_accuracy > majority_class_fraction(test_labels) + 0.1


def test_cross_validation_predicts_every_row(spark, learnable_dir):
    predictions_df = training.cross_validate_severity_model(spark, learnable_dir)
    fold_expr = "('0x' || md5('42:' || accident_id)[:8])::BIGINT % 5"
    assert_rows_equal(
        predictions_df.select(predictions_df.columns[:5]),
        query_usable_history(learnable_dir, "true", f"{EXAMPLE_COLUMNS}, {fold_expr}"),
    )
    for _, fold_pdf in predictions_df.toPandas().groupby("fold"):
        assert_beats_baseline(
            fold_pdf[PROBABILITY_COLUMNS].to_numpy(), fold_pdf.severity
        )


def test_tuning_evaluates_only_best_model_on_test_split(spark, learnable_dir):
    trials = training.tune_severity_model(spark, learnable_dir).collect()
    is_validation_or_test = "md5('42:' || accident_id) < '66666666'"
    splits = [
        query_usable_history(learnable_dir, condition)
        for condition in (
            f"NOT {is_validation_or_test}",
            f"{is_validation_or_test} AND NOT held_out",
            "held_out",
        )
    ]
    assert [row[:4] for row in trials] == [
        (layer_widths, *map(len, splits))
        for layer_widths in ("16", "32,16", "64,32,16")
    ]
    best_trial = min(trials, key=lambda row: row.validation_loss)
    assert (
        [row for row in trials if row.chosen]
        == [row for row in trials if row.test_accuracy is not None]
        == [best_trial]
    )
    assert (
        best_trial.test_accuracy
        > majority_class_fraction(splits[-1]["severity"].to_numpy()) + 0.1
    )


@pytest.mark.parametrize("dataset", ["learnable_dir", "typical_dir"])
def test_balanced_model_meets_minority_class_recall_threshold(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    predictions_df = training.balanced_severity_model(spark, data_dir)
    assert_rows_equal(
        predictions_df.select(predictions_df.columns[:4]),
        query_usable_history(data_dir, "held_out"),
    )
    predictions_pdf = predictions_df.toPandas()
    recall = (
        (predictions_pdf.predicted_severity == predictions_pdf.severity)
        .groupby(predictions_pdf.severity)
        .mean()
    )
    assert recall.mean() >= 0.6 and recall[4] >= 0.55


@pytest.mark.parametrize("dataset", ["learnable_dir", "typical_dir"])
def test_fine_tuning_does_not_degrade_held_out_loss(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    predictions_df = training.fine_tune_current_model(spark, data_dir)
    held_out_sql = """
        SELECT accident_id, severity, p[severity] FROM scored_messages
        WHERE located AND severity BETWEEN 1 AND 4 AND md5('42:' || accident_id) < '33333333'
        QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY seq DESC) = 1"""
    assert_rows_equal(
        predictions_df.select(predictions_df.columns[:3]),
        query_view(data_dir, "scored_messages", held_out_sql),
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        loss(predictions_pdf[PROBABILITY_COLUMNS].to_numpy(), predictions_pdf.severity)
        < -np.log(predictions_pdf.old_probability).mean() + 0.02
    )


def test_retrained_model_scores_stream(spark, learnable_dir):
    predictions_df = streams.retrain_and_stream_score(spark, learnable_dir)
    latest_messages_sql = (
        "SELECT accident_id, seq, latitude, longitude, severity FROM latest_messages"
    )
    assert_rows_equal(
        predictions_df.select(predictions_df.columns[:5]),
        query_view(learnable_dir, "latest_messages", latest_messages_sql),
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        predictions_pdf.predicted_severity == predictions_pdf.actual_severity
    ).mean() > majority_class_fraction(predictions_pdf.actual_severity) + 0.1
    assert (
        (predictions_pdf.predicted_risk == "ERROR")
        == ~np.isfinite(predictions_pdf.latitude + predictions_pdf.longitude)
    ).all()


def test_retraining_collects_one_weight_vector_per_round_to_driver(
    spark, learnable_dir, gathered
):
    streams.retrain_and_stream_score(spark, learnable_dir)
    assert [len(updates) for updates in gathered] == [1] * Recipe().epochs
    assert all(updates["rows"][0].as_py() > SMALL_SHARD_ROWS for updates in gathered)


@pytest.mark.parametrize(
    ("run", "size"),
    [(training.tune_severity_model, 3), (training.linear_severity_baseline, 0)],
    ids=["tune", "linear"],
)
def test_training_handles_empty_input(spark, empty_dir, run, size):
    assert run(spark, empty_dir).count() == size
