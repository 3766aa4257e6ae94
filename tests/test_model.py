import re
from dataclasses import replace
from math import ceil, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from roadband.model import bundle, network, training
from roadband.model.bundle import ModelError, SeverityModel
from roadband.model.linear import fit_linear
from roadband.model.scaler import Scaler
from roadband.model.scoring import predict, probabilities
from roadband.model.training import Recipe, train, train_models
from roadband.workspace import create_small_dataframe
from tests import brute_force, made_up
from tests.compare import rows

LOCATION_SCHEMA = "latitude double, longitude double"
FAST_TRAINING_CONFIG = Recipe(widths=(8, 6), epochs=2)


def test_network_matches_full_lstm_on_single_time_step():
    weights = made_up.weights(1)
    x = np.random.default_rng(0).uniform(-1, 2, (300, 2))
    layers = SeverityModel.from_arrays(weights, Scaler()).layers
    np.testing.assert_allclose(
        network.probabilities(layers, x),
        brute_force.lstm_forward(weights, x),
        atol=1e-13,
    )


def test_scores_are_bitwise_identical_regardless_of_position_in_batch(model):
    x = np.random.default_rng(0).random((700, 2))
    full_batch_probs = network.probabilities(model.layers, x)
    for row_slice in (slice(0, 1), slice(3, 700), slice(None, None, -7)):
        assert np.array_equal(
            network.probabilities(model.layers, x[row_slice]),
            full_batch_probs[row_slice],
        )


@pytest.mark.parametrize("widths", [(5,), (4, 5), (3, 4, 5)])
def test_gradient_matches_finite_differences(widths):
    rng = np.random.default_rng(1)
    layers = SeverityModel.untrained(Scaler(), widths, seed=1).layers
    x = rng.random((9, 2))
    labels = rng.integers(0, 4, 9)
    sample_weights = rng.random(9)
    dropout_masks = [rng.integers(0, 2, (9, width)) * 2.0 for width in widths[:-1]]
    initial_params = network.flatten(layers) + rng.normal(
        0, 0.1, len(network.flatten(layers))
    )

    def compute_loss(params):
        probs, _, _ = network._forward(
            network.unflatten(params, layers), x, dropout_masks
        )
        return -(sample_weights * np.log(probs[np.arange(9), labels])).mean()

    numeric_gradient = [
        (compute_loss(initial_params + step) - compute_loss(initial_params - step))
        / 2e-6
        for step in 1e-6 * np.eye(len(initial_params))
    ]
    analytic_gradient = network.compute_gradient(
        network.unflatten(initial_params, layers),
        x,
        labels,
        sample_weights,
        dropout_masks,
    )
    np.testing.assert_allclose(analytic_gradient, numeric_gradient, atol=1e-7)


def test_unscorable_rows_are_flagged_without_failing_job(spark, model):
    locations = [
        (None, 1.0),
        (nan, 1.0),
        (1.0, -inf),
        (1.7e308, -1.7e308),
        (999.0, 999.0),
    ]
    predictions = predict(
        create_small_dataframe(spark, locations, LOCATION_SCHEMA),
        probabilities(model, raw_degrees=True),
    ).collect()
    for row in predictions[:3]:
        assert (row.probabilities, row.predicted_severity) == (None, None)
        assert (row.risk_value, row.predicted_risk) == (0.0, "ERROR")
    assert (predictions[3].predicted_risk == "ERROR") == (
        predictions[3].probabilities is None
    )
    assert sum(predictions[4].probabilities) == pytest.approx(1)


def test_releases_round_trip_and_cannot_be_overwritten(spark, model, tmp_path):
    small_model = SeverityModel.untrained(Scaler(1, 2, 3, 4), (7, 3), seed=0)
    release_dir = bundle.save_release(spark, model, tmp_path)
    bundle.save_next_release(spark, small_model, tmp_path)

    first, second = bundle.load_releases(spark, tmp_path)
    assert first.scores_like(model) and first.released_at == model.released_at
    assert second.scores_like(small_model) and second.version == model.version + 1
    assert bundle.load_current(spark, tmp_path).version == second.version
    assert bundle.load_current(spark, release_dir).scores_like(model)
    with pytest.raises(FileExistsError):
        bundle.save_release(spark, model, tmp_path)


def test_missing_or_malformed_model_raises(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        bundle.load_current(spark, tmp_path / "nowhere")
    with pytest.raises(ModelError):
        bundle.load_current(spark, tmp_path)
    for name, invalid_bias in {
        "short": np.zeros(3, np.float32),
        "nan": np.full(4, nan, np.float32),
    }.items():
        bundle.save_release(
            spark,
            replace(model, weights=model.weights | {"output_bias": invalid_bias}),
            tmp_path / name,
        )
        with pytest.raises(ModelError, match="output_bias"):
            bundle.load_current(spark, tmp_path / name)
    with pytest.raises(ModelError):
        SeverityModel.from_arrays([array.T for array in made_up.weights(1)], Scaler())


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples with severity assigned by quadrant. A third of the rows are duplicates of one example."""
    locations = np.random.default_rng(2).uniform([25, -125], [49, -67], (2400, 2))
    data = [
        (lat, lng, 1 + (lat > 37) + 2 * (lng > -96)) for lat, lng in locations.tolist()
    ] + [(30.0, -110.0, 1)] * 1200
    return create_small_dataframe(spark, data, f"{LOCATION_SCHEMA}, severity int")


def test_training_is_independent_of_partitioning_and_other_runs(examples):
    is_south = col("latitude") < 45
    standalone_run = train(examples.where(is_south), FAST_TRAINING_CONFIG)
    run_ids = when(is_south, lit([0, 1])).otherwise(lit([0]))
    full_run, south_run = train_models(
        examples.repartition(7),
        [replace(FAST_TRAINING_CONFIG, epochs=1), FAST_TRAINING_CONFIG],
        run_ids,
    )
    assert standalone_run.model.scores_like(south_run.model)
    assert (
        len(full_run.models) == 2
        and full_run.rows == 3600
        and standalone_run.model.scaler.lat_max < 45
    )


def test_executor_loss_between_epochs_does_not_change_model(
    examples, lose_executors, monkeypatch
):
    baseline_model = train(examples, FAST_TRAINING_CONFIG).model
    original_run_epoch = training._run_epoch

    def run_epoch_with_executor_loss(*args):
        original_run_epoch(*args)
        lose_executors()

    monkeypatch.setattr(training, "_run_epoch", run_epoch_with_executor_loss)
    assert train(examples, FAST_TRAINING_CONFIG).model.scores_like(baseline_model)


def test_batch_size_is_respected_on_large_shard(examples, monkeypatch):
    monkeypatch.setattr(training, "USUAL_SHARDS", 1)
    monkeypatch.setattr(training, "BATCHES_PER_ROUND", 100)
    run = train(examples.union(examples).limit(7001), FAST_TRAINING_CONFIG)
    assert run.rounds == 3 and run.batches == [ceil(7001 / 32)] * 2


def test_multi_round_epoch_reads_each_row_once(spark, examples, monkeypatch, capsys):
    monkeypatch.setattr(training, "BATCHES_PER_ROUND", 10)
    dataframe_cls = type(examples)
    rows_read = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(shards_df, function, schema):
        def count_rows_and_apply(batches):
            buffered_batches = list(batches)
            rows_read.add(sum(map(len, buffered_batches)))
            return function(iter(buffered_batches))

        shards_df.explain()
        return original_map_in_arrow(shards_df, count_rows_and_apply, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    run = train(examples, replace(FAST_TRAINING_CONFIG, epochs=1))
    assert run.rounds == 3 and rows_read.value == run.rows == 3600
    assert re.findall(
        r"PartitionFilters: .*\(round#\d+ = (\d)\)", capsys.readouterr().out
    ) == ["0", "1", "2"]


def test_single_round_weights_match_with_and_without_materialization(examples):
    direct_run, materialized_run = (
        train(examples, replace(FAST_TRAINING_CONFIG, epochs=epochs))
        for epochs in (1, 2)
    )
    assert direct_run.rounds == 1 and direct_run.shards > 1
    np.testing.assert_equal(
        direct_run.model.weights, materialized_run.models[1].weights
    )


def test_shards_are_balanced_and_preserve_duplicates(examples):
    counts_df = examples.groupBy(
        lit(0).alias("run"), *training.TRAINING_COLUMNS
    ).count()
    shards_df = training._assign_shards(
        counts_df, training._init_training_runs(counts_df, [FAST_TRAINING_CONFIG])
    )
    sizes = [
        size
        for _, size in rows(
            shards_df.groupBy(spark_partition_id()).agg(F.sum("copies"))
        )
    ]
    assert len(sizes) == 4 and sum(sizes) == 3600 and max(sizes) < 1.2 * min(sizes)


def test_tree_aggregation_matches_flat_weight_averaging(examples, monkeypatch):
    config = replace(FAST_TRAINING_CONFIG, epochs=1)
    flat_model = train(examples, config).model
    monkeypatch.setattr(training, "FAN_IN", 2)
    tree_aggregated_model = train(examples, config).model
    np.testing.assert_allclose(
        network.flatten(tree_aggregated_model.layers),
        network.flatten(flat_model.layers),
        rtol=1e-6,
    )


def test_driver_collects_one_weight_vector_per_model_regardless_of_shard_count(
    examples, gathered
):
    runs = train_models(
        examples, [FAST_TRAINING_CONFIG, replace(FAST_TRAINING_CONFIG, seed=1)]
    )
    assert [(run.shards, run.rounds) for run in runs] == [(4, 1)] * 2
    assert [sorted(updates["run"].to_pylist()) for updates in gathered] == [
        [0, 1]
    ] * FAST_TRAINING_CONFIG.epochs
    assert all(updates["rows"].to_pylist() == [3600, 3600] for updates in gathered)


def test_balanced_class_weights_give_observed_severities_equal_total_weight():
    weights = training.TrainingRun(
        Recipe(balanced=True), [10, 0, 30, 80], []
    ).class_weights
    np.testing.assert_allclose(weights * [10, 0, 30, 80], [40, 0, 40, 40])


def test_training_on_empty_input_preserves_initial_model(examples, model):
    assert train(examples.limit(0), Recipe(start=model, epochs=1)).model.scores_like(
        model
    )


@pytest.mark.parametrize("severities", [(1, 2, 3, 4), (2, 4), (3,)])
def test_linear_model_converges_to_minimum_objective(spark, severities):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.random((300, 2)), [[0, 0], [1, 1]]])
    noisy_latitude = x[:, 0] + rng.normal(0, 0.4, len(x))
    y = np.take(severities, (noisy_latitude * len(severities)).astype(int), mode="clip")
    training_df = create_small_dataframe(
        spark, zip(20 + 10 * x[:, 0], x[:, 1], y), f"{LOCATION_SCHEMA}, severity int"
    )
    fitted = np.array(rows(fit_linear(training_df)))
    design_matrix = np.column_stack([np.ones(len(x)), x])
    one_hot_labels = np.eye(4)[y - 1]
    l2_penalty = np.array([0, 1e-4, 1e-4])

    def compute_objective_and_gradient(coefficients):
        exp_logits = np.exp(design_matrix @ coefficients.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        objective = (
            -np.log((probs * one_hot_labels).sum(axis=1)).mean()
            + (l2_penalty * coefficients**2).sum() / 2
        )
        return (
            objective,
            (probs - one_hot_labels).T @ design_matrix / len(x)
            + l2_penalty * coefficients,
        )

    reference_coefficients = np.zeros((4, 3))
    for _ in range(20_000):
        reference_coefficients -= (
            2 * compute_objective_and_gradient(reference_coefficients)[1]
        )
    assert fitted[:, 1].tolist() == one_hot_labels.sum(axis=0).tolist()
    assert fitted[:, 5] == pytest.approx(
        compute_objective_and_gradient(fitted[:, 2:5])[0], abs=1e-9
    )
    assert (
        fitted[0, 5] < compute_objective_and_gradient(reference_coefficients)[0] + 1e-4
    )
