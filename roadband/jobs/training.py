"""Jobs for model training, selection and release.

``examples_df`` holds valid examples with a ``held_out`` flag. ``models_dir`` is the model directory, to which a job
adds one release. Each release is evaluated after being reloaded from that directory.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from roadband.functions.bands import SEVERITIES
from roadband.functions.keys import TEST_FRACTION, in_hash_sample, split_number
from roadband.model import metrics
from roadband.model.bundle import (
    SCALER_SCHEMA,
    ModelError,
    SeverityModel,
    load_current,
    save_next_release,
    save_release,
)
from roadband.model.scaler import Scaler
from roadband.model.scoring import (
    predict,
    probabilities,
    probabilities_by_model,
    score_with_each_model,
)
from roadband.model.training import Recipe, TrainingRun, train, train_models
from roadband.sources import records
from roadband.sources.csv_files import open_deliveries
from roadband.sources.folders import Location
from roadband.sources.history import held_out_column, is_valid_example
from roadband.workspace import cached, materialize, create_small_dataframe, store

log = logging.getLogger(__name__)

# Spark ignores files whose names start with an underscore, so the report can be stored alongside Parquet files.
REPORT_FILE = "_report.json"

CANDIDATE_WIDTHS = ((16,), (32, 16), (64, 32, 16))

MODEL_SELECTION_SCHEMA = (
    "hidden_widths string, train_rows bigint, validation_rows bigint, test_rows bigint, "
    "validation_loss double, chosen boolean, test_accuracy double"
)

EPOCH_SCHEMA = (
    "epoch int, train_rows bigint, test_rows bigint, batches bigint, "
    "train_loss double, train_accuracy double, test_loss double, test_accuracy double"
)

# Use a low learning rate and no dropout to stay close to the pretrained weights.
FINE_TUNING_RECIPE = Recipe(epochs=5, learning_rate=0.001, dropout=0.0)


@dataclass(frozen=True)
class ModelRelease:
    """A saved model with its held-out predictions and its training and test metrics."""

    model: SeverityModel
    path: str
    held_out: DataFrame
    report: dict[str, float | int | list | None]


def train_from_files(
    spark: SparkSession,
    source_path: str,
    models_dir: str,
    config: Recipe = Recipe(),
    validate: bool = False,
) -> ModelRelease:
    """Train on the CSV files at ``source_path``. Invalid records are counted and excluded."""
    validated_df = records.validate_records(
        open_deliveries(spark, source_path).records()
    ).where(records.has_required_columns() & records.is_data_record())
    columns = [
        *records.RECORD_KEY,
        "latitude",
        "longitude",
        "severity",
        held_out_column(),
        is_valid_example().alias("usable"),
    ]
    parsed = materialize(
        validated_df.select(columns), "records", unusable=count_if(~col("usable"))
    )
    counts = {"records": parsed.size, "unusable_records": parsed.measures["unusable"]}
    return train_and_release(
        parsed.rows.where("usable"), models_dir, config, notes=counts, validate=validate
    )


def train_and_release(
    examples_df: DataFrame,
    models_dir: str,
    config: Recipe = Recipe(),
    after_version: int = 0,
    notes: dict | None = None,
    validate: bool = False,
) -> ModelRelease:
    """Train on the training split, save the model with its scaler, and evaluate it on the held-out split.

    The metrics and any ``notes`` are logged and saved in the release directory. If ``validate`` is set, both splits
    are also evaluated after each epoch; those metrics are logged immediately and reported under ``epochs``.
    """
    spark = examples_df.sparkSession
    notes = dict(notes or {})
    if validate:
        training_run, notes["epochs"] = _train_and_validate(examples_df, config)
    else:
        training_run = train(examples_df.where("NOT held_out"), config)
    path = save_next_release(spark, training_run.model, models_dir, after_version)
    model = load_current(spark, path)

    scored_df = predict(examples_df.where("held_out"), probabilities(model))
    evaluation = materialize(
        scored_df, "held-out", **metrics.quality(), **metrics.recall_by_severity()
    )
    report = {
        **notes,
        "train_rows": training_run.rows,
        "test_rows": evaluation.size,
        **evaluation.measures,
    }
    _write_report(spark, path, report)
    return ModelRelease(model, path, evaluation.rows, report)


def fine_tune(
    examples_df: DataFrame,
    base_model: SeverityModel,
    models_dir: str,
    config: Recipe = FINE_TUNING_RECIPE,
) -> ModelRelease:
    """Fine-tune ``base_model``, reusing its scaler. Its scores are added to held-out rows as ``old_probabilities``."""
    release = train_and_release(
        examples_df, models_dir, replace(config, start=base_model), base_model.version
    )
    return replace(
        release,
        held_out=release.held_out.withColumn(
            "old_probabilities", probabilities(base_model)
        ),
    )


def train_with_epoch_history(
    examples_df: DataFrame, models_dir: str, config: Recipe = Recipe()
) -> DataFrame:
    """Train and save a model, and return its per-epoch loss and accuracy on the train and test splits.

    The models from all epochs are evaluated after training, in a single pass over the distinct examples.
    """
    spark = examples_df.sparkSession
    training_run = train(examples_df.where("NOT held_out"), config)
    save_next_release(spark, training_run.model, models_dir)

    models_by_epoch = dict(enumerate(training_run.models[1:], 1))
    metrics_df = (
        score_with_each_model(
            _count_distinct_examples(examples_df), models_by_epoch, "epoch"
        )
        .groupBy("epoch")
        .agg(*_split_metric_columns())
    )
    epochs_df = create_small_dataframe(spark, zip(models_by_epoch), "epoch int")
    return epochs_df.join(metrics_df, "epoch", "left").fillna(
        0, ["train_rows", "test_rows"]
    )


def cross_validate(
    examples_df: DataFrame, path: str, num_folds: int = 5, config: Recipe = Recipe()
) -> DataFrame:
    """Run k-fold cross-validation, writing an out-of-fold prediction for every row and a report of per-fold metrics."""
    folds_df = examples_df.withColumn(
        "fold", (split_number(col("accident_id")) % num_folds).cast("int")
    )
    other_folds = array_remove(lit(list(range(num_folds))), col("fold"))
    training_runs = train_models(folds_df, [config] * num_folds, other_folds)
    fold_probabilities = probabilities_by_model(
        {fold: training_run.model for fold, training_run in enumerate(training_runs)},
        col("fold"),
    )
    predictions_df = store(predict(folds_df, fold_probabilities), path).rows

    fold_metrics_df = predictions_df.groupBy("fold").agg(
        count("*").alias("rows"), *metrics.named(metrics.quality())
    )
    _write_report(
        examples_df.sparkSession,
        path,
        [row.asDict() for row in sorted(fold_metrics_df.collect())],
    )
    return predictions_df


def select_hidden_widths(
    examples_df: DataFrame,
    models_dir: str,
    candidates: Sequence[tuple[int, ...]] = CANDIDATE_WIDTHS,
    config: Recipe = Recipe(),
) -> DataFrame:
    """Train one network per candidate and save the one with the lowest validation loss. Ties go to the first.

    The validation set is a further 20% of the ids. Only the selected model is evaluated on the held-out rows.
    """
    spark = examples_df.sparkSession
    is_validation_or_test = in_hash_sample(col("accident_id"), 2 * TEST_FRACTION)
    training_runs = train_models(
        examples_df.where(~is_validation_or_test),
        [replace(config, widths=widths) for widths in candidates],
    )

    validation_df = examples_df.where(is_validation_or_test & ~col("held_out"))
    scored_df = score_with_each_model(
        validation_df,
        {
            run_id: training_run.model
            for run_id, training_run in enumerate(training_runs)
        },
        "run",
    )
    validation_metrics = (
        scored_df.groupBy("run")
        .agg(count("*").alias("rows"), avg(metrics.row_log_loss()).alias("loss"))
        .collect()
    )
    losses = {row.run: row.loss for row in validation_metrics}
    best_run_id = min(sorted(losses), key=losses.get, default=0)

    model = load_current(
        spark, save_next_release(spark, training_runs[best_run_id].model, models_dir)
    )
    test_predictions_df = predict(examples_df.where("held_out"), probabilities(model))
    test_count, accuracy = test_predictions_df.agg(
        count("*"), avg(metrics.row_accuracy())
    ).first()
    split_sizes = (
        training_runs[0].rows,
        validation_metrics[0].rows if validation_metrics else 0,
        test_count,
    )
    rows = [
        (
            ",".join(map(str, widths)),
            *split_sizes,
            losses.get(run_id),
            run_id == best_run_id,
            accuracy if run_id == best_run_id else None,
        )
        for run_id, widths in enumerate(candidates)
    ]
    return create_small_dataframe(spark, rows, MODEL_SELECTION_SCHEMA)


def write_training_set(examples_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``output_dir/examples``, partitioned by train/test split, and ``output_dir/scaler``, fit on ``train``."""
    spark = examples_df.sparkSession
    scaler = Scaler.fit(examples_df.where("NOT held_out"))
    store(
        create_small_dataframe(
            spark, [asdict(scaler)] if scaler else [], SCALER_SCHEMA
        ),
        f"{output_dir}/scaler",
    )

    features_df = examples_df.select(
        "accident_id",
        when(col("held_out"), "test").otherwise("train").alias("split"),
        (array(*scaler.columns()) if scaler else lit(None).cast("array<double>")).alias(
            "features"
        ),
        (col("severity") - 1).alias("label"),
    )
    features_df.write.partitionBy("split").parquet(f"{output_dir}/examples")
    return (
        spark.read.schema(features_df.schema)
        .parquet(f"{output_dir}/examples")
        .select(features_df.columns)
    )


def copy_releases(
    releases: Sequence[SeverityModel], models_dir: str, locations_df: DataFrame
) -> DataFrame:
    """Save each release, verify that it round-trips, and return each copy's mean probabilities on ``locations_df``."""
    spark = locations_df.sparkSession
    copies = {
        release.version: load_current(spark, save_release(spark, release, models_dir))
        for release in releases
    }
    for release in releases:
        if not release.scores_like(copies[release.version]):
            raise ModelError(
                f"release {release.version} changed on its way through {models_dir}"
            )

    def mean_probability(severity: int) -> Column:
        return F.sum(col("probabilities")[severity - 1] * col("count")) / F.sum("count")

    means_df = (
        score_with_each_model(
            locations_df.groupBy("latitude", "longitude").count(),
            copies,
            "model_version",
        )
        .groupBy("model_version")
        .agg(
            F.sum("count").alias("scored_rows"),
            *(
                mean_probability(severity).alias(f"mean_p{severity}")
                for severity in SEVERITIES
            ),
        )
    )
    metadata_df = create_small_dataframe(
        spark,
        [
            (version, *astuple(model.scaler), model.weight_count)
            for version, model in copies.items()
        ],
        f"model_version bigint, {SCALER_SCHEMA}, weight_count bigint",
    )
    return metadata_df.join(means_df, "model_version", "left").fillna(0, "scored_rows")


def _train_and_validate(
    examples_df: DataFrame, config: Recipe
) -> tuple[TrainingRun, list[dict]]:
    epoch_history = []

    def evaluate_epoch(training_run: TrainingRun) -> None:
        if training_run.rows:
            epoch_metrics = (
                example_counts_df.withColumn(
                    "probabilities", probabilities(training_run.model)
                )
                .agg(*_split_metric_columns())
                .first()
            )
            epoch_history.append(
                {
                    "epoch": len(training_run.batches),
                    "batches": training_run.batches[-1],
                    **epoch_metrics.asDict(),
                }
            )
            log.info("%s", epoch_history[-1])

    with cached(_count_distinct_examples(examples_df)) as example_counts_df:
        return (
            train(examples_df.where("NOT held_out"), config, evaluate_epoch),
            epoch_history,
        )


def _count_distinct_examples(examples_df: DataFrame) -> DataFrame:
    return examples_df.groupBy("held_out", "latitude", "longitude", "severity").count()


def _split_metric_columns() -> list[Column]:
    """Return aggregates for each split's row count, loss and accuracy, weighting scored examples by ``count``."""
    weights = {
        "train": when(~col("held_out"), col("count")),
        "test": when(col("held_out"), col("count")),
    }
    row_counts = [
        coalesce(F.sum(weight), lit(0)).alias(f"{split}_rows")
        for split, weight in weights.items()
    ]
    return row_counts + [
        (F.sum(value * weight) / F.sum(weight)).alias(f"{split}_{name}")
        for split, weight in weights.items()
        for name, value in (
            ("loss", metrics.row_log_loss()),
            ("accuracy", metrics.row_accuracy()),
        )
    ]


def _write_report(spark: SparkSession, output_dir: str, report: dict | list) -> None:
    log.info("%s: %s", output_dir, report)
    (Location(spark, output_dir) / REPORT_FILE).write_json(report)
