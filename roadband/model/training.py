"""Data-parallel training of the severity network.

The examples are assigned to shards and rounds once, and stored as a table partitioned by round. A round is one Spark
job that reads only its own partition: every shard runs Adam over its mini-batches, starting from the current weights,
and the results are averaged (local SGD; Stich, "Local SGD Converges Fast and Communicates Little", 2019). Every row is
therefore read and trained on once per epoch, with no shuffle of examples between rounds. The executors sum the shards'
weights, so the driver receives one vector per model and round. Shard size is bounded, and so are the rounds per epoch.

Shard assignment, row order and all random draws depend only on the training rows and the seed. Task retries are thus
deterministic, and the model is independent of the cluster, the file layout and any row outside the training set.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from roadband.functions.bands import SEVERITIES
from roadband.model import network
from roadband.model.bundle import SCALER_COLUMNS, DEFAULT_HIDDEN_WIDTHS, SeverityModel
from roadband.model.scaler import Scaler, bound_aggregates
from roadband.sources.folders import scratch_folder
from roadband.workspace import cached

log = logging.getLogger(__name__)

TRAINING_COLUMNS = ["latitude", "longitude", "severity"]

# A single task splits each shard into rounds, so large inputs get more shards rather than larger ones.
SMALL_SHARD_ROWS = 1000
USUAL_SHARDS = 8
MAX_SHARD_ROWS = 500_000

# Averaging degrades when the shards' weights diverge, so they are averaged after about this many batches.
BATCHES_PER_ROUND = 512

# Maximum number of weight vectors per model summed in one step; more than that are summed by tree aggregation.
FAN_IN = 64

# Write each (shard, round) as one file with a single row group, which Spark never splits across tasks.
SHARD_WRITE_OPTIONS = {"maxRecordsPerFile": 0, "parquet.block.size": 1 << 30}

UPDATE_SCHEMA = "run int, shard int, rows bigint, batches bigint, weighted binary"


@dataclass(frozen=True)
class Recipe:
    """Hyperparameters for one model. If ``start`` is set, training warm-starts from it and keeps its scaler and widths."""

    widths: tuple[int, ...] = DEFAULT_HIDDEN_WIDTHS
    epochs: int = 10
    batch_rows: int = 32
    learning_rate: float = 0.01
    dropout: float = 0.2
    balanced: bool = False
    seed: int = 42
    start: SeverityModel | None = None

    def __post_init__(self) -> None:
        if self.batch_rows < 1:
            raise ValueError("a batch needs at least one row")


@dataclass
class TrainingRun:
    """Training state of one model. ``models`` holds the initial model, followed by a snapshot after each epoch.

    ``batches`` holds the number of batches processed in each epoch, summed over all shards.
    """

    recipe: Recipe
    class_rows: list[int]
    models: list[SeverityModel] = field(repr=False)
    batches: list[int] = field(default_factory=list)

    @property
    def model(self) -> SeverityModel:
        return self.models[-1]

    @property
    def rows(self) -> int:
        return sum(self.class_rows)

    @property
    def shards(self) -> int:
        return max(
            1,
            min(USUAL_SHARDS, ceil(self.rows / SMALL_SHARD_ROWS)),
            ceil(self.rows / MAX_SHARD_ROWS),
        )

    @property
    def rounds(self) -> int:
        return ceil(
            self.rows / self.shards / self.recipe.batch_rows / BATCHES_PER_ROUND
        )

    @property
    def class_weights(self) -> np.ndarray:
        """Class weights with a mean of 1 over the rows. If balanced, each severity present has the same total weight."""
        counts = np.array(self.class_rows)
        if not self.recipe.balanced or not self.rows:
            return np.ones(len(counts))
        return self.rows / np.count_nonzero(counts) / np.maximum(counts, 1)


@dataclass(frozen=True)
class _RoundContext:
    """The state a task needs to train one model on a shard for one round."""

    scaler: Scaler
    layers: network.Layers
    class_weights: np.ndarray
    batch_rows: int
    learning_rate: float
    dropout: float
    seed: tuple[int, int]
    number: int

    def run(self, shard_id: int, shard: pa.Table) -> tuple[int, int, np.ndarray]:
        """Train on a shard and return the row count, the batch count and the new parameters weighted by row count."""
        shard = shard.sort_by([(column, "ascending") for column in TRAINING_COLUMNS])
        latitude, longitude, severity = (
            shard[name].to_numpy() for name in TRAINING_COLUMNS
        )
        shuffled_indices = np.random.default_rng([*self.seed, shard_id]).permutation(
            len(severity)
        )
        batches = np.array_split(
            shuffled_indices, ceil(len(shuffled_indices) / self.batch_rows)
        )
        parameters = network.run_adam_steps(
            self.layers,
            self.scaler.apply(np.column_stack([latitude, longitude])),
            severity - 1,
            self.class_weights,
            batches=batches,
            learning_rate=self.learning_rate,
            dropout=self.dropout,
            rng=np.random.default_rng([*self.seed, shard_id, self.number + 1]),
        )
        row_count = sum(map(len, batches))
        return row_count, len(batches), row_count * parameters.astype(np.float64)


EpochCallback = Callable[[TrainingRun], None]


def train(
    examples_df: DataFrame,
    recipe: Recipe = Recipe(),
    after_epoch: EpochCallback | None = None,
) -> TrainingRun:
    """Fit a scaler and a network to rows with finite ``latitude`` and ``longitude`` and a ``severity`` of 1 to 4."""
    return train_models(examples_df, [recipe], after_epoch=after_epoch)[0]


def train_models(
    examples_df: DataFrame,
    configs: Sequence[Recipe],
    run_ids: Column | None = None,
    after_epoch: EpochCallback | None = None,
) -> list[TrainingRun]:
    """Train several models in shared Spark jobs, with the same results as training each one separately.

    ``run_ids`` is an array column with the indices of the configs that train on each row. Defaults to all configs.
    """
    run_ids = lit(list(range(len(configs)))) if run_ids is None else run_ids
    with cached(
        examples_df.select(explode(run_ids).alias("run"), *TRAINING_COLUMNS)
        .groupBy("run", *TRAINING_COLUMNS)
        .count()
    ) as counts_df:
        training_runs = _init_training_runs(counts_df, configs)
        with scratch_folder(examples_df.sparkSession, "examples") as path:
            shards_df = _materialize_rounds(
                _assign_shards(counts_df, training_runs), training_runs, path
            )
            for epoch in range(max(config.epochs for config in configs)):
                _run_epoch(shards_df, training_runs, epoch)
                for training_run in training_runs:
                    if after_epoch and epoch < training_run.recipe.epochs:
                        after_epoch(training_run)
    return training_runs


def _init_training_runs(
    counts_df: DataFrame, configs: Sequence[Recipe]
) -> list[TrainingRun]:
    class_count_aggs = (
        F.sum(when(col("severity") == severity, col("count")).otherwise(0))
        for severity in SEVERITIES
    )
    summaries = (
        counts_df.groupBy("run")
        .agg(array(*class_count_aggs).alias("class_rows"), *bound_aggregates())
        .collect()
    )
    summary_by_run = {summary.run: summary for summary in summaries}
    training_runs = []
    for run_id, config in enumerate(configs):
        if run_id in summary_by_run:
            class_counts = summary_by_run[run_id].class_rows
            scaler = Scaler(*(summary_by_run[run_id][name] for name in SCALER_COLUMNS))
        else:
            log.warning(
                "there are no training rows, so the model keeps its starting weights"
            )
            class_counts = [0] * len(SEVERITIES)
            scaler = Scaler()
        initial_model = config.start or SeverityModel.untrained(
            scaler, config.widths, config.seed
        )
        training_runs.append(TrainingRun(config, class_counts, [initial_model]))
    return training_runs


def _assign_shards(counts_df: DataFrame, training_runs: list[TrainingRun]) -> DataFrame:
    """Hash examples into shards, one partition per shard id. Duplicate examples are salted evenly across the shards."""
    num_shards = lit([training_run.shards for training_run in training_runs])[
        col("run")
    ]
    count, salt = col("count"), col("piece")
    num_salts = least(count, num_shards)
    sharded_df = counts_df.withColumn(
        "piece", explode(sequence(lit(0), num_salts - 1))
    ).select(
        "run",
        ((pmod(xxhash64(*TRAINING_COLUMNS), num_shards) + salt) % num_shards)
        .cast("int")
        .alias("shard"),
        *TRAINING_COLUMNS,
        (floor(count / num_salts) + (salt < count % num_salts).cast("int")).alias(
            "copies"
        ),
    )
    return sharded_df.repartitionById(
        max(training_run.shards for training_run in training_runs), "shard"
    )


def _materialize_rounds(
    sharded_df: DataFrame, training_runs: list[TrainingRun], path: str
) -> DataFrame:
    """Shuffle each shard, split it into batches and assign them to rounds round-robin, leaving at most one partial batch.

    If training takes a single job, as it does for a micro-batch, the write is skipped. The result is the same.
    """
    run_id = col("run")
    num_rounds = lit([training_run.rounds for training_run in training_runs])[run_id]
    batch_size = lit(
        [training_run.recipe.batch_rows for training_run in training_runs]
    )[run_id]
    exploded_df = sharded_df.withColumn(
        "copy", explode(sequence(lit(1), col("copies").cast("int")))
    )
    if all(
        training_run.rounds * training_run.recipe.epochs <= 1
        for training_run in training_runs
    ):
        return exploded_df.select(
            "run", "shard", *TRAINING_COLUMNS, lit(0).alias("round")
        )
    row_index = (
        row_number().over(
            Window.partitionBy("run", "shard").orderBy(
                xxhash64(*TRAINING_COLUMNS, "copy"), *TRAINING_COLUMNS
            )
        )
        - 1
    )
    rounds_df = exploded_df.select(
        "run",
        "shard",
        *TRAINING_COLUMNS,
        (floor(row_index / batch_size) % num_rounds).cast("int").alias("round"),
    )
    rounds_df.write.options(**SHARD_WRITE_OPTIONS).partitionBy("round").parquet(path)
    return sharded_df.sparkSession.read.schema(rounds_df.schema).parquet(path)


def _run_epoch(shards: DataFrame, training_runs: list[TrainingRun], epoch: int) -> None:
    active_runs = {
        run_id: training_run
        for run_id, training_run in enumerate(training_runs)
        if epoch < training_run.recipe.epochs
    }
    for training_run in active_runs.values():
        training_run.models.append(training_run.model)
        training_run.batches.append(0)
    for round_index in range(
        max(training_run.rounds for training_run in active_runs.values())
    ):
        unfinished_runs = {
            run_id: training_run
            for run_id, training_run in active_runs.items()
            if round_index < training_run.rounds
        }
        _run_round(shards, unfinished_runs, epoch, round_index)


def _run_round(
    shards: DataFrame, active_runs: dict[int, TrainingRun], epoch: int, number: int
) -> None:
    contexts = {
        run_id: _plan(training_run, epoch, number)
        for run_id, training_run in active_runs.items()
    }

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_batches = list(batches)
        if not record_batches:
            return
        for run_id, context in contexts.items():
            run_table = _filter_by_run(pa.Table.from_batches(record_batches), run_id)
            for shard_id in pc.unique(run_table["shard"]).to_pylist():
                yield _build_update_batch(
                    run_id,
                    shard_id,
                    *context.run(
                        shard_id,
                        run_table.filter(pc.equal(run_table["shard"], shard_id)),
                    ),
                )

    updates_df = (
        shards.where(col("round") == number)
        .drop("round")
        .mapInArrow(train_partition, UPDATE_SCHEMA)
    )
    updates_per_run = max(training_run.shards for training_run in active_runs.values())
    while updates_per_run > 1:
        grouped_updates = updates_df.withColumn(
            "group", floor(col("shard") / FAN_IN)
        ).groupBy("run", "group")
        updates_df = grouped_updates.applyInArrow(_merge_update_group, UPDATE_SCHEMA)
        updates_per_run = ceil(updates_per_run / FAN_IN)

    collected_updates = updates_df.toArrow()
    for run_id, training_run in active_runs.items():
        row_count, batch_count, weighted_sum = _sum_updates(
            _filter_by_run(collected_updates, run_id)
        )
        training_run.models[-1] = training_run.model.with_layers(
            network.unflatten(weighted_sum / row_count, contexts[run_id].layers)
        )
        training_run.batches[-1] += batch_count


def _plan(training_run: TrainingRun, epoch: int, number: int) -> _RoundContext:
    config = training_run.recipe
    model = training_run.model
    return _RoundContext(
        scaler=model.scaler,
        layers=model.layers,
        class_weights=training_run.class_weights,
        batch_rows=config.batch_rows,
        learning_rate=config.learning_rate * (1 - epoch / config.epochs),
        dropout=config.dropout,
        seed=(config.seed, epoch),
        number=number,
    )


def _filter_by_run(table: pa.Table, run: int) -> pa.Table:
    return table.filter(pc.equal(table["run"], run))


def _merge_update_group(key: tuple[pa.Scalar, ...], updates: pa.Table) -> pa.Table:
    return pa.table(
        _build_update_batch(key[0].as_py(), key[1].as_py(), *_sum_updates(updates))
    )


def _sum_updates(updates: pa.Table) -> tuple[int, int, np.ndarray]:
    """Sum the updates in shard order, so that the result does not depend on task completion order."""
    vectors = updates.sort_by("shard")["weighted"].to_pylist()
    return (
        pc.sum(updates["rows"]).as_py(),
        pc.sum(updates["batches"]).as_py(),
        sum(map(np.frombuffer, vectors)),
    )


def _build_update_batch(
    run: int, shard: int, rows: int, batches: int, weighted: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "run": pa.array([run], pa.int32()),
            "shard": pa.array([shard], pa.int32()),
            "rows": pa.array([rows], pa.int64()),
            "batches": pa.array([batches], pa.int64()),
            "weighted": pa.array([weighted.tobytes()]),
        }
    )
