"""Compression-based quality classifier: text compresses better with a dictionary trained on similar text.

One Zstandard dictionary is trained on good documents and one on bad documents. A text's *advantage* is the number of
bytes that the good dictionary saves over the bad one, per byte of text. Platt scaling, fitted on documents held out
from both dictionaries, converts the advantage to the probability that the text is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadband.llm.arrays import sigmoid
from roadband.llm.frames import add_arrow_columns, column, settle
from roadband.llm.sampling import split_into_passages, sample_per_label

# Lower levels search so little of each dictionary that noise dominates the comparison.
COMPRESSION_LEVEL = 6

# Compress in passages, because a long text would mostly match against itself instead of the dictionary.
PASSAGE_BYTES = 1024

# Approximate amount of training text per task.
BLOCK_BYTES = 16 << 20

# Minimum ratio of training text to dictionary size that Zstandard's trainer expects.
TRAINING_RATIO = 4

# Smooth each text's advantage with this many pseudo-bytes of typical good text, to stabilise very short texts.
PRIOR_BYTES = 128

# One in this many sampled documents is held out from dictionary training and used for calibration.
CALIBRATION_FOLD = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def measure(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes that the good dictionary saves over the bad one for each text, and each text's byte size."""
        compress_good = _build_compressor(self.good).compress
        compress_bad = _build_compressor(self.bad).compress
        bytes_saved = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            bytes_saved[i] = sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in _cut(text)
            )
        return bytes_saved, np.array([len(text) for text in texts], np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Trained dictionaries and their calibration parameters. ``prior`` is the log odds of a good label."""

    dictionaries: CompressionDictionaries
    prior: float
    typical_advantage: float
    slope: float
    intercept: float

    def score(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        bytes_saved, sizes = self.dictionaries.measure(texts)
        advantage = _compression_advantage(bytes_saved, sizes, self.typical_advantage)
        return advantage, sigmoid(
            np.where(sizes > 0, self.slope * advantage + self.intercept, self.prior)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    dictionary_bytes: int = 1 << 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on at most ``sample_rows`` rows of ``labels``, split evenly between 1 (good) and 0 (bad).

    Each sampled text is used in full for either dictionary training or calibration. Calibration reweights the sample
    to the original class proportions. Other label values, null ids and ids with no matching document are ignored. An
    id with both labels counts towards both classes, and an id with several texts contributes only one of them. If
    either class is missing, every text gets the same score: the smoothed fraction of good labels, or 0.5 if there are
    no labels.
    """
    doc_id = column(id_column)
    label = column(label_column).cast("int")
    valid_labels = labels.where(doc_id.isNotNull() & label.isin(0, 1)).select(
        doc_id.alias("id"), label.alias("label")
    )
    hashed_labels = valid_labels.distinct().select(
        "label", xxhash64("id").alias("draw"), "id"
    )
    label_counts = {0: 0, 1: 0} | dict(hashed_labels.groupBy("label").count().collect())
    prior = float(np.log((label_counts[1] + 1) / (label_counts[0] + 1)))

    texts = docs.select(doc_id.alias("id"), _text(text_column).alias("text"))
    sampled_texts = texts.join(
        broadcast(sample_per_label(hashed_labels, sample_rows)), "id"
    )
    sample = settle(
        sampled_texts.groupBy("label", "draw").agg(F.max("text").alias("text")),
        "quality-sample",
    ).rows
    is_calibration = pmod(xxhash64("text"), lit(CALIBRATION_FOLD)) == 0

    passages = split_into_passages(sample.where(~is_calibration), PASSAGE_BYTES)
    dictionaries = _train_dictionaries(
        passages.select("label", col("passage").cast("binary")), dictionary_bytes
    )

    def measure_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return dictionaries.measure(texts.to_pylist())

    measured = add_arrow_columns(
        sample.where(is_calibration),
        col("text").cast("binary"),
        measure_batch,
        "saved bigint, bytes bigint",
    )
    is_good, bytes_saved, sizes = (
        np.array(sorted(measured.select("label", "saved", "bytes").collect()))
        .reshape(-1, 3)
        .T
    )
    if len(set(is_good)) < 2:
        return QualityModel(dictionaries, prior, 0.0, 0.0, prior)
    typical_advantage = float(
        np.median((bytes_saved / np.maximum(sizes, 1))[is_good == 1])
    )
    weights = np.where(
        is_good, label_counts[1] / is_good.sum(), label_counts[0] / (1 - is_good).sum()
    )
    return QualityModel(
        dictionaries,
        prior,
        typical_advantage,
        *_fit_platt_scaling(
            _compression_advantage(bytes_saved, sizes, typical_advantage),
            is_good,
            weights,
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's compression ``advantage`` and its ``score``, the probability that it is good.

    Texts are not truncated. Null and empty texts get the prior probability of a good label. Rows are scored
    independently, with no ranking or tie-breaking, so identical texts get identical scores and empty input gives empty
    output. Existing ``advantage`` and ``score`` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return model.score(texts.to_pylist())

    return add_arrow_columns(
        docs,
        _text(text_column).cast("binary"),
        score_batch,
        "advantage double, score double",
    )


def _text(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def _compression_advantage(
    bytes_saved: np.ndarray, sizes: np.ndarray, typical_advantage: float
) -> np.ndarray:
    return (bytes_saved + PRIOR_BYTES * typical_advantage) / (sizes + PRIOR_BYTES)


def _train_dictionaries(passages: DataFrame, size: int) -> CompressionDictionaries:
    """Train one dictionary per label by tree reduction.

    The first round trains on blocks of passages, and each later round on the previous round's dictionaries.
    """

    def train_block(block: pa.Table) -> pa.Table:
        sorted_passages = block.sort_by(
            [("draw", "ascending"), ("passage", "ascending")]
        )["passage"].to_pylist()
        return pa.table(
            {
                "label": block["label"][:1],
                "passage": [_train_dictionary(sorted_passages, size)],
            }
        )

    num_blocks = None
    while num_blocks != 1:
        size_metrics = {
            f"bytes{label}": F.sum(when(col("label") == label, length("passage")))
            for label in (0, 1)
        }
        deduplicated = settle(
            passages.distinct().withColumn("draw", xxhash64("passage")),
            "quality-passages",
            **size_metrics,
        )
        num_blocks = ceil(
            max(total or 1 for total in deduplicated.measures.values())
            / max(BLOCK_BYTES, TRAINING_RATIO * size)
        )
        partitioned = deduplicated.rows.withColumn(
            "block", pmod("draw", lit(num_blocks))
        )
        passages = partitioned.groupBy("label", "block").applyInArrow(
            train_block, "label int, passage binary"
        )
    dictionary_by_label = dict(passages.collect())
    return CompressionDictionaries(
        *(bytes(dictionary_by_label.get(label, b"")) for label in (1, 0))
    )


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, repeating the passages as needed to give the trainer enough input."""
    text = b"\n".join([*passages, b""])
    samples = _cut(
        text * ceil(TRAINING_RATIO * max(size, 2 * PASSAGE_BYTES) / len(text))
    )
    dictionary = zstandard.train_dictionary(
        size,
        samples,
        k=200,
        d=6,
        split_point=1.0,
        level=COMPRESSION_LEVEL,
        dict_id=1 << 15,
    )
    return dictionary.as_bytes()


def _cut(text: bytes) -> list[bytes]:
    return [
        text[start : start + PASSAGE_BYTES]
        for start in range(0, len(text), PASSAGE_BYTES)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_dict_id=False,
        write_content_size=False,
    )


def _fit_platt_scaling(
    values: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression on smoothed targets by damped Newton steps. Return its slope and intercept."""
    scale = max(float(values.std()), 1e-9)
    features = np.column_stack([values / scale, np.ones(len(values))])
    targets = np.where(
        is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((1 - is_good).sum() + 2)
    )
    normalised_weights = weights / weights.sum()
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * (normalised_weights * predicted * (1 - predicted))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (normalised_weights * (targets - predicted))
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0] / scale), float(coefficients[1])
