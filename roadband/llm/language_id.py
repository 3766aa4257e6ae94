"""Language identification with a string kernel.

The kernel is the blended spectrum presence bits kernel: the number of character n-grams of lengths 1 to 4 that two
passages share, normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, "String Kernels for Native
Language Identification", 2016). A one-vs-rest kernel ridge regression is fitted for each language in the span of a few
hundred landmark passages (the Nystrom method). Scoring is then a product of three matrices: presence bits, landmarks
and coefficients. The product of the last two is precomputed during training. Kernel products are aggregated on the
executors, so only the landmarks and one matrix quadratic in the landmark count are collected to the driver.
"""

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, xxhash64

from roadband.llm.arrays import to_code_points
from roadband.llm.frames import add_arrow_columns, column, settle
from roadband.llm.sampling import split_into_passages, sample_per_label

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4

# Width of the n-gram hash in bits. A passage fills at most about a tenth of the buckets, so collisions are rare.
FEATURE_BITS = 15

# In long texts, presence bits cannot distinguish the main language from a quoted one, so texts are scored in passages.
PASSAGE_CHARS = 1024

# Each training passage is augmented with a fragment of one of these lengths, to improve accuracy on very short texts.
FRAGMENT_CHARS = (8, 16, 32, 64, 128)

# Kernel values are quantized to this many steps, so sums of their products are exact and independent of order.
KERNEL_QUANTIZATION_STEPS = 1 << 16

# Number of tasks that aggregate the kernel products. Each emits one partial sum matrix.
NUM_FIT_TASKS = 8

PASSAGES_PER_PRODUCT, PASSAGES_PER_SUM = 16, 1024
LETTER_PATTERN = regex.compile(r"\p{L}")
SPACE = ord(" ")

# Unicode has no letters at or above this code point.
LETTER_CODE_POINT_LIMIT = 0x32400


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``weights`` has a row per hashed n-gram and a column per language. ``alphabet`` maps code points to symbols."""

    languages: tuple[str, ...]
    weights: np.ndarray
    alphabet: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and its score, that language's share of the positive regression outputs."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        is_scorable = np.array(
            [bool(text and LETTER_PATTERN.search(text)) for text in texts], bool
        )
        indexed_passages = (
            (row, passage)
            for row in np.flatnonzero(is_scorable)
            for passage in _split_passages(texts[row], self.alphabet)
        )
        weights_and_count = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        ).astype(np.float64)
        outputs = np.zeros((len(texts), len(self.languages)))
        for batch in batched(indexed_passages, PASSAGES_PER_PRODUCT):
            rows, passages = zip(*batch)
            sums = _build_presence_bits(passages) @ weights_and_count
            lengths = np.array([len(passage) for passage in passages])
            np.add.at(
                outputs,
                list(rows),
                sums[:, :-1] * (lengths / np.sqrt(sums[:, -1]))[:, None],
            )
        positive_outputs = np.maximum(outputs, 0)
        scores = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
        best_indices = outputs.argmax(axis=1)
        return [
            self.languages[i] if scorable else UNDETERMINED
            for i, scorable in zip(best_indices, is_scorable)
        ], scores.round(9)


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 4000,
    landmarks: int = 512,
    ridge: float = 0.01,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on every passage of at most ``sample_rows`` distinct texts, sampled evenly across languages.

    Duplicate texts count once. Rows with a null language or no letters are skipped; if no rows remain, the model has no
    languages. Sampling is based on a hash of the text, so the model depends only on the texts and their language
    labels.
    """
    text = column(text_column).cast("string")
    label = column(language_column).cast("string")
    labelled_df = docs.where(label.isNotNull() & has_letter(text)).select(
        label, xxhash64(text), text
    )
    labelled_df = labelled_df.toDF("label", "draw", "text")
    key_columns = ["label", "draw"]
    distinct_keys = settle(labelled_df.select(key_columns).distinct(), "language-draws")
    if not distinct_keys.size:
        return LanguageModel((), np.zeros((1 << FEATURE_BITS, 0)), _build_alphabet())

    sampled_df = labelled_df.join(
        broadcast(sample_per_label(distinct_keys.rows, sample_rows)), key_columns
    )
    deduplicated_df = sampled_df.groupBy(key_columns).agg(F.max("text").alias("text"))
    passages = split_into_passages(deduplicated_df, PASSAGE_CHARS).where(
        has_letter(col("passage"))
    )
    passages = settle(passages, "language-passages", languages=collect_set("label"))
    languages = tuple(sorted(passages.measures["languages"]))
    landmark_rows = sorted(
        sample_per_label(
            passages.rows.distinct(), max(landmarks, len(languages))
        ).collect()
    )
    return LanguageModel(
        languages,
        _fit_kernel_ridge(
            passages.rows, [row.passage for row in landmark_rows], languages, ridge
        ),
        _build_alphabet(),
    )


def has_letter(text: Column) -> Column:
    return text.rlike(LETTER_PATTERN.pattern)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, combining all passages of a text weighted by length.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties go
    to the language that sorts first. Rows are scored independently, so duplicate rows get the same result and empty
    input produces empty output. Existing columns with the same names as the added ones are overwritten.
    """

    def predict_batch(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        return model.predict(texts.to_pylist())

    return add_arrow_columns(
        docs,
        column(text_column).cast("string"),
        predict_batch,
        "lang_pred string, score double",
    )


def filter_by_language(
    predictions: DataFrame, languages: Collection[str], min_score: float
) -> DataFrame:
    """Filter the output of :func:`identify_languages` to rows in one of ``languages`` scoring at least ``min_score``."""
    return predictions.where(
        col("lang_pred").isin(list(languages)) & (col("score") >= min_score)
    )


class _Landmarks:
    """The presence bits of the landmark passages, one column per landmark."""

    def __init__(self, passages: Sequence[np.ndarray]) -> None:
        self.bits = np.zeros((1 << FEATURE_BITS, len(passages)), np.uint8)
        for index, passage in enumerate(passages):
            self.bits[_hash_ngrams(passage), index] = 1
        self.scale = 1 / np.sqrt(self.bits.sum(axis=0))

    def kernel(self, passages: Sequence[np.ndarray]) -> np.ndarray:
        unique_ngrams = [np.unique(_hash_ngrams(passage)) for passage in passages]
        shared_counts = np.array(
            [self.bits[ngrams].sum(axis=0, dtype=np.uint16) for ngrams in unique_ngrams]
        )
        return (
            shared_counts
            * self.scale
            / np.sqrt([[len(ngrams)] for ngrams in unique_ngrams])
        )


def _fit_kernel_ridge(
    passages: DataFrame,
    landmark_texts: list[str],
    languages: tuple[str, ...],
    ridge: float,
) -> np.ndarray:
    """Solve (Knm' Knm + ridge Kmm) a = Knm' Y, and return the landmarks' presence bits times ``a``."""
    landmark_symbols = [
        _text_to_symbols(text, _build_alphabet()) for text in landmark_texts
    ]
    landmarks = _Landmarks(landmark_symbols)
    num_landmarks = len(landmark_symbols)
    products = (
        _compute_kernel_products(passages, landmark_texts, languages).reshape(
            num_landmarks, -1
        )
        / KERNEL_QUANTIZATION_STEPS**2
    )
    system_matrix = (
        products[:, :num_landmarks]
        + ridge * landmarks.kernel(landmark_symbols)
        + 1e-8 * np.eye(num_landmarks)
    )
    coefficients = (
        np.linalg.solve(system_matrix, products[:, num_landmarks:])
        * landmarks.scale[:, None]
    )
    weights = np.concatenate(
        [chunk @ coefficients for chunk in np.split(landmarks.bits, 32)]
    )
    # Round to fixed point so that sums of weights are exact and a text's score does not depend on the rest of its batch.
    return np.round(weights * 2**30) / 2**30


def _compute_kernel_products(
    passages: DataFrame, landmark_texts: list[str], languages: tuple[str, ...]
) -> np.ndarray:
    """Compute Knm' [Knm Y] over all passages and their fragments, scaled by ``KERNEL_QUANTIZATION_STEPS`` squared."""
    alphabet = _build_alphabet()

    def compute_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = _Landmarks(
            [_text_to_symbols(text, alphabet) for text in landmark_texts]
        )
        for rows in batched(
            (row for batch in batches for row in batch.to_pylist()), PASSAGES_PER_SUM
        ):
            full_passages = [_text_to_symbols(row["passage"], alphabet) for row in rows]
            fragments = [
                passage[: FRAGMENT_CHARS[len(passage) % len(FRAGMENT_CHARS)]]
                for passage in full_passages
            ]
            targets = np.equal.outer(
                np.array([row["label"] for row in rows] * 2, object),
                np.array(languages, object),
            )
            quantized = np.round(
                np.hstack([landmarks.kernel(full_passages + fragments), targets])
                * KERNEL_QUANTIZATION_STEPS
            )
            yield pa.record_batch(
                {
                    "sums": [
                        (quantized[:, : len(landmark_texts)].T @ quantized)
                        .astype(np.int64)
                        .ravel()
                    ]
                }
            )

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            sums.values.to_numpy() for batch in batches for sums in batch["sums"]
        )
        if np.ndim(total):
            yield pa.record_batch({"sums": [total]})

    schema = "sums array<bigint>"
    partial_sums_df = passages.repartition(NUM_FIT_TASKS).mapInArrow(
        lambda batches: sum_products(compute_products(batches)), schema
    )
    return (
        partial_sums_df.repartition(1)
        .mapInArrow(sum_products, schema)
        .toArrow()["sums"][0]
        .values.to_numpy()
    )


def _build_presence_bits(passages: Sequence[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(passages), 1 << FEATURE_BITS))
    for row, passage in zip(bits, passages):
        row[_hash_ngrams(passage)] = 1
    return bits


def _hash_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Hash all n-grams using multiplicative hashing with the 32-bit golden ratio constant."""
    multiplier = np.uint32(0x9E3779B1)
    hashes_by_length = [symbols * multiplier]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes_by_length[-1][:-1]
        hashes_by_length.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ symbols[length:]) * multiplier
        )
    return np.concatenate(hashes_by_length) >> (32 - FEATURE_BITS)


def _split_passages(text: str, alphabet: np.ndarray) -> list[np.ndarray]:
    symbols = _text_to_symbols(text, alphabet)
    length = -(-len(symbols) // -(-len(symbols) // PASSAGE_CHARS))
    return [symbols[start : start + length] for start in range(0, len(symbols), length)]


def _text_to_symbols(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Encode text as lowercase code points, collapsing each run of non-letters to one space and padding both ends."""
    symbols = alphabet.take(to_code_points(f" {text} "), mode="clip")
    is_letter = symbols != SPACE
    return symbols[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]


@cache
def _build_alphabet() -> np.ndarray:
    characters = map(chr, range(LETTER_CODE_POINT_LIMIT + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )
